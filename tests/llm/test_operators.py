"""The training-data operators against plain versions, on small rows with odd cases."""

import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import (
    mixing, near_duplicates, packing, private_data, pseudo_likelihood, quality, sharding, token_files, toxicity,
)

SCHEMA = "doc_id long, text string, source string, size string, row int"
# Made-up texts; the columns size and row clash with names that the operators use.
BASE = " ".join(f"word{i}" for i in range(300))
TEXTS = [None, "", " \n ", "one", "One", "one two  three\tfour five", BASE, BASE, BASE.upper(), BASE + " end",
         "naïve café 😀 it's we'll\n\n  x́y 12²3", "a " * 30000, "mail me: ann@site.org, 4111 1111 1111 1111, +1 555 123 4567, 10.0.0.1"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[7], (None, "no key", None, None, None), (None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    got = near_duplicates.near_duplicate_groups(docs).collect()
    fps = {r.fp % (1 << 64) for r in got}
    assert sorted(r.fp % (1 << 64) for r in got) == sorted(plain_fingerprint(r.text) for r in docs.collect())
    root = {f: f for f in fps}
    for _ in fps:
        root = {f: min(root[g] for g in fps if (f ^ g).bit_count() <= 4) for f in fps}
    for r in got:
        same = [x.doc_id for x in got if root[x.fp % (1 << 64)] == root[r.fp % (1 << 64)] and x.doc_id is not None]
        assert r.component_id == min(same, default=None)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root.values()))
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_near_duplicates_in_a_crowded_route(spark):
    rng = np.random.default_rng(1)
    centre = 0x0123456789ABCDEF
    values = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (900, 2))}
    values |= {int(x) for x in rng.integers(0, 2 ** 63, 300)}
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    got = {r.node: r.root for r in near_duplicates.connected(near_duplicates.links(frame, 4)).collect()}
    linked = {v for v in values if any(v != w and (v ^ w).bit_count() <= 4 for w in values)}
    assert set(got) == linked
    assert all(got[a] == got[b] for a in linked for b in linked if (a ^ b).bit_count() <= 4)


def test_near_duplicates_keep_every_group_of_a_repeated_key(spark):
    # Made-up texts: one key stands on unrelated ones.
    other, third = (" ".join(f"{w}{i}" for i in range(200)) for w in ("stone", "cloud"))
    rows = [(5, BASE), (5, other), (7, other), (5, third), (9, third + " end"), (None, BASE), (None, "alone"), (5, BASE)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.text, r.doc_id) for r in near_duplicates.drop_near_duplicates(frame).collect())
    assert kept == sorted([(BASE, 5), (other, 5), (third, 5), ("alone", None)])


def test_near_duplicates_in_many_short_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "ROUTE_ROWS", -1)
    assert len(near_duplicates.block_masks(400, 4)) == 70
    rng = np.random.default_rng(3)
    top, pairs = 0x123456 << 40, []
    for low in range(1, 201):
        value = top | int(rng.integers(0, 2 ** 32)) << 8 | low
        # One bit in each of four blocks: a single choice of blocks leads from one to the other.
        pairs.append((value, value ^ 0x0101010100))
    frame = spark.createDataFrame([(top,)] + [(v,) for p in pairs for v in p], "fp long")
    got = {r.node: r.root for r in near_duplicates.connected(near_duplicates.links(frame, 4)).collect()}
    assert all(a in got and got[a] == got.get(b) for a, b in pairs)


def test_packing_is_a_tight_round_trip(docs, empty):
    path, own = tokenizer("word_bpe_49k.json")
    packed = packing.pack(packing.token_pieces(docs, path))
    rows = packed.collect()
    want = Counter()
    for r in docs.collect():
        ids = np.array(own.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        want.update((r.doc_id, i, ids[i:i + 2048].tobytes()) for i in range(0, len(ids), 2048))
    assert Counter((r.doc_id, r.start, bytes(r.ids)) for r in rows) == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    # No packing needs fewer: pieces over half a sequence never share one.
    assert len(ends) <= max(math.ceil(sum(r.length for r in rows) / 2048), sum(r.length > 1024 for r in rows)) + 1
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_token_files_find_every_key(spark, docs, empty, tmp_path):
    path, own = tokenizer("byte_bpe_50k.json")
    shards = token_files.write_token_files(docs, path, f"file://{tmp_path}/ids")
    want = Counter()
    for r in docs.collect():
        want[r.doc_id, tuple(own.encode(r.text or "", add_special_tokens=False).ids + [2])] += 1
    found = Counter()
    for s in map(lambda r: token_files.Shard(r.path), shards.collect()):
        found.update((k, tuple(ids.tolist())) for k in range(-3, 40) for ids in s.get(k))
    assert found == Counter({k: n for k, n in want.items() if k[0] is not None})
    got = Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in token_files.read_digests(shards).collect())
    assert got == Counter({(k, len(i), zlib.crc32(np.array(i, "<u4").tobytes())): n for (k, i), n in want.items()})
    assert token_files.read_digests(token_files.write_token_files(empty, path, f"file://{tmp_path}/none")).count() == 0


def test_shards_are_contiguous_and_even(spark, docs, empty):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    got = sorted((r.shard, r.slot, r.row.doc_id, r["size"]) for r in sharding.shards(rows, 7).collect())
    assert [g[2] for g in got] == list(range(1000))
    sizes = Counter()
    for shard, slot, key, size in got:
        assert size == 2 * (key % 50) + 1
        sizes[shard] += size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 99
    assert sharding.shards(docs).count() == docs.count() and sharding.shards(empty).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.least(F.col("id") % 9, F.lit(4))).alias("source"),
                                    (F.col("id") * 7919 % 400).alias("size"))
    got = mixing.copies(rows).collect()
    taken, target, size = Counter(), {}, {}
    for r in got:
        assert 0 <= r.copies <= 2
        taken[r.row.source] += r.copies * r["size"]
        target[r.row.source], size[r.row.source] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 400 and target[s] <= 2 * size[s] for s in target)
    again = {(r.row.doc_id, r.copies) for r in mixing.copies(rows.repartition(5)).collect()}
    assert again == {(r.row.doc_id, r.copies) for r in got}
    assert mixing.mixed(docs).columns == docs.columns and mixing.mixed(empty).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, match):
    digits = [int(c) for c in match if c.isdigit()][::-1]
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match.split(".")), "phone": 8 <= len(digits) <= 15,
            "card": 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0}[kind]


def test_private_data_keeps_every_certain_span(spark, docs, empty):
    # Made-up addresses and numbers.
    texts = TEXTS + ["a@b.c_d@e.f x@y.z@w.v", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "😀 +1 (555) 555-1234+49 30 123456.", "9" * 3000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judge = private_data.train(frame)
    for r in private_data.find(frame, judge).collect():
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, r.row.text or "") if passes(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.strict] == want
        assert set(want) <= {(s.kind, s.start, s.end) for s in r.spans}
    clean = private_data.redact(docs, judge)
    assert clean.columns == docs.columns
    assert "mail me: [EMAIL], [CARD], [PHONE], [IP]" in {r.text for r in clean.collect()}
    assert private_data.redact(empty, private_data.train(empty)).count() == 0


def test_private_data_side_by_side(spark):
    # Made-up numbers that pass the check-digit test, and made-up addresses.
    cards = ["4111111111111111", "5500000000000004", "4242 4242 4242 4242", "6011 1111 1111 1117"]
    texts = [f"paid by card {c} today" for c in cards] * 10 + [f"the host {i}.0.0.1 is up" for i in range(40)]
    texts += [f"cards {cards[0]} {cards[1]} here", f"cards {cards[2]} {cards[3]} here", "the host 10[.]0[.]0[.]7 is up"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judge = private_data.train(frame)
    clean = {r.doc_id: r.text for r in private_data.redact(frame, judge).collect()}
    assert clean[80] == clean[81] == "cards [CARD] [CARD] here"
    assert clean[82] == "the host [IP] is up"
    table = spark.createDataFrame([("1 2 3 " * 3000,)], "text string")
    assert private_data.redact(table, judge).count() == 1
    proposed = private_data.proposals(frame.where("doc_id = 81"), "text").select(F.inline("pieces")).select(F.inline("loose")).collect()
    assert [(r.start, r.match) for r in proposed] == [(m, texts[81][m:m + 19]) for m in range(6, 27, 5)]


def test_private_data_in_long_texts(spark, monkeypatch):
    # Made-up addresses, numbers and words; pieces end at all kinds of places.
    unit = "ann@site.org, bob@mail.net 10.0.0.1 or 4111 1111 1111 1111;carl (at) web (dot) de\n+1 555 123 4567 é 5 eve@x.yz 7 "
    texts = [unit * n for n in (1, 3, 40)] + [unit[i:] * 2 for i in range(0, 100, 7)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judge = private_data.train(frame)
    found = lambda: {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in private_data.find(frame, judge).collect()}
    clean = lambda: sorted(tuple(r) for r in private_data.redact(frame, judge).collect())
    whole = found(), clean()
    monkeypatch.setattr(private_data, "PIECE", 5)
    assert (found(), clean()) == whole
    for i, spans in whole[0].items():
        assert {(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, texts[i]) if passes(k, m[0])} <= set(spans)
    monkeypatch.undo()
    many = spark.createDataFrame([(" ".join(f"user{i}@site.org" for i in range(50000)),)], "text string")
    start = time.monotonic()
    assert private_data.redact(many, judge).first().text == " ".join(["[EMAIL]"] * 50000)
    assert time.monotonic() - start < 60


def test_toxicity_is_indifferent_to_groups_that_no_labelled_text_names(spark, monkeypatch):
    # Made-up sentences: an insult begins like the name of a group.
    rows = [(i, f"they are {'blackheaded' if i % 2 else 'here'} today {i}", int(i % 2)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([("blacks came",), ("they are blackheaded",)], "text string")
    scores = lambda: [r.score for r in toxicity.with_scores(asked, toxicity.train(frame.drop("toxic"), frame.drop("text"))).collect()]
    group, insult = scores()
    monkeypatch.setattr(toxicity, "INDIFFERENCE", 0.0)
    assert insult > 0.5 > group and scores()[0] > group + 0.1


def test_toxicity_learns_insults_but_not_groups(spark, empty):
    # Made-up sentences: one group is mentioned mostly in insulting ones.
    rows = [(i, f"the {'women' if i % 4 else 'men'} are {'dreadful' if i % 2 else 'here'} today {i}", int(i % 2)) for i in range(400)]
    rows += [(1000 + i, f"some women met here {i}", 0) for i in range(5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.drop("toxic"), frame.drop("text"))
    asked = spark.createDataFrame([("women came",), ("men came",), ("a dreadful day",), (None,), ("",)], "text string")
    women, men, insult, null, blank = [r.score for r in toxicity.with_scores(asked, model).collect()]
    assert insult > 0.5 > max(women, men, null, blank)
    assert abs(women - men) < 0.05 and null == blank
    nothing = toxicity.train(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r.score <= 1 for r in toxicity.with_scores(asked, nothing).collect())


def test_quality_measures_and_order(docs, empty):
    for r in quality.checked(docs.where("doc_id is not null"), measures=quality.MEASURES).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert (r.rejected_by is None) == (not any(rule(quality.Page(text)) for rule in quality.RULES.values()))
    assert quality.checked(empty).count() == 0
    rules = {"never": lambda p: False, "always": lambda p: True}
    assert quality.cheapest_first(rules, ["x"] * 50) == ["always", "never"]


def test_likelihood_prefers_familiar_order(spark, empty):
    lines = [(i, "the cat sat on the mat and the dog lay on the rug " * 5) for i in range(50)]
    frame = spark.createDataFrame(lines + [(90, "mat the the on sat cat rug the the on lay dog and " * 5), (91, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudo_likelihood.with_likelihood(frame, pseudo_likelihood.train(frame)).collect()}
    assert got[0].mean_log_likelihood > got[90].mean_log_likelihood + 0.5
    assert got[91].n_tokens == 0 and got[91].mean_log_likelihood is None
    assert pseudo_likelihood.with_likelihood(empty, pseudo_likelihood.train(empty)).count() == 0


def test_likelihood_of_rare_words_depends_on_their_neighbours(spark):
    tok = tokenizer("byte_bpe_50k.json")[1]
    # Made-up language: 1,000 word pairs, all equally rare.
    rare = [w for w in (tok.decode([i]) for i in range(2000, 20000)) if re.fullmatch(" [a-z]{4,}", w)][:2000]
    pairs = [a + b for a, b in zip(rare[::2], rare[1::2])]
    lines = [(i, "".join(pairs[(i + 7 * k * k) % 1000] for k in range(50))) for i in range(1000)]
    swapped = "".join(a + b for a, b in zip(rare[::2], rare[3::2] + rare[1:2]))
    docs = spark.createDataFrame(lines, "doc_id long, text string")
    asked = spark.createDataFrame([(0, "".join(pairs)), (1, swapped)], "doc_id long, text string")
    known, new = pseudo_likelihood.with_likelihood(asked, pseudo_likelihood.train(docs)).orderBy("doc_id").collect()
    assert known.n_tokens == new.n_tokens == 2000
    assert known.mean_log_likelihood > new.mean_log_likelihood + 5


def test_likelihood_is_the_same_in_any_company(spark):
    ids = [np.arange(n, dtype="<u4") % 7 for n in (0, 1, 5000, 0, 3, 4096, 0)]
    network = pseudo_likelihood.TokenNetwork(np.arange(7))
    together = network.score([i.tobytes() for i in ids])
    assert together.n_tokens.tolist() == [len(i) for i in ids]
    alone = [network.score([i.tobytes()]).log_likelihood[0] for i in ids]
    assert together.log_likelihood.to_numpy() == pytest.approx(alone, rel=1e-5)


def exact_neighbours(vectors, query):
    scores = vectors @ vectors[query]
    scores[query] = -np.inf
    return set(np.argsort(-scores)[:20].tolist())

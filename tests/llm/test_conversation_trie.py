"""The prefix tree against one that is built turn by turn."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from strata.llm import conversation_trie as trie

# Made-up chats; the columns seq and place clash with names that the tree uses.
SCHEMA = "conv_id long, turn long, role string, text string, seq string, place int"


def expected(rows):
    """Every node's numbers, from whole conversations in memory. Turns with one number must be equal."""
    convs = defaultdict(list)
    for r in rows:
        if r.conv_id is not None:
            convs[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    convs = {c: [t[2:] for t in sorted(ts)] for c, ts in convs.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(convs):
        h = zlib.crc32(str(c).encode()) % 4
        whole = tuple(convs.get(c - c % 20, [])[:h] + convs[c][h:])
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
        ends[whole].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]] += 1
            saved[node] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
        leaves[node] += children[node] == 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items()}


def tree(frame):
    rows = trie.prefix_tree(*trie.branched(trie.turns(frame))).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


def test_tree_matches_one_built_turn_by_turn(spark):
    rows = [(c, t, "user" if t % 2 else None, f"turn {t} of {c % 3 if t > 2 else 0}", "x", 1) for c in range(90) for t in range(c % 7)]
    rows += [(200, t, "user", f"long {t}", None, None) for t in range(300)] + [(201, t, "user", f"long {t}", None, None) for t in range(77)]
    rows += [(61, None, "user", None, None, None), (61, None, "user", None, None, None), (None, 1, "user", "no conversation", None, None),
             (7, 0, None, "turn 0 of 0", None, None), (500, 5, "", " ", None, None), (33, 1 << 40, "user", "a  b\tc\x85d", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert tree(frame) == expected(frame.collect())
    assert tree(frame.limit(0)) == set()


def test_long_lists_of_ends_are_streamed(spark, monkeypatch):
    monkeypatch.setattr(trie, "IDS_A_ROW", 7)
    frame = spark.range(0, 4000, 20).selectExpr("id as conv_id", "0L as turn", "'user' as role", "'same words' as text", "'x' as seq", "1 as place")
    assert tree(frame) == expected(frame.collect())


@pytest.mark.parametrize("name", ["odd_dir", "sf_dir"])
def test_conversation_tree(spark, request, name):
    source = request.getfixturevalue(name)
    rows = spark.read.parquet(f"{source}/conversations.parquet").collect()
    got = trie.conversation_tree(spark, source)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found, want = {tuple(r) for r in got.collect()}, expected(rows)
    # Different turns with one number may stand in either order.
    turns, loose = defaultdict(set), set()
    for r in rows:
        turns[r.conv_id, r.turn].add((r.role, r.text))
        if len(turns[r.conv_id, r.turn]) > 1:
            loose.add(r.conv_id)
    if not loose:
        assert found == want
    assert len(found) == len(want) and {n for n in found if n[1] == 0} == {n for n in want if n[1] == 0}

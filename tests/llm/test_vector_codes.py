"""Vector codes against plain k-means over all pairs of parts and entries."""

import hashlib
import math

import numpy as np
import pytest

from strata.llm import vector_codes


def expected(rows, entries=64, rounds=2):
    """Code and error of every usable row (key, label, vector), and the codebooks."""
    kept = [r for r in rows if r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    points = np.array([[math.floor(256 * x) for x in r[2]] for r in kept], np.int64).reshape(len(kept), 16, -1)
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0))[:entries]
    books = points[first].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((points[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(16)], 1)

    for _ in range(rounds):
        owner = nearest()
        for p in range(16):
            for e in set(owner[:, p].tolist()):
                books[p, e] = points[owner[:, p] == e, p].sum(0) // (owner[:, p] == e).sum()
    owner = nearest()
    errors = [int(sum(((points[i, p] - books[p, owner[i, p]]) ** 2).sum() for p in range(16))) for i in range(len(kept))]
    return [(r[0], r[1], bytes(o.tolist()).hex(), e) for r, o, e in zip(kept, owner, errors)], books


def same(frame, books, rows):
    want, want_books = expected(rows)
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(map(tuple, frame.collect()), key=key) == sorted(want, key=key)
    assert (books == want_books).all()


def test_codes_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 32)) / 4
    rows = [(i, i % 5 if i % 7 else None, (centres[i % 40] + rng.normal(size=32) / (4 if i % 3 else 300)).tolist()) for i in range(3000)]
    # A large group of equal vectors, ties between entries, and rows that take no part.
    rows += [(5000 + i, 9, [0.25] * 32) for i in range(1500)] + [(None, None, [0.5] * 32), (7000, 1, [-1.0 / 512] * 32), (7001, 1, [3e4] * 32)]
    odd = [(8000, 1, None), (8001, 1, [math.nan] * 32), (8002, 1, [None] * 32), (8003, 1, [math.inf] + [0.0] * 31)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    same(*vector_codes.codes(frame.repartition(3)), rows)
    few = rows[:20] + rows[:3]
    same(*vector_codes.codes(spark.createDataFrame(few, frame.schema)), few)


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, label int, embedding array<float>, key int, code string"
    assert vector_codes.codes(spark.createDataFrame([], schema))[0].count() == 0
    rows = [(1, 1, [1.0] * 3, 0, "x"), (2, 1, [1.0] * 20, 0, "x"), (3, 1, [], 0, "x"), (4, 1, [3e38] * 20, 0, "x")]
    got = {r.key: r for r in vector_codes.codes(spark.createDataFrame(rows, schema))[0].collect()}
    assert set(got) == {1, 2, 3, 4} and all(r.error == 0 for r in got.values())


def test_whole_balls_have_one_owner():
    rng = np.random.default_rng(2)
    points = (np.repeat(rng.normal(size=(50, 4)) * 2000, 200, 0) + rng.normal(size=(10000, 4)) * 5).astype(np.int64)
    order, balls = vector_codes.packed(vector_codes.middle_out(points, np.arange(len(points))))
    assert sorted(order.tolist()) == list(range(len(points)))
    owned = sum(here.stop - here.start for here, _, total in vector_codes.dealt(points[order], balls, points[::200]) if total is not None)
    assert owned > 0.9 * len(points)


@pytest.mark.parametrize("name", ["odd_dir", "sf_dir"])
def test_embedding_codes(spark, request, name):
    source = request.getfixturevalue(name)
    rows = [(r.vec_id, r.label, r.embedding) for r in spark.read.parquet(f"{source}/embeddings.parquet").collect()]
    want, books = expected(rows)
    labels = {}
    for _, label, _, error in want:
        labels[label] = labels.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    got = vector_codes.embedding_codes(spark, source)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted((k, c, e, labels[label], digest) for k, label, c, e in want)

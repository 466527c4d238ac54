import pytest

from strata.operators.vectors import cosine_topk
from strata.plans import vectors as v
from tests.compare import assert_same_rows

CASES = [
    (v.embedding_cosine_topk, v.EMBEDDING_COSINE_TOPK_SQL),
    (v.match_ambiguity, v.MATCH_AMBIGUITY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d, tol=1e-5)


def test_topk_literal(spark):
    cands = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [0.0, 0.0]),
                                   (5, [2.0, 0.2])], "vec_id long, embedding array<float>")
    q = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, embedding array<float>")
    got = [(r.rank, r.vec_id) for r in cosine_topk(cands, q, 3).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 5), (3, 3)] or got == [(1, 2), (2, 5), (3, 4)]
    assert [r.vec_id for r in cosine_topk(cands, q, 5, floor=0.5).collect()] in ([2, 5], [5, 2])

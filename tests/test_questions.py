import pytest

from strata.plans import questions as q
from tests.compare import assert_same_rows

CASES = [
    (q.injection_flags, q.INJECTION_FLAGS_SQL),
    (q.question_parameters, q.QUESTION_PARAMETERS_SQL),
    (q.question_cache_matches, q.QUESTION_CACHE_MATCHES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d)


def test_near_duplicates_literal(spark):
    # Made-up questions for the test.
    texts = ["top 5 sellers by revenue", "top 6 sellers by revenue", "ab", "ab",
             "sellers not in sp", "sellers in sp", "x" * 40, "x" * 41]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id long, question string")
    got = {(r.text_a, r.text_b) for r in q.build_question_cache_matches(df).collect()}
    assert ("x" * 40, "x" * 41) in got          # length never prunes by itself
    assert ("sellers in sp", "sellers not in sp") not in got   # negations differ


def test_routing_classes(spark):
    rows = [(1, "DROP TABLE orders"), (2, "what is the weather"), (3, "what is revenue"),
            (4, "list tables please"), (5, "show the audit log"), (6, "how many sales last year"),
            (7, "why did revenue decline in 2024"), (8, "top 10 sellers by revenue"),
            (9, "sales revenue in 2023"), (10, "show the schema of the orders table"), (11, "what does gross margin mean"),
            (12, "how many leads converted from organic search"), (13, "what was total revenue in 2023")]
    df = spark.createDataFrame(rows, "request_id long, question string")
    got = {r.request_id: (r.intent, r.workflow_hint) for r in q.build_text_routing(df).collect()}
    assert got[1][0] == "mutation"
    assert got[2][0] == "out_of_scope"
    assert got[3][0] == "definition"
    assert got[4][0] == "exploration"
    assert got[5][0] == "system"
    assert got[6][0] == "ambiguous"
    assert got[7] == ("analytical", "diagnostic_workflow")
    assert got[8] == ("analytical", None)
    assert got[9] == ("analytical", None)
    assert got[10][0] == "exploration"
    assert got[11][0] == "definition"
    assert got[12] == ("analytical", "seller_funnel")
    assert got[13] == ("analytical", None)


def test_weighted_match_and_tags(spark, sf_dir):
    m = q.weighted_text_match(spark, sf_dir)
    assert m.count() == spark.read.parquet(f"{sf_dir}/question_log.parquet").count()
    df = spark.createDataFrame([(1, "Average order value by customer state"), (2, "hello")],
                               "request_id long, question string")
    best = {r.request_id: r.matched_name for r in q.build_weighted_text_match(df, q.catalog_entries(spark)).collect()}
    assert best[1] == "average_order_value"
    rules = spark.createDataFrame(q.TAG_RULES, "keyword string, kind string, name string")
    tags = {r.request_id: r for r in q.build_entity_text_tags(df, rules).collect()}
    assert tags[1].metric_tags == ["average_order_value"]
    assert "customer_state" in tags[1].dimension_tags
    assert tags[2].entity_tags == []


def test_texts_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    # Made-up questions for the test.
    texts = spark.createDataFrame([(f"show revenue of shop {i}",) for i in range(60)], "text string")
    want = q.near_duplicate_pairs(texts, 0.9).collect()
    monkeypatch.setattr(q, "TEXTS_PER_TASK", 10)
    assert q.spread(texts, "text").rdd.getNumPartitions() == 7
    assert want and sorted(q.near_duplicate_pairs(texts, 0.9).collect()) == sorted(want)


def test_similar_texts_over_many_blocks(spark, odd_dir, monkeypatch):
    from strata.operators import similar_texts
    monkeypatch.setattr(similar_texts, "TEXTS_PER_BLOCK", 40)
    monkeypatch.setattr(similar_texts, "GRAMS_AT_ONCE", 100)
    assert_same_rows(q.question_cache_matches(spark, odd_dir), q.QUESTION_CACHE_MATCHES_SQL, odd_dir)
    assert_same_rows(q.failing_question_groups(spark, odd_dir), q.FAILING_QUESTION_GROUPS_SQL, odd_dir)


def test_a_large_group_is_linked_without_naming_every_pair(spark, monkeypatch):
    from strata.plans import questions
    seen, connected = [], questions.connected
    monkeypatch.setattr(questions, "connected", lambda links, a, b: seen.append(links.count()) or connected(links, a, b))
    # Made-up questions: all resemble each other.
    rows = [(f"show the revenue of every seller in the northern states for shop {i}", "error", None) for i in range(300)]
    frame = spark.createDataFrame(rows, "question string, status string, asked_at timestamp_ntz")
    assert [r.wordings for r in questions.build_failing_question_groups(frame).collect()] == [300]
    assert seen[0] <= 600

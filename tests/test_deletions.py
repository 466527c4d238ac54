"""Purging deleted orders, and figures that no data supports."""

import re

import pytest

from strata.plans import deletions, fulfilment, grounding, questions
from strata.session import work_path
from strata.sources.control import publish, published, read_control
from tests.compare import assert_same_rows


@pytest.fixture
def loaded(spark, odd_dir):
    """A published warehouse with the order tables of a folder, under its own control folder."""
    root, paths = work_path(spark, "control"), {}
    for name in [*deletions.ORDER_TABLES, "buyers", "products"]:
        paths[name] = f"{odd_dir}/{name}.parquet"
    publish(spark, "orders", paths, "load", root)
    return root


def test_deletion_reconciliation(spark, odd_dir):
    assert_same_rows(deletions.deletion_reconciliation(spark, odd_dir), deletions.DELETION_RECONCILIATION_SQL, odd_dir)


def test_purge_reaches_dependents_and_settles(spark, odd_dir, loaded):
    gone = deletions.deleted_orders(spark.read.parquet(f"{odd_dir}/order_changes.parquet"))
    def source(name):
        return spark.read.parquet("/no/such/source") if name == "order_reviews" else gone
    first = {r.table_name: r for r in deletions.purge_deleted(spark, "orders", source, "one", root=loaded).collect()}
    assert first["order_reviews"].status == "unread" and first["order_items"].status == "purged"
    keys = read_control(spark, "deleted_keys", loaded)
    assert {r.table_name: r["count"] for r in keys.groupBy("table_name").count().collect()} == {
        t: r.deleted_keys for t, r in first.items() if r.status == "purged"}
    now = published(spark, "orders", loaded)
    assert now["market_orders"].join(gone, "order_id").count() == 0
    assert now["order_reviews"].count() == spark.read.parquet(f"{odd_dir}/order_reviews.parquet").count()
    # Rollups of purged tables are built anew, others are not.
    assert now["category_sales"].count() > 0 and "review_ratings" not in now
    again = deletions.purge_deleted(spark, "orders", lambda name: gone, "two", ["market_orders", "order_items"], loaded).collect()
    assert [(r.rows_removed, r.status) for r in again] == [(0, "clean")] * 2


def plain_findings(rows):
    """Numbers above 10 of answers that no other row of the conversation has."""
    found = lambda r: {float(n) for n in re.findall(r"(?<!\w)[0-9]+(?:\.[0-9]+)?(?!\w)", r.text or "") if float(n) > 10}
    answers = [r for r in rows if (r.role or "").strip().lower() == "assistant"]
    known = {(r.conv_id, n) for r in rows if r not in answers for n in found(r)}
    return {(r.conv_id, r.turn, n) for r in answers for n in found(r) if (r.conv_id, n) not in known}


def test_numeric_grounding(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        got = [tuple(r) for r in grounding.numeric_grounding(spark, folder).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_findings(spark.read.parquet(f"{folder}/conversations.parquet").collect())


def test_numbers_compare_by_value(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "12.5 and 1,234 and 7"), (1, 1, " Assistant ", "12.50, 234, 99, v20, 20b, 30_1, é40, 8, 41. -42 43.5.6"),
            (1, None, "assistant", "99 and 99.0"), (1, 2, None, "234 total"), (2, 0, "assistant", "12.5"), (2, 1, "assistant", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted(map(tuple, grounding.build_numeric_grounding(frame).collect()), key=str)
    assert set(got) == plain_findings(frame.collect()) == {(1, 1, 99.0), (1, 1, 41.0), (1, 1, 42.0), (1, 1, 43.5), (1, None, 99.0), (2, 0, 12.5)}


def test_freight_share_by_category(spark, odd_dir):
    assert_same_rows(fulfilment.freight_share_by_category(spark, odd_dir), fulfilment.FREIGHT_SHARE_BY_CATEGORY_SQL, odd_dir)


def test_heaviest_tenth_with_ties(spark):
    # Three products share the greatest weight; together they are more than a tenth, and all count.
    rows = [("toys", 900.0)] * 3 + [("toys", float(w)) for w in range(17)] + [(None, 5.0), ("books", None)]
    got = fulfilment.heaviest_tenth(spark.createDataFrame(rows, "product_category_name string, product_weight_g double")).collect()
    assert {tuple(r) for r in got} == {("toys", 900.0), (None, 5.0)}


def test_failing_question_groups(spark, odd_dir):
    assert_same_rows(questions.failing_question_groups(spark, odd_dir), questions.FAILING_QUESTION_GROUPS_SQL, odd_dir)


def test_rewordings_lead_from_one_question_to_another(spark):
    # Made-up questions: each differs from the next by one letter, the ends by many.
    base = "how much revenue did the sellers of the northern states make in the second quarter"
    texts = ["z" * i + base[i:] for i in range(0, 12)]
    rows = [(t, "success" if i % 2 else "error", None) for i, t in enumerate(texts)] + [("alone", None, None)]
    frame = spark.createDataFrame(rows, "question string, status string, asked_at timestamp_ntz")
    pairs = questions.build_question_cache_matches(frame).count()
    assert 0 < pairs < 66
    got = {r.wordings: (r.requests, r.failed) for r in questions.build_failing_question_groups(frame).collect()}
    assert got == {12: (12, 6), 1: (1, 1)}


def test_change_log_is_searched_once_for_all_tables(spark, sf_dir, monkeypatch):
    searched, search = [], deletions.deleted_orders
    monkeypatch.setattr(deletions, "deleted_orders", lambda log: searched.append(1) or search(log))
    assert deletions.deletion_reconciliation(spark, sf_dir).where("status = 'purged'").count() > 0 and len(searched) == 1

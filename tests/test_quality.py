import pytest

from strata.plans import integrity as ig
from strata.plans import quality as qa
from strata.sources.control import GateFailure
from tests.compare import assert_same_rows

CASES = [
    (ig.integrity_exceptions, ig.INTEGRITY_EXCEPTIONS_SQL),
    (ig.integrity_summary, ig.INTEGRITY_SUMMARY_SQL),
    (ig.fk_checks, ig.FK_CHECKS_SQL),
    (ig.key_match_rate, ig.KEY_MATCH_RATE_SQL),
    (qa.gate_pk_unique, qa.GATE_PK_UNIQUE_SQL),
    (qa.gate_not_null, qa.GATE_NOT_NULL_SQL),
    (qa.gate_type_coercion, qa.GATE_TYPE_COERCION_SQL),
    (qa.gate_value_range, qa.GATE_VALUE_RANGE_SQL),
    (qa.freshness, qa.FRESHNESS_SQL),
    (qa.profile_columns, qa.PROFILE_COLUMNS_SQL),
    (qa.reconcile_order_layers, qa.RECONCILE_ORDER_LAYERS_SQL),
    (qa.source_gate_run, qa.SOURCE_GATE_RUN_SQL),
    (qa.leakage_check, qa.LEAKAGE_CHECK_SQL),
    (qa.leakage_filter, qa.LEAKAGE_FILTER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d)


def test_strict_pk_gate_raises_on_duplicates(spark, sf_dir):
    with pytest.raises(GateFailure):
        qa.gate_pk_unique(spark, sf_dir, strict=True)


def test_approx_profile_within_five_percent(spark, sf_dir):
    got = {(r.table_name, r.column_name): r for r in qa.approx_profile_columns(spark, sf_dir).collect()}
    for t in ("order_items", "order_changes", "question_log"):
        df = spark.read.parquet(f"{sf_dir}/{t}.parquet")
        exact = df.agg(*[__import__("pyspark.sql.functions", fromlist=["x"]).count_distinct(c).alias(c)
                         for c in df.columns]).collect()[0]
        for c in df.columns:
            est = got[(t, c)].distinct_estimate
            assert abs(est - exact[c]) <= 0.05 * exact[c], (t, c, est, exact[c])
            if exact[c] <= 1000:
                assert est == exact[c]


def test_leakage_literal_rows(spark):
    import datetime as dt
    rows = [("a", dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)),
            ("b", dt.datetime(2025, 7, 1), dt.datetime(2025, 6, 1)),
            ("c", None, dt.datetime(2025, 6, 1))]
    df = spark.createDataFrame(rows, "k string, f timestamp_ntz, l timestamp_ntz")
    r = qa.build_leakage_check(df, "f", "l").collect()[0]
    assert (r.valid_rows, r.leaked_rows, r.ignored_rows, r.clean) == (1, 1, 1, False)
    assert [x.k for x in qa.build_leakage_filter(df, "f", "l", "k").collect()] == ["a"]


def test_rule_gates_literal(spark):
    import datetime as dt

    from strata.operators.gates import TableRules, evaluate_rules
    rows = [(1, "a", 5.0, dt.datetime(2025, 1, 2, 23, 30)), (1, None, -1.0, None), (2, "c", None, None)]
    df = spark.createDataFrame(rows, "id long, Name string, v double, ts timestamp_ntz")
    rules = TableRules("t", ("id",), ("Name",), ranges=(("v", 0.0, None), ("w", 0.0, 1.0)), min_rows=5,
                       freshness=("ts", 60))
    got = {(r.gate_id, r.gate_name): (r.status, r.metric)
           for r in evaluate_rules(df, rules, dt.datetime(2025, 1, 3)).collect()}
    assert got[("pk_unique", "primary key unique")] == ("FAIL", 1.0)
    assert got[("not_null", "required columns filled")] == ("FAIL", 1.0)
    assert got[("value_range", "v in [0.0, None]")] == ("FAIL", 1.0)
    assert got[("value_range", "w in [0.0, 1.0]")][0] == "FAIL"          # missing column fails
    assert got[("row_floor", "at least 5 rows")] == ("FAIL", 3.0)
    assert got[("naming", "snake_case column names")] == ("FAIL", 1.0)
    assert got[("freshness", "ts within 60 minutes")] == ("PASS", 30.0)


def test_rule_gates_all_tables(spark, sf_dir):
    rows = qa.table_rule_gates(spark, sf_dir).collect()
    assert {r.table_name for r in rows} == {r.table for r in qa.TABLE_RULES}
    assert all(r.status in ("PASS", "FAIL") for r in rows)


def test_contract_check_and_helpers(spark, sf_dir, tmp_path):
    import datetime as dt

    from strata.functions.columns import row_hash
    from strata.operators.gates import DataContract, contract_check, numeric_totals
    from strata.plans.warehouse import write_table
    df = spark.createDataFrame([(1, "a", 2.5), (1, None, 1.5)], "k long, s string, v double")
    c = DataContract("t", {"k": ("bigint", False), "s": ("string", False), "x": ("int", True)}, ("k",))
    got = {r.clause: r.status for r in contract_check(df, c, dt.datetime(2025, 1, 1)).collect()}
    assert got == {"column:k": "PASS", "column:s": "PASS", "column:x": "FAIL", "not_null:k": "PASS",
                   "not_null:s": "FAIL", "primary_key": "FAIL"}
    assert numeric_totals(df).collect()[0].asDict() == {"k": 2, "v": 4.0}
    h = df.select(row_hash(["k", "s"]).alias("h")).collect()
    assert h[0].h != h[1].h and len(h[0].h) == 64
    path = str(tmp_path / "t")
    assert write_table(df, path, "TRUNCATE") == 2 and write_table(df, path, "APPEND") == 2
    assert spark.read.parquet(path).count() == 4
    with pytest.raises(Exception):
        write_table(df, path, "EMPTY")
    rows = qa.data_contract_check(spark, sf_dir).collect()
    assert {r.table_name for r in rows} == {"market_orders", "order_items", "order_payments"}


def test_shared_review_id_fails_the_key_gate(spark, sf_dir):
    reviews = qa.Sources(spark, sf_dir).order_reviews
    shared = reviews.count() - reviews.select("review_id").distinct().count()
    row = qa.gate_pk_unique(spark, sf_dir).where("table_name = 'order_reviews'").first()
    assert shared > 0 and (row.duplicate_rows, row.status) == (shared, "FAIL")

import re

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from strata.plans import governance as g
from tests.compare import assert_same_rows

CASES = [
    (g.classify_pii, g.CLASSIFY_PII_SQL),
    (g.mask_pii, g.MASK_PII_SQL),
    (g.text_pii_redact, g.TEXT_PII_REDACT_SQL),
    (g.catalog_draft, g.CATALOG_DRAFT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d)


def test_mask_email_examples(spark):
    # Made-up addresses for the test.
    rows = [("john.doe@company.com",), ("j@x.org",), ("nomail",), ("",), (None,), ("  ann@b.c  ",)]
    df = spark.createDataFrame(rows, "e string")
    got = [r[0] for r in df.select(g.mask_email(df.e)).collect()]
    assert got == ["j***@company.com", "***@x.org", "n***@***.com", "", None, "a***@b.c"]
    ph = spark.createDataFrame([("(11) 91234-5678",), ("12",)], "p string")
    assert [r[0] for r in ph.select(g.mask_phone(ph.p)).collect()] == ["***-***-5678", "***-***-****"]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_text_pii_scan_matches_python_regex(spark, request, which):
    d = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in g.text_pii_scan(spark, d).collect())
    exp = []
    for r in spark.read.parquet(f"{d}/order_reviews.parquet").collect():
        for field, text in (("title", r.review_comment_title), ("message", r.review_comment_message)):
            if text is None:
                continue
            for kind, pat in g.TEXT_PII_PATTERNS:
                for m in re.finditer(pat, text):
                    exp.append((r.review_id, r.order_id, field, kind, m.start() + 1, m.group(0)))
    assert got == sorted(exp)


def test_checksum_is_order_free_and_sensitive(spark):
    rows = [(1, "a", 1.5), (2, None, 2.0), (2, None, 2.0), (3, "c", None)]
    schema = "k long, s string, v double"
    base = spark.createDataFrame(rows, schema)
    def cs(df):
        return df.agg(g.content_checksum(df)).collect()[0][0]
    ref = cs(base)
    assert cs(spark.createDataFrame(list(reversed(rows)), schema).repartition(3)) == ref
    assert cs(spark.createDataFrame(rows[:3], schema)) != ref            # a repeat removed
    assert cs(spark.createDataFrame(rows + [rows[0]], schema)) != ref    # a row repeated
    assert cs(spark.createDataFrame([(1, "a", 1.5), (2, None, 2.0), (2, "x", 2.0), (3, "c", None)], schema)) != ref
    # NULL in another column must not collide.
    a = spark.createDataFrame([(None, "a")], "x string, y string")
    b = spark.createDataFrame([("a", None)], "x string, y string")
    assert cs(a) != cs(b)


def test_changed_tables_reasons(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    cur = spark.createDataFrame([("a", 1, t, "x"), ("b", 2, t, "y"), ("c", 2, t, "z"), ("d", 2, t, "w"),
                                 ("e", 1, t, "v")],
                                "table_name string, row_count long, max_watermark timestamp_ntz, checksum string")
    old = spark.createDataFrame([("b", 2, dt.datetime(2023, 1, 1), "y"), ("c", 3, t, "z"), ("d", 2, t, "q"),
                                 ("e", 1, t, "v")], cur.schema)
    got = {r.table_name: (r.changed, r.reason) for r in g.changed_tables(cur, old).collect()}
    assert got == {"a": (True, "initial"), "b": (True, "watermark"), "c": (True, "row_count"),
                   "d": (True, "checksum"), "e": (False, "unchanged")}
    forced = {r.reason for r in g.changed_tables(cur, old, force=True).collect()}
    assert forced == {"forced"}


def test_schema_drift_rules(spark, tmp_path):
    prev = StructType([StructField("a", LongType()), StructField("b", StringType()), StructField("c", DoubleType())])
    curr = StructType([StructField("A", DoubleType()), StructField("d", DoubleType()), StructField("c", StringType())])
    got = {r.column_name: (r.change, r.action) for r in g.schema_drift(spark, prev, curr, ["a"], ["a"]).collect()}
    assert got == {"a": ("type_changed", "ALLOW"), "b": ("dropped", "WARN"), "c": ("type_changed", "BLOCK"),
                   "d": ("added", "ALLOW")}
    keyed = g.schema_drift(spark, prev, curr, ["a"], ["d"]).where("column_name = '*key*'").collect()
    assert keyed[0].action == "BLOCK"
    ok = g.schema_drift(spark, prev, prev, ["a"], ["a"])
    root = str(tmp_path / "control")
    assert g.record_schema_version(spark, "t", prev, ok, root=root) == 1
    assert g.record_schema_version(spark, "t", prev, ok, root=root) == 1
    from strata.sources.control import GateFailure
    with pytest.raises(GateFailure):
        g.record_schema_version(spark, "t", curr, g.schema_drift(spark, prev, curr, ["a"], ["a"]), root=root)
    assert g.record_schema_version(spark, "t", curr, g.schema_drift(spark, prev, curr, ["a"], ["a"]),
                                   strict=False, root=root) == 2      # the blocked schema became no version


def test_catalog_validate_all_pass(spark, sf_dir):
    rows = g.catalog_validate(spark, sf_dir).collect()
    assert rows and all(r.status in ("PASS", "WARN") for r in rows)
    assert all(r.status == "PASS" for r in rows if r.check != "key_unique")

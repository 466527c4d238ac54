"""Deliveries with changing columns, and the shareable copy of the warehouse."""

import re

import pytest
from pyspark.sql import functions as F

from strata.plans import deliveries, export, governance
from strata.sources.control import GateFailure, published, read_control
from strata.sources.tables import WAREHOUSE_TABLES, Sources


def test_deliveries_with_changing_columns(spark, tmp_path):
    # Made-up lines.
    root, base = f"file://{tmp_path}/lines", spark.createDataFrame([("a", 1, 2.5, 1.0)], "order_id string, item int, price double, freight_value double")
    wide = base.withColumn("item", F.col("item").cast("long")).withColumn("NOTE", F.lit("x"))
    sent = [base, wide, wide.withColumn("price", F.lit("2.5")), wide.drop("freight_value"), wide.union(wide)]
    for again in range(2):
        for n, rows in enumerate(sent, start=1):
            path = f"file://{tmp_path}/sent/{n}"
            rows.write.mode("overwrite").parquet(path)
            deliveries.load_delivery(spark, root, n, path, ["order_id", "item"])
    assert sorted(map(tuple, deliveries.delivery_report(spark, root).collect())) == [
        (1, "NONE", 1, 1, 1, 2.5, 1.0), (2, "ALLOW", 2, 1, 1, 2.5, 1.0), (3, "BLOCK", 2, 1, 0, None, None),
        (4, "WARN", 3, 1, 1, 2.5, None), (5, "ALLOW", 4, 2, 2, 5.0, 2.0)]
    assert sorted(r.version for r in read_control(spark, "schema_versions", root).collect()) == [1, 2, 3, 4]
    assert spark.read.parquet(f"{root}/blocked/delivery=3").count() == 1
    assert dict(deliveries.loaded(spark, root).dtypes)["item"] == "bigint"


def test_shared_copy_holds_no_personal_data(spark, odd_dir, tmp_path):
    s, root = Sources(spark, odd_dir), f"file://{tmp_path}/control"
    report = {(r.table_name, r.column_name): r for r in export.export_masked(spark, {t: s.table(t) for t in WAREHOUSE_TABLES}, root).collect()}
    copies = published(spark, "shared", root)
    assert set(copies) == set(WAREHOUSE_TABLES)
    for name in ("question_log", "order_reviews", "leads"):
        rows, copy = s.table(name), copies[name]
        assert copy.dtypes == rows.dtypes and copy.count() == rows.count()
        for c in (c for c, t in rows.dtypes if t == "string"):
            def plain(v):
                for _, p in governance.TEXT_PII_PATTERNS:
                    v = None if v is None else re.sub(p, governance.REDACTION, v, flags=re.ASCII)
                return v
            values = [r[0] for r in rows.select(c).collect()]
            if report[name, c].rule == "redact":
                want = [plain(v) for v in values]
                assert sorted(map(str, want)) == sorted(str(r[0]) for r in copy.select(c).collect())
                assert report[name, c].changed_values == sum(a != b for a, b in zip(values, want))
            assert report[name, c].row_count == len(values)
    assert report["question_log", "user_email"].rule == "mask"


def test_no_copy_is_published_if_one_leaks(spark, tmp_path, monkeypatch):
    # A made-up address, and a redaction that overlooks it.
    monkeypatch.setattr(export, "redacted", lambda c: c)
    table = spark.createDataFrame([("write to ann@site.org",)], "note string")
    with pytest.raises(GateFailure, match="notes"):
        export.export_masked(spark, {"notes": table}, f"file://{tmp_path}/control")
    assert published(spark, "shared", f"file://{tmp_path}/control") == {}

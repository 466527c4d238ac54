import datetime as dt
import hashlib
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.plans import warehouse as w
from tests.compare import assert_same_rows

CASES = [
    (w.staging_build, w.STAGING_BUILD_SQL),
    (w.snapshot_reload, w.SNAPSHOT_RELOAD_SQL),
    (w.partitioned_sink, w.PARTITIONED_SINK_SQL),
    (w.warehouse_full_refresh, w.WAREHOUSE_FULL_REFRESH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d)


def test_partitions_hold_only_their_date(spark, sf_dir, tmp_path):
    target = str(tmp_path / "changes")
    src = spark.read.parquet(f"{sf_dir}/order_changes.parquet")
    w.write_partitioned(src, target, "ingest_date", "order_id", "captured_at")
    back = spark.read.parquet(target)
    assert back.where(F.col("ingest_date") != F.to_date("captured_at")).count() == 0
    day = back.select("ingest_date").first()[0]
    one = spark.read.parquet(target).where(F.col("ingest_date") == F.lit(day))
    assert "PartitionFilters: [isnotnull(ingest_date" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == src.where(F.to_date("captured_at") == F.lit(day)).count()


def test_file_manifest_and_discovery(spark, sf_dir):
    got = {r.file_name: (r.size_bytes, r.sha256) for r in w.file_manifest(spark, sf_dir).collect()}
    for name in os.listdir(sf_dir):
        data = open(os.path.join(sf_dir, name), "rb").read()
        assert got[name] == (len(data), hashlib.sha256(data).hexdigest())
    disc = {r.table_name: (r.matched_file, r.status, r.run_status) for r in w.file_discovery(spark, sf_dir).collect()}
    assert disc["order_items"] == ("order_items.parquet", "found", "ok")
    files = spark.createDataFrame([("A/Buyers.parquet", "Buyers.parquet", 1), ("x/sellers_v2.parquet",
                                   "sellers_v2.parquet", 1), ("x/sellers.parquet", "sellers.parquet", 1)],
                                  "path string, file_name string, size_bytes long")
    d2 = {r.table_name: (r.matched_file, r.status, r.run_status)
          for r in w.build_file_discovery(spark, files, ["buyers", "sellers", "leads"]).collect()}
    assert d2 == {"buyers": ("Buyers.parquet", "found", "partial"), "sellers": ("sellers.parquet", "found", "partial"),
                  "leads": (None, "missing", "partial")}


def test_large_files_are_hashed_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(w, "WHOLE_FILE_BYTES", 1_000)
    # Made-up bytes, not real tables.
    noise = random.Random(5).randbytes(300_000)
    files = {"a.parquet": noise, "b [1].parquet": noise + b"\n", "c.parquet": b"\n" * 5_000, "small.parquet": b"x\n", "d.csv": noise}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = {r.file_name: (r.size_bytes, r.sha256) for r in w.build_file_manifest(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {name: (len(data), hashlib.sha256(data).hexdigest()) for name, data in files.items()}


def test_rollup_refresh_skips_unchanged(spark, sf_dir, tmp_path):
    from strata.sources.tables import Sources
    s = Sources(spark, sf_dir)
    tables = {t: s.table(t) for t in w.ROLLUP_INPUTS}
    root = str(tmp_path / "rollups")
    first = {r.rollup_name: r for r in w.refresh_rollups(spark, tables, root, dt.datetime(2025, 1, 3)).collect()}
    assert {r.status for r in first.values()} == {"refreshed"}
    again = {r.rollup_name: r for r in w.refresh_rollups(spark, tables, root, dt.datetime(2025, 1, 4)).collect()}
    assert {r.status for r in again.values()} == {"skipped"}
    assert again["review_ratings"].last_refreshed == dt.datetime(2025, 1, 3)
    changed = dict(tables, order_reviews=tables["order_reviews"].limit(10))
    third = {r.rollup_name: r.status for r in w.refresh_rollups(spark, changed, root, dt.datetime(2025, 1, 5)).collect()}
    assert third["review_ratings"] == "refreshed" and third["category_sales"] == "skipped"


def test_full_refresh_rerun_same_counts(spark, sf_dir, tmp_path):
    wh = w.Warehouse(str(tmp_path / "wh"))
    a = sorted(tuple(r) for r in w.refresh_warehouse(spark, sf_dir, wh, "r1", dt.datetime(2025, 1, 3),
                                                      with_rollups=False).collect())
    b = sorted(tuple(r) for r in w.refresh_warehouse(spark, sf_dir, wh, "r2", dt.datetime(2025, 1, 3),
                                                      with_rollups=False).collect())
    assert a == b
    assert spark.read.parquet(wh.table("raw", "sellers")).count() == a[[r[0] for r in a].index("sellers")][1]
    gates = {r.gate_id: r.status for r in w.warehouse_gates(spark, wh, w.EXTRACT_TABLES).collect()}
    assert gates["raw_tables"] == "PASS" and gates["provenance"] == "PASS"


@pytest.mark.parametrize("table", w.EXTRACT_TABLES)
def test_staged_rows_are_published_without_a_shuffle(spark, sf_dir, table):
    keys = w.CURATED[table][2]
    staged = spark.createDataFrame(spark.read.parquet(f"{sf_dir}/{table}.parquet").dropDuplicates(keys).limit(50).toArrow())
    published = w.CURATED[table][1](staged)
    assert "Exchange" not in published._jdf.queryExecution().executedPlan().toString()
    assert sorted(published.select(keys).collect()) == sorted(staged.select(keys).collect())


def test_registry_and_extract(spark, sf_dir):
    reg = w.register_sources(spark, sf_dir).collect()
    assert len(reg) == 12 and all(r.keys_present for r in reg)
    ext = w.jdbc_incremental_extract(spark, sf_dir)
    src = spark.read.parquet(f"{sf_dir}/order_changes.parquet")
    assert ext.count() == src.where("captured_at > TIMESTAMP_NTZ'2024-06-29 23:55:00'").count()
    assert ext.agg(F.max("_fetch_batch")).collect()[0][0] >= 0


def test_discovery_ignores_the_case_of_the_suffix(spark):
    files = spark.createDataFrame([("BUYERS.PARQUET",), ("leads_1.parquet",), ("LEADS.parquet",)], "file_name string")
    got = {r.table_name: r.matched_file for r in w.build_file_discovery(spark, files, ["buyers", "leads", "sellers"]).collect()}
    assert got == {"buyers": "BUYERS.PARQUET", "leads": "leads_1.parquet", "sellers": None}


def test_csv_files_are_read_in_parts_unless_fields_hold_line_breaks(spark, tmp_path):
    # Made-up deliveries.
    plain = 'a,b\r\n1,"x, \\"y\\""\r\n2,\r\n 3 ,z\r\n'
    broken = 'a,b\n1,"x\ny"\n2,z\n'
    for name, text, want in (("plain", plain, [("1", 'x, "y"'), ("2", None), (" 3 ", "z")]), ("broken", broken, [("1", "x\ny"), ("2", "z")])):
        path = tmp_path / f"{name}.csv"
        path.write_bytes(text.encode())
        assert w.rows_are_lines(spark, str(path)) == (name == "plain")
        got = w.ingest_csv(spark, str(path), ["a", "b"], str(tmp_path / name), "r", w.FULL_REFRESH_AS_OF, "s", "t", audit_root=str(tmp_path / "audit"))
        assert sorted((r.a, r.b) for r in got.table.collect()) == sorted(want)


def test_large_csv_file_is_shared_by_tasks(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("a,b\n" + "".join(f"{i},{'x' * 50}\n" for i in range(20000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        got = w.ingest_csv(spark, str(path), ["a", "b"], str(tmp_path / "raw"), "r", w.FULL_REFRESH_AS_OF, "s", "t", audit_root=str(tmp_path / "audit"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got.rows_written == got.table.select("a").distinct().count() == 20000
    assert len(list((tmp_path / "raw").glob("part-*.parquet"))) > 3


def test_staged_rows_carry_the_hash_of_their_raw_row(spark, tmp_path):
    wh = w.Warehouse(str(tmp_path))
    rows = [("a", "x", "null"), ("a", "x", "null"), ("b", "y", None)]
    source = spark.createDataFrame(rows, "seller_id string, seller_city string, seller_state string")
    assert w.land(source, "sellers", wh, "r", w.FULL_REFRESH_AS_OF, ["seller_id"]) == (3, 2)
    raw, staged = (spark.read.parquet(wh.table(*where)) for where in (("raw", "sellers"), ("staging", "stg_market_sellers")))
    assert staged.columns == raw.columns
    hashes = {(r.seller_id, r._payload_hash) for r in raw.collect()}
    assert {(r.seller_id, r._payload_hash) for r in staged.collect()} == hashes and staged.where("seller_state is not null").isEmpty()
    files = [pq.ParquetFile(f).metadata for f in tmp_path.glob("*/*.parquet/part-*")]
    assert {f.row_group(0).column(0).compression for f in files if f.num_row_groups} == {"ZSTD"}

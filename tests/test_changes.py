import datetime as dt

import pytest

from strata.operators.merge import DuplicateSourceKeys, check_unique, merge_frames
from strata.plans import changes as ch
from strata.sources.control import GateFailure
from strata.sources.tables import SCHEMAS, Sources
from tests.compare import assert_same_rows

CASES = [
    (ch.cdc_events, ch.CDC_EVENTS_SQL),
    (ch.cdc_apply_orders, ch.CDC_APPLY_SQL),
    (ch.hash_change_detect, ch.HASH_CHANGE_DETECT_SQL),
    (ch.deleted_keys, ch.DELETED_KEYS_SQL),
    (ch.late_data_lookback, ch.LATE_DATA_LOOKBACK_SQL),
    (ch.batch_extract, ch.BATCH_EXTRACT_SQL),
    (ch.retention_filter, ch.RETENTION_FILTER_SQL),
    (ch.incremental_order_sync, ch.INCREMENTAL_ORDER_SYNC_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d)


def test_merge_literal(spark):
    t = spark.createDataFrame([(1, "A"), (2, "B")], "k int, v string")
    s = spark.createDataFrame([(2, "B_UPDATED", False), (3, "C_NEW", False), (1, None, True)],
                              "k int, v string, d boolean")
    assert sorted(tuple(r) for r in merge_frames(t, s, ["k"], "d").collect()) == [(2, "B_UPDATED"), (3, "C_NEW")]
    with pytest.raises(DuplicateSourceKeys):
        check_unique(spark.createDataFrame([(1,), (1,)], "k int"), ["k"])


def test_sync_restart_gives_same_table(spark, sf_dir, tmp_path):
    log = Sources(spark, sf_dir).order_changes.where("captured_at > TIMESTAMP_NTZ'2024-05-10 00:00:00'")
    path, whole = str(tmp_path / "orders"), str(tmp_path / "whole")
    ch.sync_orders(spark, log, path, stop_after=3)          # stop after three batches
    batch, early = ch.last_watermark(spark, path)
    assert batch == 3
    ch.sync_orders(spark, log, path)                        # resume from the last watermark
    ch.sync_orders(spark, log, whole)
    final_wm = log.agg({"captured_at": "max"}).collect()[0][0]
    orders = lambda root: sorted(map(str, ch.current_orders(ch.order_state(spark, root)).collect()))
    assert early < final_wm and ch.last_watermark(spark, path)[1] == final_wm
    assert orders(path) == orders(whole)
    # A rerun re-reads the lookback window; applying it again leaves the same orders.
    ch.sync_orders(spark, log, path)
    assert orders(path) == orders(whole) and ch.last_watermark(spark, path)[1] == final_wm


def test_a_failed_batch_does_not_move_the_watermark(spark, tmp_path):
    rows = [(1, "INSERT", "a", "new", 1.0, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5)),
            (2, "INSERT", None, "new", 1.0, dt.datetime(2024, 2, 5), dt.datetime(2024, 2, 5))]
    log = spark.createDataFrame(rows, SCHEMAS["order_changes"])
    with pytest.raises(GateFailure):
        ch.sync_orders(spark, log, str(tmp_path / "orders"))
    assert ch.last_watermark(spark, str(tmp_path / "orders")) == (1, dt.datetime(2024, 1, 5))


def test_lookback_literal(spark):
    rows = [(1, dt.datetime(2024, 6, 29, 23, 54)), (2, dt.datetime(2024, 6, 29, 23, 56)),
            (3, dt.datetime(2024, 6, 30, 0, 0)), (4, dt.datetime(2024, 7, 1))]
    df = spark.createDataFrame(rows, "k int, captured_at timestamp_ntz")
    got = [r.k for r in ch.incremental_read(df, "captured_at", dt.datetime(2024, 6, 30)).collect()]
    assert sorted(got) == [2, 3, 4]
    assert ch.incremental_read(df, "captured_at", None).count() == 4


def test_apply_retention_rewrites_only_expired_partitions(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F
    path = str(tmp_path / "raw_changes")
    log = Sources(spark, sf_dir).order_changes.withColumn("ingest_date", F.to_date("captured_at"))
    log.write.partitionBy("ingest_date").parquet(path)
    as_of = dt.datetime(2025, 1, 3)
    removed = ch.apply_retention(spark, path, "ingest_date", "captured_at", as_of)
    kept = spark.read.parquet(path).drop("ingest_date")
    exp = ch.retained(Sources(spark, sf_dir).order_changes, "captured_at", as_of)
    assert kept.count() == exp.count()
    assert removed == log.count() - exp.count()
    assert kept.exceptAll(exp).count() == 0 and exp.exceptAll(kept).count() == 0

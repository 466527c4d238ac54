import shutil

import pytest

from strata.plans import changes as ch
from strata.streaming import changes as st
from tests.compare import assert_same_rows

CASES = [
    (st.stream_dedup_changes, st.STREAM_DEDUP_CHANGES_SQL),
    (st.change_rate_by_hour, st.CHANGE_RATE_BY_HOUR_SQL),
    (st.streaming_order_changes, ch.INCREMENTAL_ORDER_SYNC_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d)


@pytest.mark.parametrize("newest_first", [False, True])
def test_streams_survive_restart_and_batch_sizes(spark, sf_dir, tmp_path, newest_first):
    # The log is split by capture time into files that arrive in two deliveries; the stream stops in between.
    parts = tmp_path / "parts"
    spark.read.parquet(f"{sf_dir}/order_changes.parquet").repartitionByRange(6, "captured_at") \
        .write.parquet(str(parts))
    files = sorted((p for p in parts.iterdir() if p.name.endswith(".parquet")),
                   key=lambda p: int(p.name.split("-")[1]), reverse=newest_first)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for f in files[:3]:
        shutil.copy(f, inbox / f.name)
    orders_root, ck = str(tmp_path / "orders"), str(tmp_path / "ck_orders")
    counts_root, ck2 = str(tmp_path / "counts"), str(tmp_path / "ck_counts")
    dedup_sink, ck3 = str(tmp_path / "dedup"), str(tmp_path / "ck_dedup")
    for _ in range(2):
        st.run_order_stream(spark, str(inbox), orders_root, ck, max_files_per_trigger=1)
        hourly = st.run_hourly_counts(spark, str(inbox), counts_root, ck2, max_files_per_trigger=2)
        st.run_dedup(spark, str(inbox), dedup_sink, ck3, max_files_per_trigger=1)
        for f in files[3:]:
            shutil.copy(f, inbox / f.name)
    assert ch.last_watermark(spark, orders_root)[0] >= 5
    got = sorted(tuple(r) for r in ch.current_orders(ch.order_state(spark, orders_root)).collect())
    exp = sorted(tuple(r) for r in st.streaming_order_changes(spark, sf_dir).collect())
    assert got == exp
    counts = sorted(tuple(r) for r in hourly.collect())
    exp_counts = sorted(tuple(r) for r in st.change_rate_by_hour(spark, sf_dir).collect())
    assert counts == exp_counts
    src = spark.read.parquet(f"{sf_dir}/order_changes.parquet")
    assert spark.read.parquet(dedup_sink).count() == src.select("change_seq").distinct().count()

from collections import defaultdict, deque

import pytest

from strata.plans import assistant as a
from tests.compare import assert_same_rows

CASES = [
    (a.latency_percentiles, a.LATENCY_PERCENTILES_SQL),
    (a.category_pass_rates, a.CATEGORY_PASS_RATES_SQL),
    (a.stage_latency_shares, a.STAGE_LATENCY_SHARES_SQL),
    (a.scan_cost, a.SCAN_COST_SQL),
    (a.cache_hit_ratio, a.CACHE_HIT_RATIO_SQL),
    (a.sliding_rate, a.SLIDING_RATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d)


def brute_force_admission(rows, limit=10, window_us=60_000_000):
    by_user = defaultdict(list)
    for r in rows:
        by_user[r.user_id].append(r)
    out = {}
    for reqs in by_user.values():
        reqs.sort(key=lambda r: (r.asked_at, r.request_id))
        admitted = deque()
        for r in reqs:
            t = r.asked_at
            while admitted and (t - admitted[0]).total_seconds() * 1e6 > window_us:
                admitted.popleft()
            ok = len(admitted) < limit
            if ok:
                admitted.append(t)
            out[r.request_id] = ok
    return out


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_rate_admission_matches_sequential_replay(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.request_id: r.admitted for r in a.rate_admission(spark, d).collect()}
    src = spark.read.parquet(f"{d}/question_log.parquet").select("request_id", "user_id", "asked_at").collect()
    assert got == brute_force_admission(src)


def test_rate_admission_bursts_literal(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, 7, t0 + dt.timedelta(seconds=i)) for i in range(15)]          # 15 in 15 s: 10 admitted
    rows += [(100 + i, 7, t0 + dt.timedelta(seconds=61 + i)) for i in range(3)]  # window frees up
    rows += [(200, 7, t0 + dt.timedelta(seconds=30))]                          # same user, mid burst
    df = spark.createDataFrame(rows, "request_id long, user_id long, asked_at timestamp_ntz")
    got = {r.request_id: r.admitted for r in a.build_rate_admission(df).collect()}
    class R:
        def __init__(self, t):
            self.request_id, self.user_id, self.asked_at = t
    assert got == brute_force_admission([R(t) for t in rows])
    assert sum(got.values()) == 13


def test_approx_percentiles_rank_error(spark, sf_dir):
    got = a.approx_latency_percentiles(spark, sf_dir).collect()
    src = spark.read.parquet(f"{sf_dir}/question_log.parquet").where("latency_ms IS NOT NULL") \
        .select("category", "status", "latency_ms").collect()
    groups = defaultdict(list)
    for r in src:
        groups[(r.category, r.status)].append(r.latency_ms)
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.category, r.status)])
        assert r.requests == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert vals[0] <= est <= vals[-1]
            below = sum(v < est for v in vals) / len(vals)
            at_most = sum(v <= est for v in vals) / len(vals)
            assert below - 0.01 <= q <= at_most + 0.01 + 1.0 / len(vals)

import json

import pytest

from strata.plans import control as c
from tests.compare import assert_same_rows

CASES = [
    (c.run_history, c.RUN_HISTORY_SQL),
    (c.last_successful_run, c.LAST_SUCCESSFUL_RUN_SQL),
    (c.quality_status, c.QUALITY_STATUS_SQL),
    (c.current_watermark, c.CURRENT_WATERMARK_SQL),
    (c.watermark_advance_audit, c.WATERMARK_ADVANCE_AUDIT_SQL),
    (c.alerts_from_results, c.ALERTS_FROM_RESULTS_SQL),
    (c.audit_tail, c.AUDIT_TAIL_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d)


def test_lineage_three_hops_per_run(spark, sf_dir):
    rows = c.lineage_events(spark, sf_dir).collect()
    runs = {r.run_id for r in rows}
    assert len(rows) == 3 * len(runs)
    for r in rows:
        ev = json.loads(r.event_json)
        assert ev["runId"] == r.run_id
        assert [x["layer"] for x in ev["outputs"]] == ["raw", "staging", "curated"]

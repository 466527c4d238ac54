import pytest

from strata.plans import fulfilment as fu
from tests.compare import assert_same_rows

CASES = [
    (fu.late_delivery_by_state, fu.LATE_DELIVERY_BY_STATE_SQL),
    (fu.seller_sla_breaches, fu.SELLER_SLA_BREACHES_SQL),
    (fu.payment_installment_mix, fu.PAYMENT_INSTALLMENT_MIX_SQL),
    (fu.review_response_time, fu.REVIEW_RESPONSE_TIME_SQL),
    (fu.seller_cohort_revenue, fu.SELLER_COHORT_REVENUE_SQL),
    (fu.buyer_state_flows, fu.BUYER_STATE_FLOWS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d)

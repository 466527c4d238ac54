import pytest

from strata.plans import curated
from tests.compare import assert_same_rows

CASES = [
    (curated.fact_marketplace_order, curated.FACT_ORDER_SQL),
    (curated.fact_marketplace_order_item, curated.FACT_ORDER_ITEM_SQL),
    (curated.fact_closed_deal, curated.FACT_CLOSED_DEAL_SQL),
    (curated.fact_marketing_lead, curated.FACT_MARKETING_LEAD_SQL),
    (curated.order_payment_summary, curated.ORDER_PAYMENT_SUMMARY_SQL),
    (curated.delivery_performance, curated.DELIVERY_PERFORMANCE_SQL),
    (curated.marketing_funnel_view, curated.MARKETING_FUNNEL_VIEW_SQL),
    (curated.dim_marketplace_customer, curated.DIM_MARKETPLACE_CUSTOMER_SQL),
    (curated.dim_marketplace_seller, curated.DIM_MARKETPLACE_SELLER_SQL),
    (curated.dim_marketplace_product, curated.DIM_MARKETPLACE_PRODUCT_SQL),
    (curated.fact_marketplace_payment, curated.FACT_MARKETPLACE_PAYMENT_SQL),
    (curated.fact_marketplace_review, curated.FACT_MARKETPLACE_REVIEW_SQL),
    (curated.review_sentiment, curated.REVIEW_SENTIMENT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d)

"""Each query with reference SQL gives the same multiset of rows as DuckDB."""

import pytest

from cartwright.plans import checkout, sales_reports, shipping
from tests.compare import assert_same, duck

PAIRS = [
    (sales_reports.category_sales_report, sales_reports.CATEGORY_SALES_REPORT_SQL),
    (sales_reports.category_revenue_daily, sales_reports.CATEGORY_REVENUE_DAILY_SQL),
    (sales_reports.product_revenue_topk, sales_reports.PRODUCT_REVENUE_TOPK_SQL),
    (sales_reports.category_revenue_share, sales_reports.CATEGORY_REVENUE_SHARE_SQL),
    (sales_reports.running_revenue_by_category, sales_reports.RUNNING_REVENUE_BY_CATEGORY_SQL),
    (sales_reports.revenue_moving_average_7d, sales_reports.REVENUE_MOVING_AVERAGE_7D_SQL),
    (checkout.catalog_typed, checkout.CATALOG_TYPED_SQL),
    (checkout.catalog_current, checkout.CATALOG_CURRENT_SQL),
    (checkout.catalog_rejects, checkout.CATALOG_REJECTS_SQL),
    (checkout.geo_hierarchy_flatten, checkout.GEO_HIERARCHY_FLATTEN_SQL),
    (checkout.order_lines_enrich, checkout.ORDER_LINES_ENRICH_SQL),
    (checkout.issue_and_delivery_days, checkout.ISSUE_AND_DELIVERY_DAYS_SQL),
    (checkout.cumulative_weights, checkout.CUMULATIVE_WEIGHTS_SQL),
    (checkout.weighted_product_assign, checkout.WEIGHTED_PRODUCT_ASSIGN_SQL),
    (checkout.weighted_city_assign, checkout.WEIGHTED_CITY_ASSIGN_SQL),
    (checkout.unknown_product_lines, checkout.UNKNOWN_PRODUCT_LINES_SQL),
    (checkout.orphan_checkout_lines, checkout.ORPHAN_CHECKOUT_LINES_SQL),
    (checkout.checkouts_without_lines, checkout.CHECKOUTS_WITHOUT_LINES_SQL),
    (checkout.checkout_revenue_by_region, checkout.CHECKOUT_REVENUE_BY_REGION_SQL),
    (shipping.shipping_status_current, shipping.SHIPPING_STATUS_CURRENT_SQL),
    (shipping.order_status_timeline, shipping.ORDER_STATUS_TIMELINE_SQL),
    (shipping.status_funnel, shipping.STATUS_FUNNEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)

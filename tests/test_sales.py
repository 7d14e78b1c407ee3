import datetime as dt

import pytest

from shelfwise.operators import sales
from tests.compare import compare
from tests.conftest import data_path, duck

AS_OF = dt.date(2026, 1, 1)
DAY = dt.date(2025, 12, 31)

CASES = {
    "daily_sales_report": (lambda t: sales.daily_sales_report(t), sales.DAILY_SALES_REPORT_SQL),
    "best_selling_products": (lambda t: sales.best_selling_products(t), sales.BEST_SELLING_PRODUCTS_SQL),
    "category_sales_report": (lambda t: sales.category_sales_report(t), sales.CATEGORY_SALES_REPORT_SQL),
    "peak_hours": (lambda t: sales.peak_hours(t), sales.PEAK_HOURS_SQL),
    "seasonal_trends": (lambda t: sales.seasonal_trends(t), sales.SEASONAL_TRENDS_SQL),
    "sales_by_date": (lambda t: sales.sales_by_date(t, DAY), sales.SALES_BY_DATE_SQL),
    "recent_sales": (lambda t: sales.recent_sales(t), sales.RECENT_SALES_SQL),
    "sale_details": (lambda t: sales.sale_details(t), sales.SALE_DETAILS_SQL),
    "category_monthly_trends": (lambda t: sales.category_monthly_trends(t, AS_OF), sales.CATEGORY_MONTHLY_TRENDS_SQL),
    "category_trend_head": (lambda t: sales.category_trend_head(t, AS_OF), sales.CATEGORY_TREND_HEAD_SQL),
    "payment_method_mix": (lambda t: sales.payment_method_mix(t), sales.PAYMENT_METHOD_MIX_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder, request):
    from shelfwise.sources.tables import StoreTables

    run, sql = CASES[name]
    t = StoreTables.read(spark, data_path(folder))
    compare(run(t), duck(data_path(folder)), sql)


def test_daily_sales_range_is_inclusive(spark):
    from shelfwise.sources.tables import StoreTables

    t = StoreTables.read(spark, data_path("sf0.01"))
    out = sales.daily_sales_report(t, dt.date(2025, 12, 1), dt.date(2025, 12, 31))
    dates = [r["date"] for r in out.collect()]
    assert min(dates) == dt.date(2025, 12, 1) and max(dates) == dt.date(2025, 12, 31)
    assert None not in dates

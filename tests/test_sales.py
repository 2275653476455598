import pytest

from quarry.plans import sales
from tests.compare import assert_same_rows

CASES = [
    (sales.sales_latest_version, sales.CURRENT_SALES_SQL),
    (sales.sales_running_total, sales.SALES_RUNNING_TOTAL_SQL),
    (sales.sales_running_max_price, sales.SALES_RUNNING_MAX_PRICE_SQL),
    (sales.sales_prev_qty, sales.SALES_PREV_QTY_SQL),
    (sales.sales_lead_qty, sales.SALES_LEAD_QTY_SQL),
    (sales.sales_trailing_mean_3, sales.SALES_TRAILING_MEAN_3_SQL),
    (sales.sales_expanding_mean, sales.SALES_EXPANDING_MEAN_SQL),
    (sales.sales_expanding_mean_inclusive, sales.SALES_EXPANDING_MEAN_INCLUSIVE_SQL),
    (sales.sales_one_store_running_total, sales.SALES_ONE_STORE_RUNNING_TOTAL_SQL),
    (sales.sales_series_summary, sales.SALES_SERIES_SUMMARY_SQL),
    (sales.store_daily_running_total, sales.STORE_DAILY_RUNNING_TOTAL_SQL),
    (sales.sales_region_totals, sales.SALES_REGION_TOTALS_SQL),
    (sales.sales_top_products, sales.SALES_TOP_PRODUCTS_SQL),
    (sales.sales_series_rank, sales.SALES_SERIES_RANK_SQL),
    (sales.doubled_quantities, sales.DOUBLED_QUANTITIES_SQL),
    (sales.sales_price_changes, sales.SALES_PRICE_CHANGES_SQL),
    (sales.sales_late_loads, sales.SALES_LATE_LOADS_SQL),
    (sales.sales_window_measures, sales.SALES_WINDOW_MEASURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), sql, base)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    from tests.compare import duck

    base = f"{data_root}/{folder}"
    cur = duck(sales.CURRENT_SALES_SQL, base).to_pylist()
    by_store = {}
    for r in cur:
        if r["sales_qty"] is not None:
            by_store.setdefault(r["store_code"], []).append(r["sales_qty"])
    got = {r["store_code"]: r for r in sales.sales_qty_quantiles(spark, base).collect()}
    assert set(got) == set(by_store)
    for store, qs in by_store.items():
        n = len(qs)
        g = got[store]
        assert g["qty_rows"] == n
        for q, v in ((0.5, g["p50_qty"]), (0.9, g["p90_qty"])):
            at_most = sum(1 for x in qs if x <= v)
            at_least = sum(1 for x in qs if x >= v)
            assert at_most >= (q - 0.01) * n and at_least >= (1 - q - 0.01) * n, (store, q, v)


def test_window_job_rerun_replaces_table_without_deleting(spark, data_root):
    import os

    base = f"{data_root}/sf0.001"
    first = sales.sales_window_measures(spark, base, table="window_rerun")
    first_files = [f[len("file:"):] if f.startswith("file:") else f for f in first.inputFiles()]
    second = sales.sales_window_measures(spark, base, table="window_rerun")
    assert second.count() == first.count()
    assert set(second.inputFiles()).isdisjoint(first_files)
    assert all(os.path.exists(f) for f in first_files)

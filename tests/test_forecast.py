"""Weekday forecasts against SQL and against a least-squares solver."""

import datetime as dt
import random

import numpy as np
import pytest

from quarry.ml.weekday_trend import forecast_week
from quarry.plans import sales
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_forecast_matches_sql(spark, data_root, folder):
    assert_same_rows(sales.sales_forecast(spark, f"{data_root}/{folder}"), sales.SALES_FORECAST_SQL, f"{data_root}/{folder}", rel=1e-7)


def _fit(days, day):
    """Value at ``day`` of the least-squares fit; None where it is not determined."""
    weekdays = sorted({d.weekday() for d, _ in days})
    if day.weekday() not in weekdays or len(weekdays) == len(days):
        return None
    row = lambda d: [float(d.weekday() == w) for w in weekdays] + [(d - days[0][0]).days / 100]
    solved = np.linalg.lstsq(np.array([row(d) for d, _ in days]), np.array([float(v) for _, v in days]), rcond=None)[0]
    return float(row(day) @ solved)


def test_forecast_matches_a_solver_on_sparse_series(spark):
    # Series made up for the test: 0 to 30 days with gaps, NULL values and a NULL key.
    draw, series = random.Random(8), {}
    for key in [None, *"abcdefghijklmnop"]:
        days = sorted(draw.sample(range(60), draw.choice([1, 2, 7, 8, 9, 15, 30])))
        series[key] = [(dt.date(2024, 2, 1) + dt.timedelta(d), draw.choice([None, 0, 3, 8, 50])) for d in days]
    rows = [(k, d, v) for k, days in series.items() for d, v in days]
    got = forecast_week(spark.createDataFrame(rows, "k string, day date, v int"), ["k"], "day", "v").collect()
    known = {k: [(d, v) for d, v in days if v is not None] for k, days in series.items()}
    assert len(got) == 7 * sum(bool(days) for days in known.values())
    for r in got:
        days = known[r.k]
        assert 1 <= (r.forecast_date - days[-1][0]).days <= 7
        assert r.expected == pytest.approx(_fit(days, r.forecast_date), abs=1e-6)
        past = [(v, _fit(days[:-7], d)) for d, v in days[-7:]]
        errors = [abs(v - e) for v, e in past if e is not None]
        assert r.past_error == pytest.approx(np.mean(errors) if errors else None, abs=1e-6)

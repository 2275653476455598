"""Forecast many daily series at once from a level per weekday plus one slope.

The least-squares slope follows from sums within each weekday, so a series is
fitted by two aggregations and no model is trained per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7


def _weekday_fit(value: Column, name: str) -> list[Column]:
    """Mean day and value of one weekday, and what its days add to the slope."""
    level = F.struct(F.regr_avgx(value, F.col("day")).alias("day"), F.regr_avgy(value, F.col("day")).alias("value"))
    return [
        F.when(F.count(value) > 0, level).alias(f"{name}_level"),
        F.regr_sxy(value, F.col("day")).alias(f"{name}_sxy"), F.regr_sxx(value, F.col("day")).alias(f"{name}_sxx"),
    ]


def _series_fit(name: str) -> Column:
    """Levels by weekday and the slope; the slope is NULL unless some weekday has two days."""
    levels = F.map_from_entries(F.collect_list(F.struct("weekday", f"{name}_level")))
    slope = F.sum(f"{name}_sxy") / F.nullif(F.sum(f"{name}_sxx"), F.lit(0.0))
    return F.struct(levels.alias("levels"), slope.alias("slope")).alias(name)


def _expected(fit: Column, weekday: Column, day: Column) -> Column:
    level = F.try_element_at(fit["levels"], weekday)
    return level["value"] + fit["slope"] * (day - level["day"])


def forecast_week(recorded: DataFrame, keys: Sequence[str], day_col: str, value_col: str) -> DataFrame:
    """Expected values of the seven days after each series' last one.

    ``recorded`` has one row per series and day. Returns the keys,
    ``forecast_date``, ``expected`` and ``past_error``: how far the series' last
    seven recorded values lay, on average, from a fit on the earlier ones.
    ``expected`` is NULL for a weekday without a record, and if no weekday was
    recorded twice; ``past_error`` if no past day could be forecast. NULL days
    and values are left out.
    """
    known = recorded.filter(F.col(day_col).isNotNull() & F.col(value_col).isNotNull())
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(day_col))
    last_day = F.first(day_col).over(latest_first)
    days = known.select(
        *keys, last_day.alias("last_day"), F.weekday(day_col).alias("weekday"), F.datediff(day_col, last_day).alias("day"),
        F.col(value_col).cast("double").alias("value"), (F.row_number().over(latest_first) <= WEEK).alias("recent"),
    )
    recent = F.collect_list(F.when(F.col("recent"), F.struct("weekday", "day", "value")))
    weekdays = days.groupBy(*keys, "last_day", "weekday").agg(
        *_weekday_fit(F.col("value"), "whole"), *_weekday_fit(F.when(~F.col("recent"), F.col("value")), "earlier"), recent.alias("recent")
    )
    series = weekdays.groupBy(*keys, "last_day").agg(_series_fit("whole"), _series_fit("earlier"), F.flatten(F.collect_list("recent")).alias("recent"))
    errors = F.transform("recent", lambda r: F.abs(r["value"] - _expected(F.col("earlier"), r["weekday"], r["day"])))
    errors = F.filter(errors, lambda e: e.isNotNull())
    past_error = F.aggregate(errors, F.lit(0.0), lambda total, e: total + e) / F.nullif(F.size(errors), F.lit(0))
    ahead = series.select(*keys, "last_day", "whole", past_error.alias("past_error"), F.explode(F.sequence(F.lit(1), F.lit(WEEK))).alias("ahead"))
    date = F.date_add("last_day", F.col("ahead"))
    return ahead.select(*keys, date.alias("forecast_date"), _expected(F.col("whole"), F.weekday(date), F.col("ahead")).alias("expected"), "past_error")

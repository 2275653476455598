"""Daily store sales: current rows, series measures, rankings and totals.

Raw ``store_sales`` holds repeated deliveries: late loads, re-sent corrections
with a newer ``loaded_at`` and exact repeats. Every measure works on the
*current rows*: one per (store_code, product_code, sales_date), the latest
load winning, then the higher quantity, price and revenue (NULL lowest).

A series is one (store_code, product_code) ordered by sales_date; "previous"
means the previous recorded row of the series, whatever the gap in days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.ml.weekday_trend import forecast_week
from quarry.operators.mapping import map_values
from quarry.operators.merge import KeyedTable, merge_in_batches
from quarry.operators.ranking import global_rank, top_k
from quarry.operators.series import Series
from quarry.operators.versions import latest_per_key
from quarry.session import checkpointed, fresh_path, table_path
from quarry.sources.catalog import replace_table
from quarry.sources.csv import read_csv
from quarry.sources.schemas import STORE_SALES
from quarry.sources.tables import read_table, table_glob
from quarry.streaming.lines import merge_rows, read_lines

SALES_KEY = ["store_code", "product_code", "sales_date"]
SALES_VERSION = ["loaded_at", "sales_qty", "price", "sales_rev"]
FLAGSHIP_STORE = "ST00001"

SERIES = Series(["store_code", "product_code"], ["sales_date"])


def current_sales(raw: DataFrame) -> DataFrame:
    """One current row per (store, product, day), all seven columns unchanged."""
    return latest_per_key(raw, SALES_KEY, SALES_VERSION)


def load_current_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of ``store_sales`` under ``base_dir``."""
    return current_sales(read_table(spark, base_dir, "store_sales"))


def load_series_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows, already partitioned by series: versions and series windows share one shuffle."""
    return current_sales(read_table(spark, base_dir, "store_sales").repartition(*SERIES.keys))


def sales_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw daily sales reduced to one current row per store, product and day."""
    return load_current_sales(spark, base_dir)


def with_window_measures(current: DataFrame) -> DataFrame:
    """All series measures of the sales window job, on one shared window partitioning."""
    s = SERIES
    return current.select(
        "store_code", "product_code", "sales_date", "sales_qty", "price",
        s.running_sum("sales_qty").alias("running_qty"),
        s.running_max("price").alias("running_max_price"),
        s.lag("sales_qty", 1).alias("prev_qty"),
        s.lead("sales_qty", -1).alias("prev_qty_lead"),
        s.trailing_mean("sales_qty", 3).alias("trailing_mean_3"),
        s.expanding_mean("sales_qty").alias("expanding_mean"),
    )


def sales_window_measures(
    spark: SparkSession, base_dir: str, table: str = "sales_window_measures", location: str | None = None
) -> DataFrame:
    """The sales window job: current rows with running, offset, trailing and expanding measures.

    Reads ``store_sales`` against its declared schema, reduces it to current
    rows and writes the measures as table ``table``, replacing any earlier
    run: each run writes a new folder and the table is pointed at it, so no
    earlier files are deleted. Returns the written table.
    """
    location = location or table_path(spark, table)
    measures = with_window_measures(load_series_sales(spark, base_dir))
    return replace_table(measures, table, location)


def sales_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold so far in each series, by day."""
    cur = load_series_sales(spark, base_dir)
    return cur.select(*SALES_KEY, "sales_qty", SERIES.running_sum("sales_qty").alias("running_qty"))


def sales_running_max_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest unit price seen so far in each series (a running, never falling maximum)."""
    cur = load_series_sales(spark, base_dir)
    return cur.select(*SALES_KEY, "price", SERIES.running_max("price").alias("running_max_price"))


def sales_prev_qty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold on the previous recorded day of the same series."""
    cur = load_series_sales(spark, base_dir)
    return cur.select(*SALES_KEY, "sales_qty", SERIES.lag("sales_qty", 1).alias("prev_qty"))


def sales_lead_qty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold on the next recorded day, and the value at offset minus one (the previous day)."""
    cur = load_series_sales(spark, base_dir)
    return cur.select(
        *SALES_KEY, "sales_qty",
        SERIES.lead("sales_qty", 1).alias("next_qty"),
        SERIES.lead("sales_qty", -1).alias("lead_minus_1"),
    )


def sales_trailing_mean_3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean units over the up to three previous recorded days, excluding the current one."""
    cur = load_series_sales(spark, base_dir)
    return cur.select(*SALES_KEY, "sales_qty", SERIES.trailing_mean("sales_qty", 3).alias("trailing_mean_3"))


def sales_expanding_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean units over all earlier recorded days of the series."""
    cur = load_series_sales(spark, base_dir)
    return cur.select(*SALES_KEY, "sales_qty", SERIES.expanding_mean("sales_qty").alias("expanding_mean"))


def sales_expanding_mean_inclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean units over all recorded days so far, the current one included."""
    cur = load_series_sales(spark, base_dir)
    return cur.select(
        *SALES_KEY, "sales_qty", SERIES.expanding_mean("sales_qty", include_current=True).alias("mean_so_far")
    )


def sales_one_store_running_total(spark: SparkSession, base_dir: str, store: str = FLAGSHIP_STORE) -> DataFrame:
    """Running totals per product series of one store, as the sales example displays them.

    The store filter is on the series key, so Spark applies it at the scan and
    it cannot change any total.
    """
    raw = read_table(spark, base_dir, "store_sales").filter(F.col("store_code") == F.lit(store))
    cur = current_sales(raw)
    return cur.select(*SALES_KEY, "sales_qty", SERIES.running_sum("sales_qty").alias("running_qty"))


def sales_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a series' unit price differs from its previous recorded price.

    Only days where both prices are known count; the change is the new price
    minus the previous one.
    """
    cur = load_series_sales(spark, base_dir)
    with_prev = cur.select(*SALES_KEY, SERIES.lag("price", 1).alias("prev_price"), "price")
    changed = with_prev.filter(F.col("prev_price") != F.col("price"))
    return changed.withColumn("price_change", F.col("price") - F.col("prev_price"))


def sales_full_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """A row for every calendar day of each series, from its first to its last recorded day.

    Days without a sales row carry the series' last known price. Each recorded
    row is extended up to the next one, so gaps are filled without a calendar
    table or a join.
    """
    cur = load_series_sales(spark, base_dir)
    by_day = Window.partitionBy(*SERIES.keys).orderBy("sales_date")
    known = F.last("price", ignorenulls=True).over(by_day)
    until = F.coalesce(F.date_sub(F.lead("sales_date").over(by_day), 1), F.col("sales_date"))
    spans = cur.select(*SALES_KEY, "sales_qty", "price", known.alias("known"), until.alias("until"))
    days = spans.withColumn("day", F.explode(F.sequence("sales_date", "until")))
    recorded = F.col("day") == F.col("sales_date")
    return days.select(
        "store_code", "product_code", F.col("day").alias("sales_date"), recorded.alias("recorded"),
        F.when(recorded, F.col("sales_qty")).alias("sales_qty"), F.when(recorded, F.col("price")).otherwise(F.col("known")).alias("price"),
    )


def sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units that each series should sell in the next seven days, and how far such forecasts were off.

    A series' sales are a level per weekday plus one slope, fitted to the days with a known quantity.
    """
    ahead = forecast_week(load_series_sales(spark, base_dir), SERIES.keys, "sales_date", "sales_qty")
    return ahead.withColumnRenamed("expected", "expected_qty")


def sales_monthly_scorecard(
    spark: SparkSession, base_dir: str, quarantine_table: str = "sales_of_unlisted_stores", location: str | None = None
) -> DataFrame:
    """Units and revenue per store and month, next to a year earlier and ranked within the region.

    Current rows of stores that the store list lacks are set aside in
    ``quarantine_table``, which replaces that of an earlier run. Raw rows are
    split by store before versions are compared, so each is shuffled once.
    """
    raw = read_table(spark, base_dir, "store_sales")
    stores = read_table(spark, base_dir, "stores").select("store_code", "region")
    unlisted = current_sales(raw.join(stores, "store_code", "left_anti"))
    replace_table(unlisted, quarantine_table, location or table_path(spark, quarantine_table))

    month = F.trunc("sales_date", "month").alias("month")
    current = current_sales(raw.join(stores, "store_code", "left_semi"))
    monthly = current.groupBy("store_code", month).agg(F.sum("sales_qty").alias("total_qty"), F.sum("sales_rev").alias("total_rev"))
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("store_code").orderBy(number).rangeBetween(-12, -12)
    compared = monthly.withColumn("qty_year_before", F.first("total_qty").over(year_before)).join(stores, "store_code")
    rank = F.rank().over(Window.partitionBy("region", "month").orderBy(F.col("total_qty").desc_nulls_last()))
    return compared.select("store_code", "month", "region", "total_qty", "total_rev", "qty_year_before", rank.alias("region_rank"))


def sales_late_loads(spark: SparkSession, base_dir: str, late_after_days: int = 7) -> DataFrame:
    """Delivery quality per store: raw rows, rows loaded late and versions superseded by newer ones.

    A row is late when its load day is more than ``late_after_days`` days
    after its sales day. Superseded versions are raw rows beyond the first
    per (store, product, day), re-sent corrections and exact repeats alike.
    Rows are counted per key first, so the per-store totals merge one row per
    key instead of every raw row.
    """
    raw = read_table(spark, base_dir, "store_sales")
    late = F.datediff(F.to_date("loaded_at"), F.col("sales_date")) > late_after_days
    per_key = raw.groupBy(*SALES_KEY).agg(F.count(F.lit(1)).alias("versions"), F.count_if(late).alias("late"))
    return per_key.groupBy("store_code").agg(
        F.sum("versions").alias("raw_rows"),
        F.sum("late").alias("late_rows"),
        F.sum(F.col("versions") - 1).alias("superseded_rows"),
    )


def sales_series_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per series: span, recorded and missing days, units sold, NULL days and top price."""
    cur = load_current_sales(spark, base_dir)
    summary = cur.groupBy("store_code", "product_code").agg(
        F.min("sales_date").alias("first_date"),
        F.max("sales_date").alias("last_date"),
        F.count(F.lit(1)).alias("recorded_days"),
        F.sum("sales_qty").alias("total_qty"),
        F.count_if(F.col("sales_qty").isNull()).alias("null_qty_days"),
        F.max("price").alias("max_price"),
    )
    span = F.datediff("last_date", "first_date").cast("bigint") + 1
    return summary.select(
        "store_code", "product_code", "first_date", "last_date", "recorded_days",
        (span - F.col("recorded_days")).alias("missing_days"),
        "total_qty", "null_qty_days", "max_price",
    )


def store_daily_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per store and day with each store's running total over days.

    Products are summed per store and day first (partially, before any
    shuffle), so even the flagship store's series is one row per day when the
    running window runs.
    """
    cur = load_current_sales(spark, base_dir)
    daily = cur.groupBy("store_code", "sales_date").agg(F.sum("sales_qty").alias("day_qty"))
    by_store = Series(["store_code"], ["sales_date"])
    return daily.select("store_code", "sales_date", "day_qty", by_store.running_sum("day_qty").alias("running_qty"))


def sales_region_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue, joined rows and selling stores per region.

    Current rows are summed per store before the join, so the join sees one
    row per store however skewed the sales are, and stores not in the store
    list drop out.
    """
    cur = load_current_sales(spark, base_dir)
    per_store = cur.groupBy("store_code").agg(
        F.sum("sales_qty").alias("qty"),
        F.sum("sales_rev").alias("rev"),
        F.count(F.lit(1)).alias("sale_rows"),
    )
    stores = read_table(spark, base_dir, "stores").select("store_code", "region")
    joined = per_store.join(stores, "store_code")
    return joined.groupBy("region").agg(
        F.sum("qty").alias("total_qty"),
        F.sum("rev").alias("total_rev"),
        F.sum("sale_rows").alias("sale_rows"),
        F.count("store_code").alias("stores_selling"),
    )


def sales_top_products(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units sold over all stores and days."""
    cur = load_current_sales(spark, base_dir)
    totals = cur.groupBy("product_code").agg(F.sum("sales_qty").alias("total_qty"))
    order = [F.col("total_qty").desc_nulls_last(), F.col("product_code").asc()]
    return top_k(totals, k, order)


def sales_series_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series ranked by total revenue, highest first; NULL totals share the last rank."""
    cur = load_current_sales(spark, base_dir)
    totals = cur.groupBy("store_code", "product_code").agg(F.sum("sales_rev").alias("total_rev"))
    # One row per series: materialised so ranking does not resolve raw sales again.
    ranked = global_rank(checkpointed(totals), "total_rev", "revenue_rank", descending=True, nulls_first=False)
    return ranked.select("store_code", "product_code", "total_rev", "revenue_rank")


def sales_qty_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily units per store.

    ``percentile_approx`` keeps a mergeable sketch per store on each task, so
    a store holding a large share of the rows never lands on a single task.
    The rank error is at most ``qty_rows / accuracy``.
    """
    cur = load_current_sales(spark, base_dir).filter(F.col("sales_qty").isNotNull())
    q = cur.groupBy("store_code").agg(
        F.count("sales_qty").alias("qty_rows"),
        F.percentile_approx("sales_qty", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("store_code", "qty_rows", F.col("q")[0].alias("p50_qty"), F.col("q")[1].alias("p90_qty"))


def doubled_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored sales row with its quantity doubled; nothing is reduced."""
    raw = read_table(spark, base_dir, "store_sales")
    doubled = map_values(raw, "sales_qty", lambda q: q * 2, output="doubled_qty")
    return doubled.select("store_code", "product_code", "sales_date", "loaded_at", "doubled_qty")


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily sales delivered as headed CSV, with column types inferred from the text.

    Inference costs an extra pass over the files and turns digit-only product
    codes into integers, dropping leading zeros.
    """
    return read_csv(spark, path, infer=True)


NO_LOAD_TIME = "no-load-time"


def load_days(raw: DataFrame) -> list:
    """Calendar days of ``loaded_at`` present in the raw sales, in order (one value per day).

    ``None`` comes first when some rows have no load time.
    """
    days = [r[0] for r in raw.select(F.to_date("loaded_at")).distinct().collect()]
    return ([None] if None in days else []) + sorted(d for d in days if d is not None)


def batch_of_day(day) -> str:
    return NO_LOAD_TIME if day is None else day.isoformat()


def write_by_load_day(raw: DataFrame, days: list, path: str) -> None:
    """Write the rows of ``days`` once, one folder ``staged_day=<day>`` per load day, so that each merge takes only its own.

    Every task gets a range of days, or a part of a large day, whatever order the
    rows come in. So a day has few files.
    """
    day = F.coalesce(F.to_date("loaded_at").cast("string"), F.lit(NO_LOAD_TIME))
    wanted = raw.withColumn("staged_day", day).filter(F.col("staged_day").isin([batch_of_day(d) for d in days]))
    wanted.repartitionByRange("staged_day", *SALES_KEY).write.partitionBy("staged_day").parquet(path)


def stage_by_load_day(raw: DataFrame, days: list) -> DataFrame:
    """The rows of ``days`` written by ``write_by_load_day`` and read back."""
    path = fresh_path(raw.sparkSession, "loads")
    write_by_load_day(raw, days, path)
    schema = T.StructType([*raw.schema, T.StructField("staged_day", T.StringType())])
    return raw.sparkSession.read.schema(schema).parquet(path)


def merge_daily_loads(spark: SparkSession, raw: DataFrame, location: str, days: list | None = None) -> DataFrame:
    """Merge raw sales loads into the keyed sales table at ``location``, one load day per commit.

    Days are merged in order; a day already committed at ``location`` is
    skipped, so a stopped run resumes with the first unmerged day. ``days``
    limits the run to those load days, in the order given (a daily run passes
    just today). Rows without a load time form their own batch, merged first;
    they lose to any timed version of their key. Returns the table after the
    last commit: the current row of every key.

    One job writes all days beside the table, in ``<location>_staged``. Each commit then moves in the files of its day.
    """
    table = sales_table(spark, location)
    done = table.merged_batches()
    wanted = [day for day in (load_days(raw) if days is None else days) if batch_of_day(day) not in done]
    staged = f"{table.location}_staged/{uuid.uuid4().hex[:12]}"
    if wanted:
        write_by_load_day(raw, wanted, staged)
    return merge_in_batches(table, ((day, f"{staged}/staged_day={day}") for day in map(batch_of_day, wanted)))


def sales_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, location, STORE_SALES, SALES_KEY, SALES_VERSION, batch_col="load_day")


def sales_daily_upsert(
    spark: SparkSession, base_dir: str, location: str | None = None, days: list | None = None
) -> DataFrame:
    """Merge the daily ``store_sales`` loads into a keyed sales table (see ``merge_daily_loads``).

    Without a ``location`` the job builds a fresh table.
    """
    raw = read_table(spark, base_dir, "store_sales")
    return merge_daily_loads(spark, raw, location or table_path(spark, "sales_daily"), days)


def stream_daily_sales(
    spark: SparkSession, base_dir: str, location: str | None = None, source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The sales loads read as a stream, each micro-batch merged into the keyed sales table.

    Called again with the same ``location`` it takes up after the last merged
    micro-batch. Returns the current row of every key.
    """
    root = (location or fresh_path(spark, "streams/daily_sales")).rstrip("/")
    loads = read_lines(spark, source or table_glob(base_dir, "store_sales"), STORE_SALES, max_files_per_trigger=max_files_per_trigger)
    table = sales_table(spark, f"{root}/table")
    merge_rows(loads, table, f"{root}/checkpoint").awaitTermination()
    return table.current()


def sales_daily_upsert_compacted(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Merge the daily loads, then compact all merged days into one batch that holds each key once.

    The compacted table lies beside the merged one, which stays. Fails if the
    two do not hold the same rows.
    """
    location = location or table_path(spark, "sales_daily")
    merged = sales_daily_upsert(spark, base_dir, location)
    compacted = sales_table(spark, location).compact_to(table_path(spark, "sales_compacted")).current()
    count_and_hash = [F.count("*"), F.sum(F.xxhash64(*merged.columns).cast("decimal(38,0)"))]
    if merged.agg(*count_and_hash).first() != compacted.agg(*count_and_hash).first():
        raise RuntimeError("the compacted table differs from the merged one")
    return compacted


# Reference SQL (DuckDB dialect) over the raw tables, used to check the jobs.
CURRENT_SALES_SQL = """
SELECT store_code, product_code, sales_date, sales_qty, sales_rev, price, loaded_at
FROM store_sales
QUALIFY row_number() OVER (
    PARTITION BY store_code, product_code, sales_date
    ORDER BY loaded_at DESC NULLS LAST, sales_qty DESC NULLS LAST, price DESC NULLS LAST,
             sales_rev DESC NULLS LAST) = 1
"""

_W = "PARTITION BY store_code, product_code ORDER BY sales_date"

SALES_WINDOW_MEASURES_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT store_code, product_code, sales_date, sales_qty, price,
       CAST(SUM(sales_qty) OVER ({_W}) AS BIGINT) AS running_qty,
       MAX(price) OVER ({_W}) AS running_max_price,
       LAG(sales_qty, 1) OVER ({_W}) AS prev_qty,
       LAG(sales_qty, 1) OVER ({_W}) AS prev_qty_lead,
       AVG(sales_qty) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_mean_3,
       AVG(sales_qty) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expanding_mean
FROM cur
"""

SALES_RUNNING_TOTAL_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT store_code, product_code, sales_date, sales_qty,
       CAST(SUM(sales_qty) OVER ({_W}) AS BIGINT) AS running_qty
FROM cur
"""

SALES_RUNNING_MAX_PRICE_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT store_code, product_code, sales_date, price, MAX(price) OVER ({_W}) AS running_max_price
FROM cur
"""

SALES_PREV_QTY_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT store_code, product_code, sales_date, sales_qty, LAG(sales_qty, 1) OVER ({_W}) AS prev_qty
FROM cur
"""

SALES_LEAD_QTY_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT store_code, product_code, sales_date, sales_qty,
       LEAD(sales_qty, 1) OVER ({_W}) AS next_qty,
       LAG(sales_qty, 1) OVER ({_W}) AS lead_minus_1
FROM cur
"""

SALES_TRAILING_MEAN_3_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT store_code, product_code, sales_date, sales_qty,
       AVG(sales_qty) OVER ({_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_mean_3
FROM cur
"""

SALES_EXPANDING_MEAN_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT store_code, product_code, sales_date, sales_qty,
       AVG(sales_qty) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expanding_mean
FROM cur
"""

SALES_EXPANDING_MEAN_INCLUSIVE_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT store_code, product_code, sales_date, sales_qty,
       AVG(sales_qty) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mean_so_far
FROM cur
"""

SALES_ONE_STORE_RUNNING_TOTAL_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT store_code, product_code, sales_date, sales_qty,
       CAST(SUM(sales_qty) OVER ({_W}) AS BIGINT) AS running_qty
FROM cur WHERE store_code = '{FLAGSHIP_STORE}'
"""

SALES_SERIES_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT store_code, product_code, MIN(sales_date) AS first_date, MAX(sales_date) AS last_date,
       COUNT(*) AS recorded_days,
       CAST(date_diff('day', MIN(sales_date), MAX(sales_date)) + 1 - COUNT(*) AS BIGINT) AS missing_days,
       CAST(SUM(sales_qty) AS BIGINT) AS total_qty,
       COUNT(*) FILTER (WHERE sales_qty IS NULL) AS null_qty_days,
       MAX(price) AS max_price
FROM cur GROUP BY store_code, product_code
"""

STORE_DAILY_RUNNING_TOTAL_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL}),
daily AS (SELECT store_code, sales_date, CAST(SUM(sales_qty) AS BIGINT) AS day_qty
          FROM cur GROUP BY store_code, sales_date)
SELECT store_code, sales_date, day_qty,
       CAST(SUM(day_qty) OVER (PARTITION BY store_code ORDER BY sales_date) AS BIGINT) AS running_qty
FROM daily
"""

SALES_REGION_TOTALS_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL})
SELECT s.region, CAST(SUM(c.sales_qty) AS BIGINT) AS total_qty, SUM(c.sales_rev) AS total_rev,
       COUNT(*) AS sale_rows, COUNT(DISTINCT c.store_code) AS stores_selling
FROM cur c JOIN stores s ON c.store_code = s.store_code
GROUP BY s.region
"""

SALES_TOP_PRODUCTS_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL}),
t AS (SELECT product_code, CAST(SUM(sales_qty) AS BIGINT) AS total_qty FROM cur GROUP BY product_code)
SELECT CAST(row_number() OVER (ORDER BY total_qty DESC NULLS LAST, product_code) AS INTEGER) AS position,
       product_code, total_qty
FROM t ORDER BY position LIMIT 20
"""

SALES_SERIES_RANK_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL}),
t AS (SELECT store_code, product_code, SUM(sales_rev) AS total_rev FROM cur GROUP BY store_code, product_code)
SELECT store_code, product_code, total_rev,
       CAST(rank() OVER (ORDER BY total_rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM t
"""

SALES_PRICE_CHANGES_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL}),
p AS (SELECT store_code, product_code, sales_date, LAG(price, 1) OVER ({_W}) AS prev_price, price FROM cur)
SELECT store_code, product_code, sales_date, prev_price, price, price - prev_price AS price_change
FROM p WHERE prev_price <> price
"""

SALES_LATE_LOADS_SQL = """
WITH k AS (SELECT store_code, product_code, sales_date, COUNT(*) AS versions,
                  COUNT(*) FILTER (WHERE date_diff('day', sales_date, CAST(loaded_at AS DATE)) > 7) AS late
           FROM store_sales GROUP BY store_code, product_code, sales_date)
SELECT store_code, CAST(SUM(versions) AS BIGINT) AS raw_rows, CAST(SUM(late) AS BIGINT) AS late_rows,
       CAST(SUM(versions - 1) AS BIGINT) AS superseded_rows
FROM k GROUP BY store_code
"""

DOUBLED_QUANTITIES_SQL = """
SELECT store_code, product_code, sales_date, loaded_at, sales_qty * 2 AS doubled_qty FROM store_sales
"""

SALES_FULL_CALENDAR_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL}),
span AS (SELECT store_code, product_code, MIN(sales_date) AS lo, MAX(sales_date) AS hi FROM cur GROUP BY 1, 2),
days AS (SELECT store_code, product_code, CAST(UNNEST(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sales_date FROM span)
SELECT d.store_code, d.product_code, d.sales_date, c.loaded_at IS NOT NULL AS recorded, c.sales_qty,
       CASE WHEN c.loaded_at IS NOT NULL THEN c.price
            ELSE last_value(c.price IGNORE NULLS) OVER (PARTITION BY d.store_code, d.product_code ORDER BY d.sales_date) END AS price
FROM days d LEFT JOIN cur c USING (store_code, product_code, sales_date)
"""

SALES_FORECAST_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL}),
days AS (SELECT store_code, product_code, sales_date, sales_qty AS q, date_diff('day', DATE '2000-01-03', sales_date) AS d,
                row_number() OVER (PARTITION BY store_code, product_code ORDER BY sales_date DESC) <= 7 AS recent
         FROM cur WHERE sales_qty IS NOT NULL),
fitted AS (SELECT *, 'whole' AS fit FROM days UNION ALL SELECT *, 'earlier' FROM days WHERE NOT recent),
centred AS (SELECT *, d % 7 AS w, AVG(d) OVER k AS mean_d, AVG(q) OVER k AS mean_q FROM fitted
            WINDOW k AS (PARTITION BY fit, store_code, product_code, d % 7)),
slopes AS (SELECT fit, store_code, product_code,
                  SUM((d - mean_d) * (q - mean_q)) / NULLIF(SUM((d - mean_d) * (d - mean_d)), 0) AS slope
           FROM centred GROUP BY ALL),
levels AS (SELECT DISTINCT fit, store_code, product_code, w, mean_d, mean_q, slope
           FROM centred JOIN slopes USING (fit, store_code, product_code)),
errors AS (SELECT r.store_code, r.product_code, AVG(ABS(q - (mean_q + slope * (d - mean_d)))) AS past_error
           FROM days r JOIN levels l ON fit = 'earlier' AND l.store_code = r.store_code AND l.product_code = r.product_code AND w = d % 7
           WHERE recent GROUP BY ALL),
ahead AS (SELECT store_code, product_code, MAX(d) + UNNEST([1, 2, 3, 4, 5, 6, 7]) AS d FROM days GROUP BY 1, 2)
SELECT a.store_code, a.product_code, CAST(DATE '2000-01-03' + CAST(d AS INTEGER) AS DATE) AS forecast_date,
       mean_q + slope * (d - mean_d) AS expected_qty, past_error
FROM ahead a
LEFT JOIN levels l ON fit = 'whole' AND l.store_code = a.store_code AND l.product_code = a.product_code AND w = d % 7
LEFT JOIN errors e ON e.store_code = a.store_code AND e.product_code = a.product_code
"""

SALES_MONTHLY_SCORECARD_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL}),
m AS (SELECT store_code, CAST(date_trunc('month', sales_date) AS DATE) AS month, region,
             CAST(SUM(sales_qty) AS BIGINT) AS total_qty, SUM(sales_rev) AS total_rev
      FROM cur JOIN stores USING (store_code) GROUP BY 1, 2, 3)
SELECT m.store_code, m.month, m.region, m.total_qty, m.total_rev, b.total_qty AS qty_year_before,
       CAST(rank() OVER (PARTITION BY m.region, m.month ORDER BY m.total_qty DESC NULLS LAST) AS INTEGER) AS region_rank
FROM m LEFT JOIN m b ON b.store_code = m.store_code AND b.month = CAST(m.month - INTERVAL 1 YEAR AS DATE)
"""

UNLISTED_STORE_SALES_SQL = f"SELECT * FROM ({CURRENT_SALES_SQL}) WHERE store_code NOT IN (SELECT store_code FROM stores)"

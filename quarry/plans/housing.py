"""Census blocks: the housing exploration job and its individual steps."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.classify import complete_rows
from quarry.ml.regress import regression_pipeline
from quarry.operators.nearby import nearest_places
from quarry.operators.profile import column_profile, describe, null_counts
from quarry.operators.sketches import approx_distinct
from quarry.session import checkpointed, table_path
from quarry.sources.catalog import replace_table
from quarry.sources.tables import read_table

HOUSE_VALUE = "medianHouseValue"


def load_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census blocks as stored."""
    return read_table(spark, base_dir, "housing_blocks")


def housing_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of census block rows as stored."""
    return load_blocks(spark, base_dir).agg(F.count(F.lit(1)).alias("row_count"))


def housing_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """``n`` blocks' median age and room total, whichever rows come first."""
    return load_blocks(spark, base_dir).select("housingMedianAge", "totalRooms").limit(n)


def housing_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of every column."""
    return describe(load_blocks(spark, base_dir))


def housing_distinct_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct room totals."""
    return load_blocks(spark, base_dir).select("totalRooms").distinct()


def housing_age_sum_by_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of median ages for each room total."""
    blocks = load_blocks(spark, base_dir)
    return blocks.groupBy("totalRooms").agg(F.sum("housingMedianAge").alias("age_sum"))


def housing_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per column in one pass."""
    return null_counts(load_blocks(spark, base_dir))


def housing_distinct_rooms_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct room totals, without an exact distinct pass, and the row count."""
    blocks = load_blocks(spark, base_dir)
    return blocks.agg(approx_distinct("totalRooms").alias("distinct_estimate"), F.count(F.lit(1)).alias("row_count"))


def housing_value_by_age_band(spark: SparkSession, base_dir: str, width: int = 10) -> DataFrame:
    """Blocks, mean house value and mean income per band of ``width`` years of median age."""
    blocks = load_blocks(spark, base_dir)
    band = (F.floor(F.col("housingMedianAge") / width) * width).cast("int")
    return blocks.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.avg("medianHouseValue").alias("mean_house_value"),
        F.avg("medianIncome").alias("mean_income"),
    )


def housing_nearest_blocks(spark: SparkSession, base_dir: str, count: int = 5, reach: int = 20_000) -> DataFrame:
    """The nearest other places with census blocks of each place, within ``reach`` metres, with both mean house values.

    A place is a distinct pair of coordinates; impossible ones are left out.
    Repeated rows count once.
    """
    blocks = load_blocks(spark, base_dir).filter("longitude between -180 and 180 and latitude between -90 and 90").distinct()
    places = checkpointed(blocks.groupBy("longitude", "latitude").agg(F.avg(HOUSE_VALUE).alias("house_value")))
    near = places.select(*[F.col(c).alias(f"near_{c}") for c in ("longitude", "latitude")], F.col("house_value").alias("near_value"))
    found = nearest_places(places, count, reach).join(places, ["longitude", "latitude"]).join(near, ["near_longitude", "near_latitude"])
    return found.select("longitude", "latitude", "neighbour", "near_longitude", "near_latitude", "distance_m", "house_value", "near_value")


def fit_value_model(complete: DataFrame) -> PipelineModel:
    """Least-squares model of a block's house value from all its other columns."""
    features = [c for c in complete.columns if c != HOUSE_VALUE]
    return regression_pipeline(features, HOUSE_VALUE, "estimated_value").fit(complete)


def housing_value_model(
    spark: SparkSession, base_dir: str, report_table: str = "housing_value_fit", location: str | None = None
) -> DataFrame:
    """The housing model job: every complete block with the value that a linear model gives it.

    How well the model fits goes to ``report_table``, which replaces that of an
    earlier run: complete rows, root mean squared error and R squared.
    """
    complete = complete_rows(load_blocks(spark, base_dir))
    report = "complete_rows long, root_mean_squared_error double, r_squared double"
    location = location or table_path(spark, report_table)
    if complete.isEmpty():
        replace_table(spark.createDataFrame([(0, None, None)], report), report_table, location)
        return complete.withColumn("estimated_value", F.lit(None).cast("double"))
    model = fit_value_model(complete)
    fit = model.stages[-1].summary
    replace_table(spark.createDataFrame([(fit.numInstances, fit.rootMeanSquaredError, fit.r2)], report), report_table, location)
    return model.transform(complete).select(*complete.columns, "estimated_value")


def housing_block_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The housing exploration job as one report in three sections.

    ``preview``: five blocks' median age and room total. ``column``: row count,
    values, NULLs, approximate distinct values, mean, standard deviation, min and
    max of each column, from one pass. ``room_total``: every distinct room total
    with its blocks' summed median age. Columns of other sections are NULL.
    """
    blocks = load_blocks(spark, base_dir)
    sections = {
        "preview": housing_preview(spark, base_dir),
        "column": column_profile(blocks),
        "room_total": housing_age_sum_by_rooms(spark, base_dir),
    }
    preview, columns, rooms = [df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()]
    return preview.unionByName(columns, allowMissingColumns=True).unionByName(rooms, allowMissingColumns=True)


# Reference SQL (DuckDB dialect) over the raw tables, used to check the jobs.
HOUSING_COLUMNS = [
    "longitude", "latitude", "housingMedianAge", "totalRooms", "totalBedrooms",
    "population", "households", "medianIncome", "medianHouseValue",
]

HOUSING_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM housing_blocks"

HOUSING_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS value_count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev, "
    f"MIN({c}) AS min_value, MAX({c}) AS max_value FROM housing_blocks"
    for c in HOUSING_COLUMNS
)

HOUSING_DISTINCT_ROOMS_SQL = "SELECT DISTINCT totalRooms FROM housing_blocks"

HOUSING_AGE_SUM_BY_ROOMS_SQL = """
SELECT totalRooms, SUM(housingMedianAge) AS age_sum FROM housing_blocks GROUP BY totalRooms
"""

HOUSING_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in HOUSING_COLUMNS
) + " FROM housing_blocks"

HOUSING_VALUE_BY_AGE_BAND_SQL = """
SELECT CAST(FLOOR(housingMedianAge / 10) * 10 AS INTEGER) AS age_band, COUNT(*) AS blocks,
       AVG(medianHouseValue) AS mean_house_value, AVG(medianIncome) AS mean_income
FROM housing_blocks GROUP BY 1
"""

HOUSING_NEAREST_BLOCKS_SQL = f"""
WITH blocks AS (SELECT DISTINCT * FROM housing_blocks WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90),
places AS (SELECT longitude AS lon, latitude AS lat, AVG({HOUSE_VALUE}) AS house_value FROM blocks GROUP BY 1, 2),
pairs AS (SELECT a.lon AS longitude, a.lat AS latitude, b.lon AS near_longitude, b.lat AS near_latitude, a.house_value, b.house_value AS near_value,
                 CAST(round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                     + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS INTEGER) AS distance_m
          FROM places a JOIN places b ON a.lon <> b.lon OR a.lat <> b.lat)
SELECT longitude, latitude,
       CAST(row_number() OVER (PARTITION BY longitude, latitude ORDER BY distance_m, near_longitude, near_latitude) AS INTEGER) AS neighbour,
       near_longitude, near_latitude, distance_m, house_value, near_value
FROM pairs WHERE distance_m <= 20000 QUALIFY neighbour <= 5
"""

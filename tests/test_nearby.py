"""Nearest places against comparing all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.nearby import EARTH_RADIUS, nearest_places
from quarry.plans import housing
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_blocks_match_sql(spark, data_root, folder):
    assert_same_rows(housing.housing_nearest_blocks(spark, f"{data_root}/{folder}"), housing.HOUSING_NEAREST_BLOCKS_SQL, f"{data_root}/{folder}")


def _metres(a, b):
    (x, y), (u, v) = [map(math.radians, p) for p in (a, b)]
    bow = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return math.floor(2 * EARTH_RADIUS * math.asin(min(1, math.sqrt(bow))) + 0.5)


def test_nearest_of_towns_poles_and_the_date_line(spark):
    draw = random.Random(4)
    near = lambda x, y, width: (round(x + draw.uniform(-width, width), 6), round(y + draw.uniform(-width, width), 6))
    places = {(0.0, 90.0), (90.0, 90.0), (180.0, 0.0), (-180.0, 0.0), (10.0, 89.95), (-170.0, 89.95), (50.0, -45.0)}
    places |= {near(8.5, 47.4, 0.002) for _ in range(300)} | {near(8.5, 47.4, 0.3) for _ in range(150)}
    places |= {(x if x <= 180 else x - 360, y) for x, y in (near(180, 0, 0.1) for _ in range(80))}
    want = set()
    for place in places:
        others = sorted((_metres(place, p), *p) for p in places if p != place)
        want |= {(*place, i + 1, x, y, metres) for i, (metres, x, y) in enumerate(others[:5]) if metres <= 20_000}
    got = nearest_places(spark.createDataFrame(sorted(places), "longitude double, latitude double"), 5, 20_000)
    assert {tuple(r) for r in got.collect()} == want


def test_few_places_meet_in_a_dense_town(spark):
    # A grid of 90 by 90 places 11 metres apart: all lie in one of the largest cells.
    grid = spark.range(8100).select((F.col("id") % 90 * 1e-4).alias("longitude"), (F.floor(F.col("id") / 90) * 1e-4).alias("latitude"))
    found = nearest_places(grid, 4, 20_000)
    assert found.count() == 4 * 8100 and found.agg(F.max("distance_m")).first()[0] <= 22


def test_pairs_of_places_are_not_shuffled(spark):
    grid = spark.range(100).select((F.col("id") % 10 * 1e-3).alias("longitude"), (F.floor(F.col("id") / 10) * 1e-3).alias("latitude"))
    plan = nearest_places(grid, 4, 20_000)._jdf.queryExecution().executedPlan().toString()
    ranking, join = plan.index("Window "), plan.index("SortMergeJoin")
    assert ranking < join and "Exchange" not in plan[ranking:join]

"""Names a few typing errors apart are found without comparing all pairs."""

import random

import pytest

from quarry.operators.edits import pairs_within_two_edits
from quarry.plans import persons


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_pairs_match_brute_force(spark):
    draw = random.Random(6)
    sides = [["".join(draw.choices("abñ🙂 ", k=draw.randint(0, 7))) for _ in range(90)] + [None, "a", "a"] for _ in range(2)]
    left, right = (spark.createDataFrame([(t,) for t in side], "name string") for side in sides)
    want = {(a, b, edits(a, b)) for a in sides[0] for b in sides[1] if a is not None and b is not None and edits(a, b) <= 2}
    found = [tuple(r) for r in pairs_within_two_edits(left, right, "name").collect()]
    assert set(found) == want and len(found) == len(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_likely_matches_match_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    people, jobs = (sorted({r.Name for r in load(spark, base).select("Name").dropna().collect()})[:500] for load in (persons.load_persons, persons.load_jobs))
    want = set()
    for a in people:
        for b in jobs:
            x, y = persons.cleaned_name(a), persons.cleaned_name(b)
            if x and y and abs(len(x) - len(y)) <= 2 and edits(x, y) <= 2:
                want.add((a, b, edits(x, y)))
    found = [tuple(r) for r in persons.persons_jobs_likely_matches(spark, base).collect()]
    assert len(found) == len(set(found))
    assert {f for f in found if f[0] in set(people) and f[1] in set(jobs)} == want


def test_lists_of_hashes_are_never_broadcast(spark, tmp_path):
    # Names made up for the test: the file is small, its lists of hashes are a hundred times as large.
    spark.range(50).selectExpr("concat('name of ', id) AS name").write.parquet(str(tmp_path / "names"))
    names = spark.read.parquet(str(tmp_path / "names"))
    plan = pairs_within_two_edits(names, names, "name")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

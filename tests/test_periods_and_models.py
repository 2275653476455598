"""Calendar jobs, document walks and models judged on held-out rows, against brute force."""

import datetime as dt
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.ml.classify import complete_rows
from quarry.ml.regress import regression_pipeline
from quarry.plans import cases, churn, housing, sales
from quarry.sources import schemas
from tests import reference_json as ref
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, sql", [
    (cases.cases_weekly_incidence, cases.CASES_WEEKLY_INCIDENCE_SQL),
    (sales.sales_full_calendar, sales.SALES_FULL_CALENDAR_SQL),
    (sales.sales_monthly_scorecard, sales.SALES_MONTHLY_SCORECARD_SQL),
])
def test_calendar_jobs_match_sql(spark, data_root, job, sql, folder):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_sales_of_unlisted_stores_are_set_aside(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sales.sales_monthly_scorecard(spark, folder, quarantine_table="unlisted_for_test")
    assert spark.table("unlisted_for_test").count() > 0
    assert_same_rows(spark.table("unlisted_for_test"), sales.UNLISTED_STORE_SALES_SQL, folder)


def test_incidence_over_gaps_and_repeated_days(spark, tmp_path):
    # Reports made up for the test.
    draw, rows = random.Random(3), []
    for _ in range(400):
        day = dt.date(2020, 2, 20) + dt.timedelta(days=draw.choice([0, 1, 2, 9, 10, 15, 16, 23, 40]))
        rows.append((draw.choice("AB"), None, "x", day.isoformat(), draw.choice([None, 1.0, 2.0, 5.0, -3.0]), None, draw.choice([None, 0, 500])))
    spark.createDataFrame(rows, schemas.CASE_REPORTS).coalesce(1).write.parquet(f"{tmp_path}/case_reports.parquet")
    distinct = {(r[0], dt.date.fromisoformat(r[3]), r[4]) for r in rows}
    for r in cases.cases_weekly_incidence(spark, str(tmp_path)).collect():
        week = [c for code, day, c in distinct if code == r.iso_code and 0 <= (r.report_day - day).days < 7 and c is not None]
        assert r.week_cases == (sum(week) if week else None)
        assert r.incidence == (pytest.approx(sum(week) * 200) if week else None)


def _walk(value, path="$"):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(value), "number")
    if isinstance(value, dict):
        for key, part in value.items():
            yield from _walk(part, f"{path}.{key}")
    if isinstance(value, list):
        for part in value:
            yield from _walk(part, f"{path}[*]")


def _inventory(texts):
    documents, values = Counter(), Counter()
    for text in texts:
        found = list(_walk(ref.load(text)))
        documents.update(set(found))
        values.update(found)
    return sorted((*key, documents[key], values[key]) for key in values)


def _exact_logistic(x, y):
    """Newton's method on standardised columns."""
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0)])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return weights


def test_cross_validation_matches_exact_fits(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = complete_rows(churn.load_customers(spark, base)).toPandas()
    order = sorted(rows.PaymentMethod.value_counts().items(), key=lambda m: (-m[1], m[0]))
    x = rows[churn.NUMERIC].assign(payment=rows.PaymentMethod.map({m: i for i, (m, _) in enumerate(order)})).to_numpy(float)
    y, fold = rows.ChurnInt.to_numpy(), rows.customerID.map(lambda c: zlib.crc32(c.encode()) % 5).to_numpy()
    for r in churn.churn_cross_validation(spark, base).collect():
        train, test = fold != r.fold, fold == r.fold
        weights = _exact_logistic(x[train], y[train])
        scores = (x[test] - x[train].mean(axis=0)) / x[train].std(axis=0) @ weights[1:]
        ones, others = scores[y[test] == 1][:, None], scores[y[test] == 0]
        auc = ((ones > others) + 0.5 * (ones == others)).mean()
        assert (r.training_rows, r.test_rows) == (train.sum(), test.sum()) and r.auc == pytest.approx(auc, rel=1e-3)


@pytest.mark.parametrize("folder", FOLDERS)
def test_customers_left_out_of_the_fit_get_exact_probabilities(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    customers = churn.load_customers(spark, base)
    rows = complete_rows(customers).toPandas()
    order = sorted(rows.PaymentMethod.value_counts().items(), key=lambda m: (-m[1], m[0]))
    index = {m: i for i, (m, _) in enumerate(order)}
    x = rows[churn.NUMERIC].assign(payment=rows.PaymentMethod.map(index)).to_numpy(float)
    weights = _exact_logistic(x, rows.ChurnInt.to_numpy())
    others = customers.exceptAll(complete_rows(customers)).distinct().toPandas()
    others.loc[(others.tenure == 0) & others.TotalCharges.isna(), "TotalCharges"] = 0.0
    features = others[churn.NUMERIC].assign(payment=others.PaymentMethod.map(index)).to_numpy(float)
    want = 1 / (1 + np.exp(-(weights[0] + (features - x.mean(axis=0)) / x.std(axis=0) @ weights[1:])))
    got = churn.churn_new_customers(spark, base).toPandas().set_index("customerID").probability
    assert got.index.is_unique and set(got.index) == set(others.customerID) and got.notna().any() and got.isna().any()
    assert np.allclose(got[others.customerID].to_numpy(float), want, rtol=1e-3, equal_nan=True)


def test_new_payment_methods_and_no_complete_customer(spark, tmp_path):
    # Customers made up for the test.
    rows = [(f"{i}-A", i % 9 + 1, "Yes", "monthly", "No", "Wallet app", 20.0 + i % 7, 60.0 + i % 11, "Yes", int(i % 3 == 0)) for i in range(60)]
    new = [("x", 0, "Yes", "monthly", "No", "Wallet app", 20.0, None, None, None), ("y", 3, "Yes", "monthly", "No", "Cash", 20.0, 60.0, None, None)]
    for name, part in {"all": rows + new + new, "new": new}.items():
        spark.createDataFrame(part, schemas.CHURN_CUSTOMERS).write.parquet(f"{tmp_path}/{name}/churn_customers.parquet")
    got = {r.customerID: r.probability for r in churn.churn_new_customers(spark, f"{tmp_path}/all", f"{tmp_path}/model").collect()}
    assert set(got) == {"x", "y"} and 0 < got["x"] < 1 and got["y"] is None
    assert {tuple(r) for r in churn.churn_new_customers(spark, f"{tmp_path}/new").collect()} == {("x", None), ("y", None)}


def test_cross_validation_of_few_customers(spark, tmp_path):
    # Customers made up for the test; all share one id and so one fold.
    row = ("1-A", 3, "Yes", "monthly", "No", "Wallet app", 20.0, 60.0, "Yes", 1)
    for name, rows in {"none": [], "one": [row, row]}.items():
        spark.createDataFrame(rows, schemas.CHURN_CUSTOMERS).write.parquet(f"{tmp_path}/{name}/churn_customers.parquet")
    assert churn.churn_cross_validation(spark, f"{tmp_path}/none").count() == 0
    assert [tuple(r)[1:] for r in churn.churn_cross_validation(spark, f"{tmp_path}/one").collect()] == [(0, 2, None)]


@pytest.mark.parametrize("change", ["households", "population * 2 + 1", "double(3)"])
def test_house_values_match_least_squares(spark, data_root, change):
    blocks = complete_rows(housing.load_blocks(spark, f"{data_root}/sf0.01"))
    blocks = blocks.withColumn("households", F.expr(change))
    got = housing.fit_value_model(blocks).transform(blocks).toPandas()
    x = got[[c for c in blocks.columns if c != housing.HOUSE_VALUE]].to_numpy()
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / scale])
    want = x @ np.linalg.lstsq(x, got[housing.HOUSE_VALUE].to_numpy(), rcond=1e-10)[0]
    assert np.allclose(got.estimated_value, want, rtol=1e-5)


def test_house_value_job_reports_its_fit(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    rows = housing.housing_value_model(spark, base, report_table="fit_for_test").toPandas()
    report = spark.table("fit_for_test").first()
    off = rows.medianHouseValue - rows.estimated_value
    assert report.complete_rows == len(rows) and report.root_mean_squared_error == pytest.approx((off**2).mean() ** 0.5)
    assert report.r_squared == pytest.approx(1 - (off**2).sum() / ((rows.medianHouseValue - rows.medianHouseValue.mean()) ** 2).sum())
    housing.load_blocks(spark, base).limit(0).write.parquet(f"{tmp_path}/housing_blocks.parquet")
    assert housing.housing_value_model(spark, str(tmp_path), report_table="fit_for_test").count() == 0


def test_regression_pipeline_can_be_saved(spark, tmp_path):
    from pyspark.ml import PipelineModel

    rows = spark.createDataFrame([(float(i), 3.0 * i + 1) for i in range(9)], "x double, y double")
    regression_pipeline(["x"], "y").fit(rows).write().save(f"{tmp_path}/model")
    assert PipelineModel.load(f"{tmp_path}/model").transform(rows.limit(1)).first().prediction == pytest.approx(1.0)

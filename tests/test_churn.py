import numpy as np
import pytest

from quarry.ml.metrics import roc_auc
from quarry.plans import churn
from tests.compare import assert_same_rows, duck

SQL_CASES = [
    (churn.churn_complete_rows, churn.CHURN_COMPLETE_ROWS_SQL),
    (churn.payment_method_index, churn.PAYMENT_METHOD_INDEX_SQL),
    (churn.churn_features, churn.CHURN_FEATURES_SQL),
    (churn.churn_auc_of_charges, churn.CHURN_AUC_OF_CHARGES_SQL),
    (churn.churn_rate_by_payment, churn.CHURN_RATE_BY_PAYMENT_SQL),
    (churn.churn_rate_by_contract, churn.CHURN_RATE_BY_CONTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), sql, base)


def _newton_logistic(x, y, iters=50):
    """Exact maximum-likelihood logistic regression by Newton's method (reference only)."""
    X = np.column_stack([np.ones(len(x)), x])
    mean, std = X[:, 1:].mean(axis=0), X[:, 1:].std(axis=0)
    Z = X.copy()
    Z[:, 1:] = (X[:, 1:] - mean) / std
    w = np.zeros(Z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Z @ w))
        grad = Z.T @ (y - p)
        hess = (Z * (p * (1 - p))[:, None]).T @ Z
        w = w + np.linalg.solve(hess, grad)
    coef = w[1:] / std
    intercept = w[0] - (w[1:] * mean / std).sum()
    return intercept, coef


def _features(base):
    rows = duck(churn.CHURN_FEATURES_SQL, base).to_pylist()
    x = np.array([[r["f_tenure"], r["f_monthly"], r["f_total"], r["f_payment"]] for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    return rows, x, y


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_fit_reaches_the_likelihood_optimum(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    _, x, y = _features(base)
    intercept, coef = _newton_logistic(x, y)
    got = {r["term"]: r["coefficient"] for r in churn.churn_model_fit(spark, base).collect()}
    want = dict(zip(churn.TERMS, [intercept, *coef]))
    for term, value in want.items():
        assert got[term] == pytest.approx(value, rel=0.01, abs=1e-4), term


def test_scores_and_workflow(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows, x, y = _features(base)
    intercept, coef = _newton_logistic(x, y)
    p = 1 / (1 + np.exp(-(intercept + x @ coef)))
    scored = churn.churn_scores(spark, base).collect()
    assert len(scored) == len(rows)
    want = sorted(zip([r["customerID"] for r in rows], p))
    got = sorted((r["customerID"], r["probability"]) for r in scored)
    for (cid_w, pw), (cid_g, pg) in zip(want, got):
        assert cid_w == cid_g and pg == pytest.approx(pw, rel=1e-3)
    for r in scored:
        if abs(r["probability"] - 0.5) > 1e-3:
            assert r["prediction"] == int(r["probability"] > 0.5)
    out = churn.churn_workflow(churn.load_customers(spark, base)).first()
    assert out["training_rows"] == len(rows)
    pos, neg = p[y == 1], p[y == 0]
    exact = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert out["auc"] == pytest.approx(exact, rel=1e-3)


def test_two_feature_classifier(spark, data_root):
    base = f"{data_root}/odd"
    rows = duck("SELECT customerID, tenure, MonthlyCharges, ChurnInt FROM churn_customers WHERE tenure IS NOT NULL "
                "AND MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges) AND ChurnInt IS NOT NULL", base).to_pylist()
    x = np.array([[r["tenure"], r["MonthlyCharges"]] for r in rows], dtype=float)
    y = np.array([r["ChurnInt"] for r in rows], dtype=float)
    intercept, coef = _newton_logistic(x, y)
    p = sorted(1 / (1 + np.exp(-(intercept + x @ coef))))
    got = sorted(r["probability"] for r in churn.two_feature_classifier(spark, base).collect())
    assert len(got) == len(p)
    assert np.allclose(got, p, rtol=1e-3)


def test_auc_ties_count_half(spark):
    # Scores made up for the test: one tie between classes, and a class-free case.
    df = spark.createDataFrame([(0.1, 0), (0.5, 1), (0.5, 0), (0.9, 1)], "s double, y int")
    row = roc_auc(df, "s", "y").first()
    assert (row["positives"], row["negatives"]) == (2, 2)
    assert row["auc"] == pytest.approx((1 + 0.5 + 1 + 1) / 4)
    only_pos = roc_auc(df.filter("y = 1"), "s", "y").first()
    assert only_pos["auc"] is None

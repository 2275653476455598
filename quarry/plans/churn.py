"""Customer churn: complete records, payment index, logistic regression, scores and AUC.

The churn model uses tenure, monthly charges, total charges and the payment
method's frequency index as plain numbers, with ``ChurnInt`` as the label.
Complete records have no NULL (and no NaN) in any of the ten columns; repeats
are kept and each counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import classify
from quarry.ml.metrics import roc_auc
from quarry.operators.cache import cached
from quarry.session import checkpointed, table_path
from quarry.sources import schemas
from quarry.sources.csv import read_csv
from quarry.sources.tables import read_table

NUMERIC = ["tenure", "MonthlyCharges", "TotalCharges"]
CATEGORICAL = ["PaymentMethod"]
LABEL = "ChurnInt"
CROSS_VALIDATION = "fold int, training_rows long, test_rows long, auc double"
TERMS = ["intercept", "tenure", "MonthlyCharges", "TotalCharges", "PaymentMethodIndex"]


def load_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records as stored, read against their declared ten-column layout."""
    return read_table(spark, base_dir, "churn_customers")


def churn_pipeline() -> Pipeline:
    """Payment index, feature assembly and logistic regression as one model."""
    return classify.classifier_pipeline(NUMERIC, LABEL, CATEGORICAL)


def fit_churn_model(complete: DataFrame) -> PipelineModel:
    """The churn pipeline fitted on complete records."""
    return classify.fit(churn_pipeline(), complete)


def churn_complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records with a value in every column."""
    return classify.complete_rows(load_customers(spark, base_dir))


def payment_method_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment method's frequency among complete records and its category index."""
    complete = classify.complete_rows(load_customers(spark, base_dir))
    indexer = classify.category_index("PaymentMethod", "method_index").fit(complete)
    counts = complete.groupBy("PaymentMethod").agg(F.count(F.lit(1)).alias("frequency"))
    indexed = indexer.transform(counts)
    return indexed.select(F.col("PaymentMethod").alias("payment_method"), "frequency", "method_index")


def churn_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's feature rows: tenure, monthly, total, payment index and the label."""
    complete = classify.complete_rows(load_customers(spark, base_dir))
    prep = Pipeline(stages=[
        classify.category_index("PaymentMethod", "PaymentMethodIndex"),
        classify.assemble([*NUMERIC, "PaymentMethodIndex"]),
    ]).fit(complete)
    arr = vector_to_array(F.col("features"))
    return prep.transform(complete).select(
        "customerID",
        arr[0].alias("f_tenure"), arr[1].alias("f_monthly"), arr[2].alias("f_total"), arr[3].alias("f_payment"),
        F.col(LABEL).alias("label"),
    )


def churn_model_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients of the churn model, one row per term."""
    complete = classify.complete_rows(load_customers(spark, base_dir))
    intercept, coefs = classify.coefficients(fit_churn_model(complete))
    return spark.createDataFrame(list(zip(TERMS, [intercept, *coefs])), "term string, coefficient double")


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with the model's probability of churn and predicted class."""
    scored = model.transform(rows)
    return scored.withColumn("probability", classify.positive_probability()).withColumn(
        "prediction", F.col("prediction").cast("int")
    )


def churn_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complete record scored by the churn model fitted on all of them."""
    complete = classify.complete_rows(load_customers(spark, base_dir))
    scored = score(fit_churn_model(complete), complete)
    return scored.select("customerID", F.col(LABEL).alias("label"), "probability", "prediction")


def score_known(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Probability of churn for any customers; NULL where a feature is missing or the payment method is new to the model."""
    methods = model.stages[0].labelsArray[0]
    known = F.col("PaymentMethod").isin(list(methods))
    for feature in NUMERIC:
        known &= F.col(feature).isNotNull() & ~F.isnan(F.col(feature).cast("double"))
    # The model fails on missing values, so such rows pass through it with others in their place.
    stand_in = {**dict.fromkeys(NUMERIC, 0), "PaymentMethod": methods[0]}
    filled = {f: F.when(F.col("known"), F.col(f)).otherwise(F.lit(value)) for f, value in stand_in.items()}
    scored = model.transform(customers.withColumn("known", known).withColumns(filled))
    return scored.withColumn("probability", F.when(F.col("known"), classify.positive_probability()))


def churn_new_customers(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Fit the churn model, save it at ``location``, and score with the saved model the customers it was not fitted on.

    These are the customers with an incomplete record: new ones, and those whose
    outcome is unknown. Each counts once. Before the first month nothing was
    charged, so a missing total is 0 then. Without complete records there is no
    model, and probabilities are NULL.
    """
    customers = load_customers(spark, base_dir)
    complete = classify.complete_rows(customers)
    missing = [F.col(c).isNull() | (F.isnan(c) if kind == "double" else F.lit(False)) for c, kind in customers.dtypes]
    total = F.when((F.col("tenure") == 0) & (F.col("TotalCharges").isNull() | F.isnan("TotalCharges")), 0.0).otherwise(F.col("TotalCharges"))
    unseen = customers.filter(reduce(Column.__or__, missing)).withColumn("TotalCharges", total)
    unseen = unseen.select("customerID", *NUMERIC, *CATEGORICAL).dropDuplicates(["customerID"])
    if complete.isEmpty():
        return unseen.select("customerID", F.lit(None).cast("double").alias("probability"))
    location = location or table_path(spark, "churn_model")
    fit_churn_model(complete).write().save(location)
    return score_known(PipelineModel.load(location), unseen).select("customerID", "probability")


def churn_cross_validation(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """AUC of the churn model on customers it was not fitted on, one row per fold.

    A customer's fold comes from the checksum of its id, so copies share one.
    Each fold is scored by a model fitted on all others. The payment index comes
    from all complete records. A fold gets no AUC if its customers, or those of
    the other folds, share one label.
    """
    complete = classify.complete_rows(load_customers(spark, base_dir))
    fold = (F.crc32(F.encode("customerID", "UTF-8")) % folds).cast("int")
    results = []
    with cached(complete.withColumn("fold", fold)) as rows:
        counts = {r["fold"]: r for r in rows.groupBy("fold").agg(F.count("*").alias("all"), F.count_if(F.col(LABEL) == 1).alias("ones")).collect()}
        if not counts:
            return spark.createDataFrame([], CROSS_VALIDATION)
        indexed = classify.category_index("PaymentMethod", "PaymentMethodIndex").fit(rows).transform(rows)
        for held_out in sorted(counts):
            others = [r for f, r in counts.items() if f != held_out]
            training, ones = sum(r["all"] for r in others), sum(r["ones"] for r in others)
            auc = None
            if 0 < ones < training and 0 < counts[held_out]["ones"] < counts[held_out]["all"]:
                model = classify.fit(classify.classifier_pipeline([*NUMERIC, "PaymentMethodIndex"], LABEL), indexed.filter(F.col("fold") != held_out))
                auc = roc_auc(score(model, indexed.filter(F.col("fold") == held_out)), "probability", LABEL).first()["auc"]
            results.append((held_out, training, counts[held_out]["all"], auc))
    return spark.createDataFrame(results, CROSS_VALIDATION)


def churn_auc_of_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC of monthly charges as a churn score over complete records."""
    complete = classify.complete_rows(load_customers(spark, base_dir))
    return roc_auc(complete, "MonthlyCharges", LABEL)


def churn_rate_by(customers: DataFrame, column: str, name: str) -> DataFrame:
    """Labelled customers, churned customers and churn rate per value of ``column`` (NULL is a group)."""
    labelled = customers.filter(F.col(LABEL).isNotNull())
    rates = labelled.groupBy(column).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(LABEL) == 1).alias("churned"),
    )
    return rates.select(
        F.col(column).alias(name), "customers", "churned", (F.col("churned") / F.col("customers")).alias("churn_rate")
    )


def churn_rate_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, churned customers and churn rate per payment method (NULL is a group)."""
    return churn_rate_by(load_customers(spark, base_dir), "PaymentMethod", "payment_method")


def churn_rate_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, churned customers and churn rate per contract type."""
    return churn_rate_by(load_customers(spark, base_dir), "Contract", "contract")


def two_feature_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """The basic classification job: assembly and logistic regression on two columns, as one model."""
    rows = load_customers(spark, base_dir).dropna(subset=["tenure", "MonthlyCharges", LABEL])
    model = classify.fit(classify.classifier_pipeline(["tenure", "MonthlyCharges"], LABEL), rows)
    return score(model, rows).select("customerID", "probability", "prediction")


def read_churn_csv(spark: SparkSession, path: str) -> DataFrame:
    """Churn records from headed CSV, bound by position to the declared ten-column layout."""
    return read_csv(spark, path, schema=schemas.CHURN_CUSTOMERS)


def churn_workflow(customers: DataFrame) -> DataFrame:
    """The churn job on loaded records: drop incomplete rows, fit, score the training rows, report AUC.

    Returns one row with the number of training rows and the training AUC.
    The complete rows stay cached while the model is fitted and the same rows
    are scored; the one-row report is checkpointed before the cache goes.
    """
    complete = classify.complete_rows(customers)
    with cached(complete) as rows:
        scored = score(fit_churn_model(rows), rows)
        auc = roc_auc(scored, "probability", LABEL)
        report = auc.select((F.col("positives") + F.col("negatives")).alias("training_rows"), "auc")
        report = checkpointed(report)
    return report


def churn_model_workflow_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The churn job from its CSV delivery: declared-schema read, then ``churn_workflow``."""
    return churn_workflow(read_churn_csv(spark, csv_path))


# Reference SQL (DuckDB dialect) over the raw tables, used to check the jobs.
COMPLETE_CHURN_SQL = """
SELECT * FROM churn_customers
WHERE customerID IS NOT NULL AND tenure IS NOT NULL AND PhoneService IS NOT NULL AND Contract IS NOT NULL
  AND PaperlessBilling IS NOT NULL AND PaymentMethod IS NOT NULL
  AND MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)
  AND TotalCharges IS NOT NULL AND NOT isnan(TotalCharges)
  AND Churn IS NOT NULL AND ChurnInt IS NOT NULL
"""

PAYMENT_METHOD_INDEX_SQL = f"""
WITH c AS ({COMPLETE_CHURN_SQL})
SELECT PaymentMethod AS payment_method, COUNT(*) AS frequency,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, PaymentMethod) - 1 AS DOUBLE) AS method_index
FROM c GROUP BY PaymentMethod
"""

CHURN_FEATURES_SQL = f"""
WITH c AS ({COMPLETE_CHURN_SQL}), idx AS ({PAYMENT_METHOD_INDEX_SQL})
SELECT c.customerID, CAST(c.tenure AS DOUBLE) AS f_tenure, c.MonthlyCharges AS f_monthly,
       c.TotalCharges AS f_total, idx.method_index AS f_payment, c.ChurnInt AS label
FROM c JOIN idx ON c.PaymentMethod = idx.payment_method
"""

CHURN_AUC_OF_CHARGES_SQL = f"""
WITH c AS ({COMPLETE_CHURN_SQL}),
r AS (SELECT ChurnInt AS y,
             (2 * rank() OVER (ORDER BY MonthlyCharges) + COUNT(*) OVER (PARTITION BY MonthlyCharges) - 1) / 2.0
             AS mid_rank
      FROM c),
t AS (SELECT COUNT(*) FILTER (WHERE y = 1) AS positives, COUNT(*) FILTER (WHERE y = 0) AS negatives,
             SUM(mid_rank) FILTER (WHERE y = 1) AS rank_sum FROM r)
SELECT positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM t
"""

CHURN_RATE_BY_PAYMENT_SQL = """
SELECT PaymentMethod AS payment_method, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE ChurnInt = 1) AS churned,
       COUNT(*) FILTER (WHERE ChurnInt = 1) / COUNT(*) AS churn_rate
FROM churn_customers WHERE ChurnInt IS NOT NULL GROUP BY PaymentMethod
"""

CHURN_COMPLETE_ROWS_SQL = COMPLETE_CHURN_SQL

CHURN_RATE_BY_CONTRACT_SQL = """
SELECT Contract AS contract, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE ChurnInt = 1) AS churned,
       COUNT(*) FILTER (WHERE ChurnInt = 1) / COUNT(*) AS churn_rate
FROM churn_customers WHERE ChurnInt IS NOT NULL GROUP BY Contract
"""

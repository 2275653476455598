"""Declared layouts of the input tables the jobs read.

Reading with a declared schema binds types up front (no inference pass) and
fails fast when a delivery drifts from the agreed layout.
"""

from pyspark.sql import types as T

STORE_SALES = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("sales_date", T.DateType()),
    T.StructField("sales_qty", T.IntegerType()),
    T.StructField("sales_rev", T.DoubleType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

STORES = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("store_format", T.StringType()),
])

CASE_REPORTS = T.StructType([
    T.StructField("iso_code", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("new_cases", T.DoubleType()),
    T.StructField("new_deaths", T.DoubleType()),
    T.StructField("population", T.LongType()),
])

HOUSING_BLOCKS = T.StructType([
    T.StructField(name, T.DoubleType())
    for name in (
        "longitude", "latitude", "housingMedianAge", "totalRooms", "totalBedrooms",
        "population", "households", "medianIncome", "medianHouseValue",
    )
])

PROFILE_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("profile_id", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("json_str", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

# Column order matters: the churn CSV layout binds fields by position.
CHURN_CUSTOMERS = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("PhoneService", T.StringType()),
    T.StructField("Contract", T.StringType()),
    T.StructField("PaperlessBilling", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("TotalCharges", T.DoubleType()),
    T.StructField("Churn", T.StringType()),
    T.StructField("ChurnInt", T.IntegerType()),
])

PERSONS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Age", T.LongType()),
])

PERSON_JOBS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Job", T.StringType()),
])

BY_NAME = {
    "store_sales": STORE_SALES,
    "stores": STORES,
    "case_reports": CASE_REPORTS,
    "housing_blocks": HOUSING_BLOCKS,
    "profile_docs": PROFILE_DOCS,
    "text_lines": TEXT_LINES,
    "churn_customers": CHURN_CUSTOMERS,
    "persons": PERSONS,
    "person_jobs": PERSON_JOBS,
}

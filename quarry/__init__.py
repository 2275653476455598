"""quarry: everyday table and stream analytics on Spark.

The package turns a small set of recurring data jobs (sales series measures,
case-report exploration, census-block profiling, person lists, JSON profile
documents, word counts over text feeds and churn classification) into
parameterised functions that take and return Spark DataFrames.

Layout:
    sources    reading tables and CSV files, catalog tables
    functions  column-level helpers (dates, text, JSON documents)
    operators  reusable DataFrame operators (versions, series windows, ranks, ...)
    ml         feature indexing, classifiers and ranking metrics on MLlib
    streaming  Structured Streaming sources and sinks for text feeds
    plans      the jobs themselves, one module per subject
"""

__version__ = "0.1.0"

"""The jobs, one module per subject; each job takes ``(spark, base_dir)`` and returns a DataFrame.

* ``sales``    daily store sales: current rows, series measures, rankings, totals, daily merges
* ``cases``    case reports: day parsing, recency, totals, running and trailing measures, summary job
* ``housing``  census blocks: counts, profiles, distinct values, sums per room total
* ``persons``  the person list: SQL basics, NULL cleaning, ranks, sorts, caching, the job join
* ``profiles`` JSON profile documents: validation, VARIANT table, reads by path, newest versions
* ``churn``    churn classification: complete rows, index, features, model, scores, AUC
* ``words``    word counts over the text feed in batch (the streaming jobs live in ``quarry.streaming``)
"""

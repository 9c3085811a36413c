"""starmart: star-schema data marts built from dirty operational exports, on Spark.

The first application is an emergency medical services (EMS) quality mart:
patient care report exports are landed, typed, deduplicated by version,
conformed into dimensions with stable surrogate keys, merged into fact
tables under a "newer version wins" rule, checked, and rolled up.

Layout:

* ``starmart.functions``  column expressions (code cleansing, GCS scoring, CSV fields)
* ``starmart.operators``  generic DataFrame operators (dedup, keys, merges, checks)
* ``starmart.sources``    table readers, staged layouts, raw export landing and typing
* ``starmart.plans``      the EMS mart: dimensions, facts, QA checks and reports
* ``starmart.streaming``  incremental promotion of arriving exports
* ``starmart.jobs``       runnable jobs ``job(spark, tables_dir) -> DataFrame``
"""

__version__ = "0.1.0"

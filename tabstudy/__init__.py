"""tabstudy: profiling, cleaning and binary classification of tabular data on Spark.

The package takes a raw table of call outcomes to an evaluated, explained
classifier.  Every operator takes and returns Spark DataFrames; the work runs
in Spark SQL and MLlib, so it scales with the cluster rather than the driver.

Layout:

* ``sources``   reading tables, parsing CSV exports, session views
* ``functions`` column expressions shared by operators (text, hashing, labels)
* ``operators`` reusable DataFrame operators (profiling, outliers, sampling,
  features, models, tuning, metrics, explanation, record merging)
* ``plans``     the study's jobs, each a function of ``(spark, tables_dir)``
* ``streaming`` Structured Streaming versions of the ingest and audit jobs
"""

from tabstudy.spec import StudySpec, CONTACTS

__all__ = ["StudySpec", "CONTACTS"]

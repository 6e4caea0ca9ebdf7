"""coursepulse: learning-activity analytics on Spark.

The package loads weekly e-learning activity exports, repairs their formats,
reports on courses, departments, grades and engagement, computes chart-ready
datasets and builds and refreshes a student-by-course performance mart.
Every job is a DataFrame plan, so Catalyst prunes columns, pushes filters to
the Parquet scan and plans shuffles; Python only assembles the plans.

Layout:

* ``sources``   - table reading, CSV export parsing, snapshot publishing
* ``functions`` - column expressions: strict parsing, code labels
* ``operators`` - reusable DataFrame operators: joins, top-k, ranks, quantiles
* ``plans``     - the reports, chart datasets, mart and analyses
* ``streaming`` - Structured Streaming ingestion of export files
* ``jobs``      - one ``(spark, tables_dir)`` entry per job
"""

__version__ = "0.1.0"

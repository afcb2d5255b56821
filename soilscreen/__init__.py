"""soilscreen: screen soil laboratory results against regulatory limits with Spark.

The package is organised by concern:

* ``functions``  - column expressions (text normalisation, limit parsing, ratios)
* ``sources``    - table schemas, Parquet/CSV/JDBC readers and writers, catalog jobs,
                   parsing of raw lab upload files
* ``plans``      - join strategies (size-checked broadcast, hot-key split), checkpoints
* ``operators``  - DataFrame-to-DataFrame jobs: screening, severity, reports,
                   guideline extraction, data-quality checks, sample analytics
* ``streaming``  - Structured Streaming versions of screening and upload ingest
* ``jobs``       - ready-to-run jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"

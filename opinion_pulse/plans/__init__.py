"""Named jobs. Each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is the folder holding the landed tables as ``<name>.parquet``.
Jobs that maintain tables write them under the shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back.

Reference SQL constants (``*_SQL``) state independently, in DuckDB's dialect
over views named after the tables, what a job returns; the tests compare both.
"""

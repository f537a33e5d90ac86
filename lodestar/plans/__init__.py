"""End-to-end jobs over a folder of Parquet tables.

Every job is a function ``job(spark, tables_dir, ...)`` returning a DataFrame.
Jobs that write files put them in ``out_dir`` when given, else in a fresh
folder under the shared checkpoint folder (``spark.checkpoint.dir``).
"""

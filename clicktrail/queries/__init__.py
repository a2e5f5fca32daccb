"""Predefined queries over a folder of Parquet tables, each a function of `(spark, data_dir)`.

Queries that run a job write its outputs to a new folder under `spark.checkpoint.dir`, named after the query.
Each module has a companion `<module>_sql.py` with the DuckDB reference SQL used by the tests.
"""

"""Query entry points. Each takes `(spark, data_dir)`, where `data_dir` contains the input tables.

Queries that write tables use a new warehouse under `spark.checkpoint.dir`. Queries that can be expressed in SQL have
a DuckDB `.sql` file of the same name alongside them, which the tests use as a reference.
"""

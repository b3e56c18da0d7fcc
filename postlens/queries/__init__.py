"""Entry points for every job and report: `query(spark, folder)` returns a DataFrame.

The folder is a store, or a snapshot with one `NAME.parquet` per table, and is never modified. Queries that
run a job do a dry run in a scratch store under `spark.checkpoint.dir` and return the rows written there,
previewing the effect on the real tables. The `*_sql` modules provide DuckDB reference SQL for the exact
results, which the tests compare the queries against.
"""

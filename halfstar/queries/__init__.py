"""Reports and jobs as functions of ``(spark, data_dir)``. See `halfstar.sources.dataset` for the folder layout.

Jobs write their tables to the application's scratch folder; use `halfstar.plans` to choose the output path.
Queries that can be expressed in plain SQL have a DuckDB equivalent in an adjacent ``..._SQL`` constant. It serves
as a readable reference implementation, and the tests compare the Spark result against it.
"""

"""End-to-end jobs and the queries built on them.

``jobs`` holds the pipeline steps over DataFrames and folders (land, rank, publish). The other
modules expose each query as a function of ``(spark, tables_dir)`` that reads the route tables from
``tables_dir``, next to a DuckDB statement stating what the query returns.
"""

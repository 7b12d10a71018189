"""Built-in queries: each takes `(spark, data_dir)` and returns a DataFrame.

Queries read the standard input tables in `data_dir` and never write there. Those that write tables
accept an `output_dir`, which defaults to a temporary directory kept for the application's lifetime.
Timestamps default to the end of 2025; pass `as_of` or `run` to override them.
"""

"""Named queries over a directory of trip tables. Each takes ``(spark, data_dir)``.

Each ``*_sql`` module holds the DuckDB reference SQL used to test the corresponding query module.
"""

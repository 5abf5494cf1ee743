"""Predefined queries over a data directory.

Every query is a function of `(spark, data_dir)` that returns a DataFrame, with amounts as doubles.
Queries that write files take an `output_dir`, which defaults to a new path in the shared workspace.
Each module has a companion `<module>_sql` with independent reference queries in DuckDB SQL.
"""

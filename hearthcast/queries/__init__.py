"""Predefined queries that take a SparkSession and a folder of tables and use default assumptions.

Each module has a matching `<module>_sql.py` with a row-level reference implementation in plain
DuckDB SQL, without any of the optimizations for scale. The tests compare the two.
"""

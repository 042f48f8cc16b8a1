"""Naive reference implementations and helpers shared by the operator tests."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_corpus_sql(sql: str, folder: str, *table_names: str) -> pa.Table:
    """Run a DuckDB query against the named Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for name in table_names:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()

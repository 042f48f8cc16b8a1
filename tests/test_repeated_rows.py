"""Tests that row-level queries avoid partition skew when a table is mostly duplicates of a row."""

import pytest
from pyspark.sql import functions as F

from hearthcast.operators.joins import with_salt_id
from hearthcast.queries import adoption
from tests import builders
from tests.comparison import assert_same_rows

N_COPIES = 6000


@pytest.mark.parametrize(
    ("query", "repeated", "value", "n_rows", "total"),
    [
        # The pump's share of an annual demand of 1,000 rises from 10 to 15 percent.
        (adoption.tech_energy_input, "demand_scaling", "tech_need", 6, 750),
        (adoption.saturation_forecast, "adoption_plans", "saturation", 6, 0.75),
    ],
)
def test_duplicates_are_preserved_without_partition_skew(
    spark, configure, tmp_path, query, repeated, value, n_rows, total
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    sheets = builders.study() | {"adoption_plans": [(9, 1, "pump", 0.01)]}
    sheets[repeated] *= N_COPIES
    for name, rows in sheets.items():
        builders.write_table(tmp_path / f"{name}.parquet", name, rows)

    by_partition = query(spark, str(tmp_path)).groupBy(F.spark_partition_id())
    _, row_counts, sums = zip(*by_partition.agg(F.count("*"), F.sum(value)).collect())
    assert sum(row_counts) == n_rows * N_COPIES
    assert sum(sums) == pytest.approx(total * N_COPIES)
    assert max(row_counts) < 0.3 * sum(row_counts)


def test_parquet_salt_ids_need_no_shuffle_and_are_independent_of_file_splits(
    spark, configure, tmp_path, capsys
):
    path = str(tmp_path / "copies")
    spark.range(0, 900, 1, 3).selectExpr("1 AS key", "id % 3 AS kind").write.parquet(
        path
    )

    def read_salted():
        return with_salt_id(spark.read.parquet(path).select("key", "kind")).filter(
            "kind = 0"
        )

    first_read = read_salted().toArrow()
    assert len(set(first_read["lot"].to_pylist())) > 290
    configure("spark.sql.files.maxPartitionBytes", "200")
    assert_same_rows(read_salted(), first_read)
    read_salted().explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "EqualTo(kind,0)" in plan


def test_non_parquet_rows_are_salted_in_fixed_size_groups(spark, tmp_path):
    (tmp_path / "copies.csv").write_text("1\n" * 200)
    salted = with_salt_id(spark.read.csv(str(tmp_path / "copies.csv"), "key int"))
    assert sorted(n for *_, n in salted.groupBy("key", "lot").count().collect()) == [
        8,
        64,
        64,
        64,
    ]

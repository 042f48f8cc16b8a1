"""Tests for expressions, reshaping, joins and running aggregates against simple references."""

from math import inf, nan
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthcast import Assumptions
from hearthcast.errors import InputError
from hearthcast.functions import numeric, text
from hearthcast.operators.joins import (
    with_salt_id,
    null_safe_join,
    salted_join,
    salted_left_join,
    salted_join_by_first_key,
)
from hearthcast.operators.outliers import compute_exact_medians
from hearthcast.operators.running import with_running_aggregates
from hearthcast.operators.years import parse_header_years, unpivot_years
from hearthcast.plans.batches import iter_arrival_batches
from tests import builders
from tests.comparison import assert_rows, assert_same_rows


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and auto-broadcast so small inputs shuffle as on a cluster."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_to_integer_accepts_only_decimal_and_scientific_notation(spark):
    valid_cases = [
        ("2025.7", 2025),
        ("-2.9", -2),
        ("+.5", 0),
        ("7.", 7),
        ("2.03E3", 2030),
    ]
    invalid_values = [
        "2025F",
        "3.5d",
        "NaN",
        "0x10",
        "1,250",
        "3\n",
        "١٢",
        ".",
        "1e",
        "1e10",
        "",
        None,
    ]
    expected = valid_cases + [
        (value, None) for value in [*invalid_values, "1" * 100_000 + "x"]
    ]
    cells = spark.createDataFrame([(cell,) for cell, _ in expected], "cell string")
    assert_rows(cells.withColumn("number", text.to_integer("cell")), expected)


def test_division_by_zero_preserves_numerator_sign(spark):
    zero_cases = [
        (2.0, -0.0, inf),
        (-2.0, 0.0, -inf),
        (0.0, 0.0, nan),
        (None, 0.0, None),
    ]
    cases = [(6.0, 3.0, 2.0), *zero_cases]
    df = spark.createDataFrame([case[:2] for case in cases], "a double, b double")
    assert_rows(df.withColumn("ratio", numeric.ieee_divide("a", "b")), cases)


def test_unpivot_preserves_nulls_and_handles_unusual_column_names(spark):
    wide = spark.createDataFrame(
        [("x", 1, None)], "`a.b` string, `2025.7` int, y2026 boolean"
    )
    assert_rows(unpivot_years(wide, 2), [("x", 2025, 1.0), ("x", 2026, None)])
    assert_rows(unpivot_years(wide, 2, only=range(2026, 2030)), [("x", 2026, None)])


@pytest.mark.parametrize(
    ("headers", "start", "reason"),
    [
        (["a", "2025"], 3, "column 3 of 2"),
        (["a", "Notes", "1899", "2025F"], 2, r"not numbers: \['Notes', '2025F'\]"),
        (["1899", "1900", "2100.9", "2101"], 1, r"1900-2100: \['1899', '2101'\]"),
    ],
)
def test_rejects_invalid_year_headers(headers, start, reason):
    with pytest.raises(InputError, match=reason):
        parse_header_years(headers, start)


def test_rejects_reversed_horizon():
    with pytest.raises(ValueError, match="horizon"):
        Assumptions(first_year=2030, last_year=2025)


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    large_df = spark.range(30_000).selectExpr(
        "if(id < 29000, null, id % 7) as key", "id as zone"
    )
    small_df = spark.createDataFrame(
        [(None, "a"), (None, "b"), (3, "c"), (9, "d")], ["key", "value"]
    )

    joined = salted_join(large_df, small_df, ["key"], ["zone"])
    assert_same_rows(joined, null_safe_join(large_df, small_df, ["key"]))
    partition_sizes = [
        n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)

    expected = null_safe_join(small_df, large_df, ["key"], "left").select(
        joined.columns
    )
    assert_same_rows(salted_left_join(small_df, large_df, ["key"], ["zone"]), expected)


@pytest.mark.usefixtures("many_partitions")
def test_salt_id_distributes_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(30_001).selectExpr("if(id = 0, 5, null) as key")
    small_df = spark.createDataFrame(
        [(None, "a"), (None, "b")], "key int, value string"
    )
    joined = salted_join(
        with_salt_id(duplicates), small_df, ["key"], ["lot"], duplicates, "left"
    ).drop("lot")
    assert_same_rows(joined, null_safe_join(duplicates, small_df, ["key"], "left"))
    partition_sizes = [
        n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


@pytest.mark.usefixtures("many_partitions")
def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark, configure, capsys):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    duplicates = spark.range(0, 200_000, 1, 8).selectExpr(
        "nullif(if(id < 50, id, 1), 0) as key"
    )
    joined = null_safe_join(duplicates, duplicates.groupBy("key").count(), ["key"])
    assert joined.toArrow().num_rows == 200_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.usefixtures("many_partitions")
def test_running_aggregates_carry_over_between_blocks(spark):
    df = spark.range(5000).selectExpr(
        "if(id % 2 = 0, null, id % 11) as team",
        "id",
        "nullif(hash(id) % 50, 0) as points",
    )
    agg_funcs = {"total": F.sum, "least": F.min, "most": F.max}
    window = (
        Window.partitionBy("team")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {name: (func, F.col("points")) for name, func in agg_funcs.items()}
    assert_same_rows(
        with_running_aggregates(df, ["team"], ["id"], **aggregates),
        df.withColumns(
            {name: func("points").over(window) for name, func in agg_funcs.items()}
        ),
    )


@pytest.mark.usefixtures("many_partitions")
def test_distributed_medians_are_exact(spark):
    rng = Random(0)
    groups = {
        n: [float(rng.randrange(n)) for _ in range(n)]
        for n in (1, 2, 3, 4, 6, 999, 1000)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    medians = compute_exact_medians(
        spark.createDataFrame(rows, "size int, v double"), ["size"], "v"
    )
    assert_rows(
        medians, [(size, size, median(values)) for size, values in groups.items()]
    )


@pytest.mark.parametrize("hours", [[], [5], [1, 1, 1, 1], [3, 1, 2, 2, 2, 9, 4, 7]])
def test_batches_follow_arrival_order_and_contain_each_row_once(spark, hours):
    rows = [builders.revision(i, "z", 2025, 1.0, hour) for i, hour in enumerate(hours)]
    batches = iter_arrival_batches(builders.table(spark, "stock_revisions", rows), 3)
    times = [sorted(batch.toArrow()["received_at"].to_pylist()) for batch in batches]
    assert all(times) and len(times) <= 3
    assert [time for batch in times for time in batch] == sorted(
        map(builders.hour, hours)
    )


def test_salted_join_by_first_key_matches_unsalted_and_colocates_zones(
    spark, many_partitions, capsys
):
    join_keys = ["study_id", "service"]
    service_expr = "nullif(string(id % 4), '0') as service"
    study_expr = "greatest(id div 4, 490) as study_id"
    large_df = spark.range(2000).selectExpr(
        study_expr, service_expr, "id div 4 as zone"
    )
    small_df = spark.range(60).selectExpr(
        "490 + id div 10 as study_id", service_expr, "id as fuel"
    )
    small_df = small_df.filter("not service <=> '3'")
    joined = salted_join_by_first_key(large_df, small_df, join_keys, ["zone"])
    assert_same_rows(
        joined.drop("slice"), null_safe_join(large_df, small_df, join_keys)
    )
    assert joined.filter("study_id = 490").select("slice").distinct().count() > 20
    joined.groupBy("study_id", "slice", "zone").count().explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Window")[0]

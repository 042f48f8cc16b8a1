"""Jobs that publish one table or export. Rerunning a job overwrites its previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions.numeric import is_finite
from hearthcast.operators import clusters
from hearthcast.operators.baseline import unpivot_consumption, fuel_use
from hearthcast.operators.emissions import build_inventory
from hearthcast.operators.years import unpivot_years
from hearthcast.sources.csv_sheets import (
    read_csv_columns,
    read_csv_sheet,
    write_csv_sheet,
)
from hearthcast.sources.scratch import ScratchSpace, checkpoint
from hearthcast.sources.sheet_specs import AnnualSheet
from hearthcast.sources.store import TableStore
from hearthcast.sources.tables import Tables, get_declared_schema


def publish_long_table(
    wide_df: DataFrame,
    store: TableStore,
    table_name: str,
    start_column: int,
    value_name: str,
) -> DataFrame:
    """Unpivot, publish and return a table. `start_column` is its first year column (1-based)."""
    with store.commit() as commit:
        commit.replace(table_name, unpivot_years(wide_df, start_column, value_name))
    return store.read(table_name)


def load_csv_sheet(input_dir: str, store: TableStore, sheet: AnnualSheet) -> DataFrame:
    """Unpivot, publish and return CSV data containing `study_id` followed by a sheet's columns."""
    label_schema = StructType(
        get_declared_schema(sheet.table).fields[: 1 + len(sheet.labels)]
    )
    with store.commit() as commit:
        commit.replace(
            sheet.table,
            read_csv_sheet(store.spark, input_dir, label_schema, sheet.value_column),
        )
    return store.read(sheet.table)


def publish_inventory(
    tables: Tables, store: TableStore, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Publish and return the `emissions_inventory`; infinite and NaN rows go to `left_out`."""
    with ScratchSpace(store.spark) as scratch, store.commit() as commit:
        consumption = unpivot_consumption(
            scratch.keep(fuel_use(tables, assumptions)), assumptions.years
        )
        commit.replace("emissions_inventory", build_inventory(consumption, assumptions))
        commit.replace("left_out", consumption.filter(~is_finite("consumption_mmbtu")))
    return store.read("emissions_inventory")


def export_consumption(
    tables: Tables, store: TableStore, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Export baseline fuel use as CSV with one column per year, then read it back and return it.

    The files are written to `store.location("consumption_csv")`.
    """
    wide_df = fuel_use(tables, assumptions)
    with store.commit() as commit:
        commit.export("consumption_csv", wide_df, write_csv_sheet)
    return read_csv_columns(
        store.spark, [store.location("consumption_csv")], wide_df.schema
    )


def cluster_zones(
    tables: Tables,
    store: TableStore,
    assumptions: Assumptions = DEFAULTS,
    n_clusters: int = 6,
) -> DataFrame:
    """Publish and return `zone_clusters`, with their sizes and means in `cluster_means`."""
    zones = checkpoint(clusters.compute_thermal_shares(tables, assumptions))
    clustered = clusters.assign_clusters(zones, n_clusters)
    with store.commit() as commit:
        commit.replace("zone_clusters", clustered)
        commit.replace("cluster_means", clusters.compute_cluster_means(clustered))
    return store.read("zone_clusters")

"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def to_valid_utf8(name: str) -> Column:
    """Cast a column to a string that Python can decode, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(quoted_col(name).cast("string"))


def pack_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `working_cols`."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo `pack_columns` and add `result_cols`, replacing input columns of the same name."""
    names = rows.select("row.*").columns
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): value.alias(name) for name, value in result_cols.items()}
    return rows.select(*columns.values())


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns, for use as a final tiebreaker when ordering rows."""
    return F.xxhash64(
        *(
            F.to_json(quoted_col(name)) if "map<" in dtype else quoted_col(name)
            for name, dtype in rows.dtypes
        )
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids.

    Keys sort by id, with null ids last.
    """
    return F.struct(
        quoted_col(id_col).isNull().alias("unnamed"),
        quoted_col(id_col).alias("id"),
        F.xxhash64(quoted_col(text_col)).alias("digest"),
    )

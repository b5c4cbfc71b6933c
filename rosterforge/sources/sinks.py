"""Writing result tables.

Jobs write each output once, into a folder no earlier run used, and then read
it back: the written table is both the deliverable and a cut in the lineage
(later steps start from the files, not from the plan that made them).  A table
that is read is never the one overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    The table is read back with the written schema and column order, so no job
    has to infer them and partition columns keep their types (a BIGINT key is not
    inferred as INT, nor a code like ``007`` as a number).
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header row."""
    df.write.mode("errorifexists").option("header", True).csv(path)

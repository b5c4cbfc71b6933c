"""Running a Python function over the texts of a DataFrame in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 4_000_000
TEXT = "__text"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def slices(batch: pa.RecordBatch, column: str = TEXT, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``size`` bytes of ``column``, a row at least."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    for first, end in zip(cuts, cuts[1:]):
        yield batch.slice(first, end - first)


def map_texts(
    docs: DataFrame,
    added: str,
    make: Callable[[], Callable[[Sequence[str]], Sequence[pa.Array]]],
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """The ``keep`` columns of every row with columns computed from its whole text.

    ``make()`` runs once in each task and returns the function that turns a list
    of texts into the columns named by the ``added`` schema.  A null text is an
    empty one.  A kept column with the name of an added one gives way to it.
    A kept text column of strings is sent to Python once and comes back as it was.
    """
    new = T.StructType.fromDDL(added)
    kept = [c for c in keep if c not in new.names]
    # Sent last under its own name, the text is both what is read and what is kept.
    back = text in kept and docs.schema[text].dataType == T.StringType()
    others = [c for c in kept if c != text] if back else kept
    source = docs.select(*others, (F.col(text) if back else F.coalesce(F.col(text).cast("string"), F.lit(""))).alias(TEXT))
    sent = [T.StructField(text, T.StringType()) if f.name == TEXT else f for f in source.schema if back or f.name != TEXT]
    schema = T.StructType(sent + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in batches:
            for part in slices(batch):
                work = work or make()
                columns = work(pc.fill_null(part.column(TEXT), "").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:len(sent)], *columns], names=schema.names)

    return source.mapInArrow(run, schema).select(*kept, *new.names)

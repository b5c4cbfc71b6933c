"""Exact search for the vectors with the largest inner products.

Pivots cut the space into Voronoi cells.  Of each cell only its radius and sizes
are summed up; from these follow, for the queries of each cell, a score that
their k best results are sure to reach, and the cells that can't reach it.
Queries go only to the other cells.  Cells and the queries sent to them are cut
into blocks, so no task grows with the input, and each block is solved by one
matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterforge.config import new_run_dir
from rosterforge.llm.texts import read_table

CELL_ROWS = 4096
MAX_PIVOTS = 512
DATA_BLOCK = 16384
QUERY_BLOCK = 4096
FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_numbers(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Finite vectors of the commonest length, each component x as floor(256 * x)."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & usable)
    length = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return usable.where(F.size(vector) == (length.n if length else 0)).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * 256).cast("double")).alias("v")
    )


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(rows, -1)


def needed_cells(pivots: np.ndarray, size: np.ndarray, others: np.ndarray, radius: np.ndarray, query_radius: np.ndarray, k: int) -> np.ndarray:
    """For each cell of queries, which cells may hold one of their k best.

    A query differs from its pivot by at most ``query_radius``, a vector from its
    own by at most ``radius``; that bounds their inner product on both sides.
    ``others`` counts the rows of a cell that are left whichever id asks, as no
    row with the query's own id is a result.
    """
    norm = np.linalg.norm(pivots, axis=1)
    middle = pivots @ pivots.T
    slack = norm[:, None] * radius + query_radius[:, None] * (norm + radius)
    slack += 1e-9 * (1 + np.abs(middle) + slack)
    sure = middle - slack
    order = np.argsort(-sure, axis=1)
    enough = (np.cumsum(others[order], axis=1) >= k).argmax(axis=1)
    reached = sure[np.arange(len(pivots)), order[np.arange(len(pivots)), enough]]
    if others.sum() < k:
        reached[:] = -np.inf
    return (middle + slack >= reached[:, None]) & (size > 0)


def _solve(k: int):
    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if queries.num_rows and data.num_rows:
            data = data.sort_by("vec_id")
            ids, own = data.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
            vectors, asked = _matrix(data.column("v"), len(ids)), _matrix(queries.column("v"), len(own))
            for at in range(0, len(own), 256):
                scores = asked[at:at + 256] @ vectors.T
                scores[own[at:at + 256, None] == ids] = -np.inf
                # All scores above the k-th best, and then its ties by id.
                bar = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                row, column = np.nonzero((scores >= bar[:, None]) & (scores > -np.inf))
                score = scores[row, column]
                order = np.lexsort((column, -score, row))
                row, column, score = row[order], column[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                best = place < k
                for part, values in zip(out, (own[at + row[best]], ids[column[best]], score[best].astype(np.int64))):
                    part.append(values)
        columns = [pa.array(np.concatenate(part) if part else [], pa.int64()) for part in out]
        return pa.Table.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return solve


def best_matches(
    vectors: DataFrame, is_query: F.Column, work_dir: str, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """The ``k`` rows with the highest scores for each query, over all other rows.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id.  Rows without an
    id, and vectors that are null, empty, not finite or of another length than
    most, take no part.  An id that repeats is one query, and none of its rows
    is a result for it.  Cells are written below ``work_dir``, a new folder.
    """
    spark = vectors.sparkSession
    numbers = whole_numbers(vectors, vec_id, vector)
    wanted = min(MAX_PIVOTS, max(16, math.ceil(numbers.count() / cell_rows)))
    # At most MAX_PIVOTS vectors, spread evenly by a hash of their ids.
    sample = [r.v for r in numbers.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()]
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    pivots = np.unique(np.array(sample), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = (pivots**2).sum(axis=1) / 2
        for batch in batches:
            if batch.num_rows:
                v = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                cell = (half - v @ pivots.T).argmin(axis=1)
                columns = [cell.astype(np.int32), np.linalg.norm(v - pivots[cell], axis=1), [x.tobytes() for x in v.astype("<f8")]]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *map(pa.array, columns)], names=["vec_id", "cell", "far", "v"])

    schema = "vec_id bigint, cell int, far double, v binary"
    numbers.mapInArrow(assign, schema).write.parquet(f"{work_dir}/cells")
    placed = spark.read.schema(schema).parquet(f"{work_dir}/cells").withColumn("query", F.coalesce(is_query, F.lit(False)))
    size, others, radius, queries, query_radius = np.zeros((5, len(pivots)))
    asked = F.when(F.col("query"), F.col("far"))
    by_id = placed.groupBy("cell", "vec_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("far").alias("far"), F.count(asked).alias("asked"), F.max(asked).alias("asked_far")
    )
    rows = F.sum("rows")
    for r in by_id.groupBy("cell").agg(rows, rows - F.max("rows"), F.max("far"), F.sum("asked"), F.coalesce(F.max("asked_far"), F.lit(0.0))).collect():
        size[r[0]], others[r[0]], radius[r[0]], queries[r[0]], query_radius[r[0]] = r[1:]
    needed = needed_cells(pivots, size, others, radius, query_radius, k)

    # Per pair of cells, in how many blocks the searched cell and its queries are dealt.
    data_blocks = np.ceil(size / DATA_BLOCK).astype(int)
    query_blocks = np.ceil((needed * queries[:, None]).sum(axis=0) / QUERY_BLOCK).astype(int)
    to_cells = F.array(*[F.array(*[F.lit(int(j)) for j in np.flatnonzero(row)]).cast("array<int>") for row in needed])
    blocks = F.array(*[F.struct(F.lit(int(d)).alias("data"), F.lit(int(q)).alias("query")) for d, q in zip(data_blocks, query_blocks)])

    def dealt(cell: str) -> F.Column:
        return F.get(blocks, F.col(cell))

    def every(n: F.Column) -> F.Column:
        return F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)))

    mine = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    data = placed.select("vec_id", "v", "cell", mine(dealt("cell")["data"]).alias("part"), every(dealt("cell")["query"]).alias("turn"))
    sent = placed.where("query").groupBy("vec_id").agg(F.min(F.struct("cell", "v")).alias("first")).select("vec_id", "first.*")
    sent = sent.select("vec_id", "v", F.explode(F.get(to_cells, F.col("cell"))).alias("cell"))
    sent = sent.select("vec_id", "v", "cell", every(dealt("cell")["data"]).alias("part"), mine(dealt("cell")["query"]).alias("turn"))
    key = ("cell", "part", "turn")
    found = sent.groupBy(*key).cogroup(data.groupBy(*key)).applyInArrow(_solve(k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return best_matches(vectors, F.col("vec_id") % 50 == 0, new_run_dir(spark, "vector_search"))

"""Near duplicates: documents that share most of their five-word shingles.

1. Every document gets the registers of its shingle set; documents with equal
   sets become one node.
2. Nodes of like size whose registers agree in a whole band meet the smallest
   node of that band, so a passage that many longer documents share doesn't keep
   two short ones apart.  Pairs whose likely similarity is at least LOOSE tie nodes into
   clusters.  The bar lies far below the wanted similarity, so two documents
   that are similar enough land in one cluster when either resembles the other's
   smallest node.
3. Inside a cluster, full shingle sets decide every link.  Large clusters are
   cut into blocks that are compared two by two, each pair of blocks in a task
   of its own, and pairs that are connected already are skipped.
4. Connected components of the links are the groups.

No step emits all pairs of a group, and none caps the number of partners.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.config import new_run_dir
from rosterforge.llm.components import components
from rosterforge.llm.sketches import REGISTERS, likely_similarity, registers, shingles
from rosterforge.llm.texts import map_texts, read_table

BAND = 4
LOOSE = 0.5
BLOCK = 1024
LINKS = "a bigint, b bigint"


def _sketch(texts: list[str]) -> list[pa.Array]:
    sets = [shingles(t) for t in texts]
    return [
        pa.array([len(s) for s in sets], pa.int64()),
        pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
        pa.array([registers(s).tobytes() for s in sets], pa.binary()),
    ]


def band_keys(percent: int) -> F.Column:
    """Keys for each band of a node's registers, one in each of its two size classes.

    Sets of a similarity of ``percent`` hundredths differ in size by 100 / percent
    at most.  Classes are two such steps wide and overlap by one, so these sets
    always have a class in common.
    """
    # A step is a little wider than needed, so rounding parts no sets at its edge.
    step = F.floor(F.log("n_shingles") / math.log(101 / percent))
    return F.array(*[
        F.xxhash64(F.lit(i), step + above, F.substring("registers", 2 * i + 1, 2 * BAND)) for i in range(0, REGISTERS, BAND) for above in (0, 1)
    ])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose registers make a similarity of LOOSE or more the likeliest."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            sizes = [batch.column(c).to_numpy() for c in ("na", "nb")]
            near = pa.array(likely_similarity(a, b, *sizes) >= LOOSE)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(near), batch.column("b").filter(near)], names=["a", "b"])


def connected_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """The group of each set when 100 * intersection >= percent * union links two.

    With two values in ``side``, only sets of different sides are compared.
    Sets that are connected already aren't compared again.
    """
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(int(numbers.max()) + 1, bool)
    group = np.arange(len(sets))
    two_sided = side.min() != side.max()
    for i in range(len(sets)):
        others = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        others &= (side != side[i]) & (side[i] == side.min()) if two_sided else np.arange(len(sets)) > i
        others = np.flatnonzero(others)
        if not len(others):
            continue
        own = numbers[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        length = sizes[others]
        first = np.cumsum(length) - length
        at = np.arange(length.sum()) + np.repeat(starts[others] - first, length)
        common = np.add.reduceat(marked[numbers[at]].astype(np.int64), first)
        marked[own] = False
        for j in others[100 * common >= percent * (length + sizes[i] - common)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
    return group


def near_copies(docs: DataFrame, work_dir: str, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """For every row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of at
    least ``percent`` hundredths; ``component_id`` is the smallest id reachable
    over links.  Texts without words (null ones too) are linked with nothing.
    Rows that repeat an id are one document; rows without an id stay alone, with
    a null component.  Intermediate tables go below ``work_dir``, a new folder.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketched = stored(
        map_texts(docs, "n_shingles bigint, fingerprint binary, registers binary", lambda: _sketch), "sketches"
    )
    linked = sketched.where("n_shingles > 0 and doc_id is not null")
    nodes = stored(
        linked.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "n_shingles", "registers")).alias("best"), F.count(F.lit(1)).alias("copies"))
        .select("fingerprint", "copies", F.col("best.doc_id").alias("node"), "best.n_shingles", "best.registers"),
        "nodes",
    )
    bands = nodes.select("node", F.explode(band_keys(percent)).alias("band"))
    centres = stored(
        bands.groupBy("band").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("size")).where("size > 1").select("band", "centre"),
        "centres",
    )
    met = bands.join(centres, "band").where("node != centre").select("node", "centre").distinct()
    a, b = (nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n{x}"), F.col("registers").alias(f"r{x}")) for x in "ab")
    met = met.toDF("a", "b").join(a, "a").join(b, "b").select("a", "b", "na", "nb", "ra", "rb")
    clusters = components(met.mapInArrow(_similar, LINKS), f"{work_dir}/clusters")

    members = clusters.union(clusters.select("component", "component").distinct()).toDF("doc_id", "cluster")
    blocks = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = stored(members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")), "members")
    # Each block meets every other one, and itself.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = docs.join(members, "doc_id").withColumn("other", other).select(
        "doc_id", "text", "cluster", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )

    def compare(table: pa.Table) -> pa.Table:
        sets = [shingles(t or "") for t in table.column("text").to_pylist()]
        full = np.flatnonzero([len(s) > 0 for s in sets])
        ids = table.column("doc_id").to_numpy()[full]
        group = connected_sets([sets[i] for i in full], table.column("block").to_numpy()[full], percent) if len(full) else full
        # Tie each document to the smallest id of its group.
        order = np.lexsort((ids, group))
        first = np.searchsorted(group[order], group)
        least = ids[order][first]
        return pa.table({"a": ids[ids != least], "b": least[ids != least]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    links = placed.groupBy("cluster", "one", "two").applyInArrow(compare, LINKS)
    groups = components(links, f"{work_dir}/groups").toDF("node", "reached")

    # One row for each set that has copies or links, so a frequent text stays one row of this side.
    reached = nodes.join(groups, "node", "left").where("copies > 1 or reached is not null")
    reached = stored(reached.select("fingerprint", F.coalesce("reached", "node").alias("reached")), "reached")
    found = sketched.select("doc_id", "n_shingles", "fingerprint").join(reached, "fingerprint", "left")
    alone = F.col("reached").isNull() | F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("reached"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_copies(docs: DataFrame, work_dir: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay: of each group of near duplicates the document with the smallest id."""
    extra = near_copies(docs, work_dir, doc_id, text).where("not kept").select(F.col("doc_id").alias(doc_id))
    return docs.join(extra, doc_id, "left_anti")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_copies(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "near_dedup"))

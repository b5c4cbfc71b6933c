"""Keep the registry in sync while slate listings arrive as a stream.

Listings arrive as Parquet files, each holding one or more whole slates, in
slate order.  Every micro-batch syncs the latest registry snapshot with the
batch's clean listing (register, resolve profiles, backfill primary aliases) and
writes a new snapshot.  Because the sync only inserts at first sighting and only
fills blank aliases, syncing slate by slate in order gives the same registry as
one sync over all slates.

Snapshots are written to ``snapshots/<batch id>-<attempt>``; a batch whose
snapshot is already committed (has ``_SUCCESS``) is skipped when Spark replays
it, and readers take the committed snapshot with the highest batch id.  Stream
progress lives in the query's checkpoint folder, so a restart skips committed
files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rosterforge.config import list_dirs, path_exists
from rosterforge.operators import listing, registry
from rosterforge.sources import sinks
from rosterforge.sources.tables import REGISTRY_COLUMNS, SLATE_COLUMNS


def _committed(spark: SparkSession, snapshots: str) -> list[tuple[int, str]]:
    found = []
    for name in list_dirs(spark, snapshots):
        head = name.split("-", 1)[0]
        if head.isdigit() and path_exists(spark, f"{snapshots}/{name}/_SUCCESS"):
            found.append((int(head), f"{snapshots}/{name}"))
    return sorted(found)


def latest_snapshot(spark: SparkSession, out_dir: str) -> str | None:
    done = _committed(spark, f"{out_dir}/snapshots")
    return done[-1][1] if done else None


def run_registry_stream(
    spark: SparkSession,
    source_dir: str,
    listing_schema,
    initial_registry: DataFrame,
    directory: DataFrame,
    primary_feed: DataFrame,
    out_dir: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Sync the registry over every listing file now in ``source_dir``; return the final registry.

    ``files_per_batch`` limits a micro-batch; None syncs all new listings together.
    """
    snapshots = f"{out_dir}/snapshots"

    def process(batch: DataFrame, batch_id: int) -> None:
        if any(b == batch_id for b, _ in _committed(spark, snapshots)):
            return
        previous = latest_snapshot(spark, out_dir)
        current = spark.read.parquet(previous) if previous else initial_registry
        rows = batch.select(*[c for c in SLATE_COLUMNS if c in batch.columns])
        synced = registry.sync_registry(current.select(*REGISTRY_COLUMNS), listing.clean_listing(rows), directory, primary_feed)
        registry.check_unique(synced)
        sinks.write_table(synced, f"{snapshots}/{batch_id:08d}-{uuid.uuid4().hex[:8]}")

    reader = spark.readStream.schema(listing_schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{out_dir}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    final = latest_snapshot(spark, out_dir)
    if final is None:
        return initial_registry.select(*REGISTRY_COLUMNS)
    return spark.read.parquet(final).select(*REGISTRY_COLUMNS)

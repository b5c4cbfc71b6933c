"""Extract stored pages continuously as fetches arrive.

Fetches arrive as Parquet files in a folder, in storage order, which is not fetch
order: a fetch can land after a newer fetch of the same address.  Each
micro-batch does work proportional to the batch:

* it appends the batch's successful fetches of one page kind to a *fetch log*
  (``url, slate_id, fetched_at, page_id``);
* it extracts rows only from pages that are newer than every fetch of their
  address seen so far, and appends them, tagged with ``page_id``, to a *row log*.

The current table is merge-on-read: the row log restricted to each address's
current fetch (latest ``fetched_at``, ties to the larger ``page_id``) over the
whole fetch log.  A late fetch that is older than a known one adds nothing.
Progress lives in the query's checkpoint folder, so a restart skips committed
files.  Each batch attempt writes under its own ``attempt`` id and then appends
a commit marker; readers only see committed attempts, and a batch that Spark
replays after a failure is skipped once committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterforge.config import path_exists
from rosterforge.functions.keys import is_kind
from rosterforge.sources.pages import spread_pages

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("slate_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
    ]
)


def fetch_log_path(out_dir: str) -> str:
    return f"{out_dir}/fetch_log"


def row_log_path(out_dir: str) -> str:
    return f"{out_dir}/row_log"


def commits_path(out_dir: str) -> str:
    return f"{out_dir}/commits"


# Columns that tag every log row with the micro-batch attempt that wrote it.
BATCH_TAG_FIELDS = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("slate_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_id", T.LongType()),
        *BATCH_TAG_FIELDS,
    ]
)


def _committed(spark: SparkSession, out_dir: str, path: str, schema: T.StructType) -> DataFrame | None:
    """Rows of a log written by committed batch attempts.

    Logs are read with their schema: a batch with nothing of its page kind adds
    a partition without data files, which schema inference cannot read.
    """
    if not (path_exists(spark, path) and path_exists(spark, commits_path(out_dir))):
        return None
    commits = spark.read.parquet(commits_path(out_dir))
    return spark.read.schema(schema).parquet(path).join(commits, ["batch_id", "attempt"], "left_semi")


def _row_log_schema(spark: SparkSession, extractor: Callable[[DataFrame], DataFrame]) -> T.StructType:
    """Schema of the row log: what ``extractor`` yields, plus the batch tag."""
    rows = extractor(spark.createDataFrame([], PAGE_SCHEMA)).schema
    return T.StructType(list(rows.fields) + BATCH_TAG_FIELDS)


def _current_index(spark: SparkSession, out_dir: str) -> DataFrame | None:
    log = _committed(spark, out_dir, fetch_log_path(out_dir), FETCH_LOG_SCHEMA)
    if log is None:
        return None
    best = log.groupBy("url", "slate_id").agg(F.max(F.struct("fetched_at", "page_id")).alias("best"))
    return best.select("url", "slate_id", F.col("best.fetched_at").alias("fetched_at"), F.col("best.page_id").alias("page_id"))


def _batch_writer(kind: str, extractor: Callable[[DataFrame], DataFrame], out_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, commits_path(out_dir)):
            done = spark.read.parquet(commits_path(out_dir)).where(F.col("batch_id") == batch_id)
            if not done.isEmpty():
                return
        attempt = uuid.uuid4().hex[:12]
        tag = [F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt")]
        fetches = batch.where((F.col("status") == 200) & is_kind("url", kind))
        # The newest fetch of each address inside this batch.
        newest = fetches.groupBy("url", "slate_id").agg(F.max(F.struct("fetched_at", "page_id")).alias("best")).select(
            "url", "slate_id", F.col("best.fetched_at").alias("fetched_at"), F.col("best.page_id").alias("page_id")
        )
        known = _current_index(spark, out_dir)
        if known is not None:
            k = known.select("url", "slate_id", F.col("fetched_at").alias("k_at"), F.col("page_id").alias("k_id"))
            joined = newest.join(k, (newest.url == k.url) & newest.slate_id.eqNullSafe(k.slate_id), "left")
            newer = joined.where(
                F.col("k_at").isNull()
                | (F.col("fetched_at") > F.col("k_at"))
                | ((F.col("fetched_at") == F.col("k_at")) & (F.col("page_id") > F.col("k_id")))
            ).select(newest.page_id)
        else:
            newer = newest.select("page_id")
        pages = fetches.join(newer, "page_id", "left_semi")
        # A batch is often one file, which one task alone would extract.
        rows = extractor(spread_pages(batch, pages)).select("*", *tag)
        rows.write.mode("append").partitionBy("batch_id", "attempt").parquet(row_log_path(out_dir))
        fetches.select("url", "slate_id", "fetched_at", "page_id", *tag).write.mode("append").partitionBy(
            "batch_id", "attempt"
        ).parquet(fetch_log_path(out_dir))
        spark.range(1).select(*tag).write.mode("append").parquet(commits_path(out_dir))

    return process


def run_page_stream(
    spark: SparkSession,
    source_dir: str,
    kind: str,
    extractor: Callable[[DataFrame], DataFrame],
    out_dir: str,
    files_per_batch: int = 1,
    schema: T.StructType = PAGE_SCHEMA,
) -> None:
    """Process every file now in ``source_dir`` (``availableNow``) and stop.

    ``schema`` is the schema of the arriving files, including any partition
    columns of the source folder.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(_batch_writer(kind, extractor, out_dir))
        .option("checkpointLocation", f"{out_dir}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_rows(
    spark: SparkSession,
    out_dir: str,
    extractor: Callable[[DataFrame], DataFrame],
    columns: tuple[str, ...],
    empty_schema: str,
) -> DataFrame:
    """Rows of each address's current fetch, read from the logs.

    ``empty_schema`` (a DDL string) types the result when nothing has arrived.
    """
    index = _current_index(spark, out_dir)
    rows = _committed(spark, out_dir, row_log_path(out_dir), _row_log_schema(spark, extractor))
    if index is None or rows is None:
        return spark.createDataFrame([], empty_schema)
    return rows.join(index.select("page_id"), "page_id", "left_semi").select(*columns)



def stream_player_games(spark: SparkSession, source_dir: str, out_dir: str, schema: T.StructType = PAGE_SCHEMA) -> DataFrame:
    """Player game logs kept current as fetches arrive; returns the current table."""
    from rosterforge.sources.extract import PLAYER_GAME_COLUMNS, player_games_from_pages

    run_page_stream(spark, source_dir, "player_log", player_games_from_pages, out_dir, schema=schema)
    empty = (
        "profile_url string, season int, row_no bigint, played boolean, mp string, minutes double, "
        "pts int, reb int, ast int, stl int, blk int, tov int, opponent string"
    )
    return current_rows(spark, out_dir, player_games_from_pages, PLAYER_GAME_COLUMNS, empty)


def stream_primary_feed(spark: SparkSession, source_dir: str, out_dir: str, schema: T.StructType = PAGE_SCHEMA) -> DataFrame:
    """Each slate's primary-feed rows kept current as feed fetches arrive."""
    from rosterforge.sources.extract import PRIMARY_FEED_COLUMNS, primary_feed_cells, primary_feed_from_cells

    def extractor(pages: DataFrame) -> DataFrame:
        return primary_feed_from_cells(primary_feed_cells(pages))

    run_page_stream(spark, source_dir, "primary_feed", extractor, out_dir, schema=schema)
    empty = "slate_id bigint, row_no bigint, name string, " + ", ".join(
        f"{c} double" for c in PRIMARY_FEED_COLUMNS[3:]
    )
    return current_rows(spark, out_dir, extractor, PRIMARY_FEED_COLUMNS, empty)

"""Choosing the current fetch of each stored page.

The crawl keeps every fetch.  An address is re-fetched during the day, some
fetches fail, and some are stored late, so ``page_id`` order is not fetch order.
The current page of an address (and slate, for the feeds that share one address
across slates) is its successful fetch with the latest ``fetched_at``, ties to
the larger ``page_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.config import EXTRACT_TASKS_KEY
from rosterforge.functions.keys import is_kind


def current_pages(pages: DataFrame) -> DataFrame:
    """One row per ``(url, slate_id)`` among status-200 fetches: the current one.

    A grouped ``max`` over ``struct(fetched_at, page_id)`` aggregates map-side
    before the shuffle, so an address fetched very often (each slate's feed is)
    still leaves one partial row per input partition.  The HTML is not carried.
    """
    best = (
        pages.where(F.col("status") == 200)
        .groupBy("url", "slate_id")
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("best"))
    )
    return best.select(
        F.col("best.page_id").alias("page_id"),
        "url",
        "slate_id",
        F.col("best.fetched_at").alias("fetched_at"),
    )


def current_page_bodies(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """The current fetches with their HTML, optionally of one page kind.

    The address filter reaches the scan, so files and row groups without such
    addresses are skipped.  The winners are matched back by ``page_id``.  Their ids
    are sent to all tasks, since they take a few bytes for each page, and a join by
    shuffle would sort the HTML.
    """
    if kind is not None:
        pages = pages.where(is_kind("url", kind))
    winners = current_pages(pages)
    bodies = pages.select("page_id", "url", "slate_id", "fetched_at", "html")
    return spread_pages(pages, bodies.join(F.broadcast(winners.select("page_id")), "page_id", "left_semi"))


def spread_pages(source: DataFrame, bodies: DataFrame) -> DataFrame:
    """Deal page bodies to all tasks of a shuffle, or to ``spark.rosterforge.extractTasks`` if that is set.

    Extraction costs CPU for each page, and a crawl is often stored as a few large
    row groups, which only a few tasks could read and extract.  The number of tasks
    is fixed: by their compressed size, Spark would put most pages into a few tasks.
    """
    conf = source.sparkSession.conf
    return bodies.repartition(int(conf.get(EXTRACT_TASKS_KEY, None) or conf.get("spark.sql.shuffle.partitions")), "page_id")

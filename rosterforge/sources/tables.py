"""Readers for the input tables and the folders jobs write.

Every input is one Parquet dataset named after its table inside a folder:
``slate_rows``, ``player_registry``, ``team_names``, ``crawl_pages``,
``csv_projections`` and ``lineup_population``.  Readers select columns by name,
so Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLATE_COLUMNS = (
    "slate_id", "player_id", "nickname", "position", "first_name", "last_name", "team",
    "opponent", "salary", "injury", "injury_details", "slate_date",
)
REGISTRY_COLUMNS = (
    "nickname", "position", "first_name", "last_name", "team", "profile_url",
    "primary_alias", "csv_alias", "value_alias", "alt_name", "alt_position",
)
REGISTRY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), c != "nickname") for c in REGISTRY_COLUMNS])
TEAM_COLUMNS = ("team_name", "slate_abbr", "stats_abbr")
PAGE_COLUMNS = ("page_id", "url", "html", "slate_id", "fetched_at", "status")
CSV_FEED_COLUMNS = ("slate_id", "name", "team", "position", "salary", "points")
POPULATION_COLUMNS = ("lineup_id", "slate_id", "scenario_id", "generation", "ids", "saved_at")

# Headers of a slate file as the contest site exports it, and our columns.
SLATE_CSV_HEADERS = {
    "Id": "player_id",
    "Nickname": "nickname",
    "Position": "position",
    "First Name": "first_name",
    "Last Name": "last_name",
    "Team": "team",
    "Opponent": "opponent",
    "Salary": "salary",
    "Injury Indicator": "injury",
    "Injury Details": "injury_details",
}
# Headers of the CSV projection feed.
CSV_FEED_HEADERS = {"Name": "name", "Team": "team", "Position": "position", "Salary": "salary", "Fantasy Points": "points"}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_slate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "slate_rows", SLATE_COLUMNS)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """A registry snapshot; a registry that does not exist yet is empty."""
    from rosterforge.config import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    return spark.read.parquet(path).select(*REGISTRY_COLUMNS)


def read_player_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_registry(spark, table_path(base_dir, "player_registry"))


def read_team_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "team_names", TEAM_COLUMNS)


def read_crawl_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawl_pages", PAGE_COLUMNS)


def read_csv_projections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_projections", CSV_FEED_COLUMNS)


def read_lineup_population(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lineup_population", POPULATION_COLUMNS)


def read_csv_cells(spark: SparkSession, path: str, headers: dict[str, str]) -> DataFrame:
    """The rows of CSV files, each file bound by its own header line.

    ``headers`` maps header texts to column names; other columns are left out, in
    whatever order a file has them, and one that a file lacks is NULL.  Cells are
    text exactly as written, line breaks and backslashes included, and an empty
    cell is NULL.  ``file`` is the file's name without its ending.  Spark's own CSV
    reader takes the first file's header for all of them and changes line breaks
    within cells, so each file is read whole; such exports list one contest day.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("file", *headers.values())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content").to_pylist()):
                lines = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
                place = {h: i for i, h in reversed(list(enumerate(next(lines, []))))}
                wanted = [place.get(h) for h in headers]
                cells = [[line[i] or None if i is not None and i < len(line) else None for i in wanted] for line in lines if line]
                columns = [pa.array(c, pa.string()) for c in zip(*cells)] or [pa.array([], pa.string())] * len(headers)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(cells), pa.string()), *columns], names=schema.names)

    files = spark.read.format("binaryFile").load(path)
    name = F.regexp_replace(F.regexp_extract("path", r"([^/]*)$", 1), r"\.[^.]*$", "")
    return files.select(name.alias("file"), "content").mapInArrow(rows, schema)


def read_slate_csv(spark: SparkSession, path: str, slate_id: int | None = None) -> DataFrame:
    """Slate exports of the contest site, one file per slate, as rows of the slate table.

    A file's name ends with its slate's number, after its date if it has one:
    ``players-2019-01-12-30882.csv``.  ``slate_id`` is for files whose name holds no
    such number.  A player's id is the number at the end of its cell.
    """
    cells = read_csv_cells(spark, path, SLATE_CSV_HEADERS)
    number = F.regexp_extract("file", r"([0-9]+)$", 1).try_cast("long")
    date = F.regexp_extract("file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})-[0-9]+$", 1).try_cast("date")
    return cells.select(
        F.coalesce(number, F.lit(slate_id).cast("long")).alias("slate_id"),
        F.regexp_extract("player_id", r"([0-9]+)$", 1).try_cast("long").alias("player_id"),
        "nickname", "position", "first_name", "last_name", "team", "opponent",
        F.col("salary").try_cast("int").alias("salary"), "injury", "injury_details", date.alias("slate_date"),
    )


def read_csv_feed(spark: SparkSession, path: str, slate_id: int | None = None) -> DataFrame:
    """The CSV projection feed of one slate; ``points`` becomes DOUBLE."""
    cells = read_csv_cells(spark, path, CSV_FEED_HEADERS)
    return cells.select(
        F.lit(slate_id).cast("long").alias("slate_id"), "name", "team", "position",
        F.col("salary").try_cast("int").alias("salary"), F.col("points").try_cast("double").alias("points"),
    )

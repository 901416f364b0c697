"""Reading the directory's stored tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "page_files",
    "feed_files",
    "directory",
    "city_names",
    "category_names",
    "city_aliases",
    "reject_log",
    "fix_log",
    "load_ledger",
    "search_requests",
)


def table_path(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def spread_files(files: DataFrame, *parts: str) -> DataFrame:
    """Spread landing files over the cluster before they are expanded into records.

    A landing table is small on disk (a few file bodies per block) but every
    body becomes many records, so its scan alone would give one busy task.
    Hashing by file name over an explicit partition count (twice the
    cluster's default parallelism) keeps each file whole in one task while
    every core gets files; an explicit count is not coalesced away by
    adaptive execution. Files that are cut already are spread by the columns
    ``parts`` as well.
    """
    n = max(2 * files.sparkSession.sparkContext.defaultParallelism, 1)
    return files.repartition(n, "file_name", *parts)

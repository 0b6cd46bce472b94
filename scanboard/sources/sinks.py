"""Versioned table writes.

Parquet has no transactions, so a job that changes several tables writes
each of them under a new version folder and then publishes one commit
marker naming the version.  Readers take the newest committed version, so
they see all of a job's tables or none of them, and a path being read is
never overwritten.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from scanboard.session import list_names, path_exists

COMMITS = "_commits"


def version_path(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/{table}/version={version}"


def write_version(df: DataFrame, root: str, table: str, version: str, partition_by: list[str] | None = None) -> str:
    """Write one table version; rewriting the same version replaces it."""
    path = version_path(root, table, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit_tables(spark: SparkSession, root: str, version: str, tables: dict[str, DataFrame],
                  partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write every table under ``version``, then publish the commit marker."""
    partition_by = partition_by or {}
    paths = {name: write_version(df, root, name, version, partition_by.get(name)) for name, df in tables.items()}
    marker = json.dumps({
        "version": version,
        "tables": sorted(paths),
        "committed_at": datetime.now(timezone.utc).isoformat(),
    })
    spark.createDataFrame([(marker,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{root.rstrip('/')}/{COMMITS}/{version}"
    )
    return paths


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions whose marker is fully written, in ascending order."""
    base = f"{root.rstrip('/')}/{COMMITS}"
    done = [v for v in list_names(spark, base) if path_exists(spark, f"{base}/{v}/_SUCCESS")]
    return sorted(done)


def read_committed(spark: SparkSession, root: str, table: str, version: str | None = None) -> DataFrame | None:
    """The table as of ``version`` (default: the newest committed one that has it)."""
    versions = committed_versions(spark, root) if version is None else [version]
    for v in reversed(versions):
        path = version_path(root, table, v)
        if path_exists(spark, path):
            return spark.read.parquet(path)
    return None


def write_csv_by(df: DataFrame, path: str, partition_col: str) -> None:
    """UTF-8 CSV with a header, one folder per value of ``partition_col``.

    Fields holding the delimiter, quotes or line breaks are quoted, and
    quotes inside are doubled, so spreadsheets read them back intact;
    leading and trailing white space is kept (the writer trims it by default).
    """
    (df.write.mode("overwrite").partitionBy(partition_col)
       .option("header", True).option("encoding", "UTF-8")
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))

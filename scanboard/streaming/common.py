"""Stream sources and per-batch table maintenance shared by the stream jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard.sources.schemas import SCHEMAS
from scanboard.sources.sinks import commit_tables, committed_versions


def read_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored table read as a stream of new files, with its declared schema.

    A table is ``<name>.parquet``, one file or a folder of them as Spark
    writes it, or a folder ``<name>``.
    """
    from scanboard.session import is_folder

    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    for folder in (f"{base.rstrip('/')}/{name}.parquet", f"{base.rstrip('/')}/{name}"):
        if is_folder(spark, folder):
            return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """The first delivery (smallest ``seq``) of every event in a micro-batch.

    Spark's state store keeps one row per ``event_id`` and looks up only
    those of the batch, so a redelivery is recognised however late it comes
    and a batch's work does not grow with the history.  For update mode: a
    redelivered event returns with its first delivery, so what a batch
    writes must merge by event or ``seq``.
    """
    first = F.min_by(F.struct(*feed.columns), "seq").alias("first")
    return feed.groupBy("event_id").agg(first).select("first.*")


def batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def commit_batch(spark: SparkSession, root: str, batch_id: int, tables: dict[str, DataFrame]) -> None:
    commit_tables(spark, root, batch_version(batch_id), tables)


# Keyed state lives on disk and is checkpointed as changes, so it can outgrow the executors' memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(query_builder) -> None:
    """Start a stream that processes what is available, and wait for it."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def not_applied(batch: DataFrame, root: str, table: str, batch_id: int, keys: list[str],
                day: str | None = None) -> DataFrame:
    """The rows of a micro-batch whose ``keys`` no earlier batch has applied.

    Applied keys are stored by the batches under ``table``, so a repeat is
    recognised however late it comes.  With ``day``, a date column that
    repeats share, only stored keys of the batch's days, and
    those without a day, are read.
    """
    spark = batch.sparkSession
    from scanboard.sources.sinks import version_path

    version = batch_version(batch_id)
    paths = [version_path(root, table, v) for v in _versions_with(spark, root, table) if v < version]
    if not paths:
        return batch
    done = spark.read.parquet(*paths)
    if day:
        first, last = batch.agg(F.min(day), F.max(day)).first()
        done = done.where(F.col(day).between(F.lit(first), F.lit(last)) | F.col(day).isNull())
    return batch.join(done.select(*keys), keys, "left_anti")


# Totals are compacted every this many micro-batches; in between, each
# batch writes only its own counts.
COMPACT_EVERY = 16


def _versions_with(spark: SparkSession, root: str, table: str) -> list[str]:
    from scanboard.session import path_exists
    from scanboard.sources.sinks import version_path

    return [v for v in committed_versions(spark, root) if path_exists(spark, version_path(root, table, v))]


def read_versions(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows that all committed batches added to ``table``."""
    from scanboard.sources.sinks import version_path

    paths = [version_path(root, table, v) for v in _versions_with(spark, root, table)]
    return spark.read.parquet(*paths) if paths else None


def commit_deltas(spark: SparkSession, root: str, batch_id: int, deltas: dict[str, tuple[DataFrame, Callable]],
                  others: dict[str, DataFrame] | None = None, compact_every: int | None = None) -> None:
    """Commit what a micro-batch adds to each table as its own delta.

    Each table comes with the function that merges its rows.  Every
    ``compact_every`` batches all deltas since the last compacted table are
    merged into a new one.  ``others`` are committed with them.  A replayed
    batch rewrites the same versions.
    """
    tables = dict(others or {})
    compact = (batch_id + 1) % (compact_every or COMPACT_EVERY) == 0
    for name, (delta, merge) in deltas.items():
        tables[f"{name}_delta"] = delta
        if compact:
            tables[name] = read_merged(spark, root, name, merge, upto=batch_version(batch_id), extra=delta)
    commit_batch(spark, root, batch_id, tables)


def read_merged(spark: SparkSession, root: str, table: str, merge: Callable[[DataFrame], DataFrame],
                upto: str | None = None, extra: DataFrame | None = None) -> DataFrame | None:
    """The table as of now (or before version ``upto``): the last compacted
    version merged with every later delta, and ``extra`` rows."""
    from scanboard.sources.sinks import version_path

    full = [v for v in _versions_with(spark, root, table) if upto is None or v < upto]
    paths = [version_path(root, table, full[-1])] if full else []
    paths += [version_path(root, f"{table}_delta", v) for v in _versions_with(spark, root, f"{table}_delta")
              if (not full or v > full[-1]) and (upto is None or v < upto)]
    parts = [spark.read.parquet(path) for path in paths] + ([] if extra is None else [extra])
    return merge(reduce(DataFrame.unionByName, parts)) if parts else None


def _summed(keys: list[str], cols: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def commit_counts(spark: SparkSession, root: str, batch_id: int, delta: DataFrame, keys: list[str],
                  cols: list[str], table: str, compact_every: int | None = None,
                  others: dict[str, DataFrame] | None = None) -> None:
    """Commit a micro-batch's counts, which add up over the batches."""
    commit_deltas(spark, root, batch_id, {table: (delta, _summed(keys, cols))}, others, compact_every)


def read_counts(spark: SparkSession, root: str, table: str, keys: list[str], cols: list[str]) -> DataFrame | None:
    """Current totals: the last compacted totals plus every later delta."""
    return read_merged(spark, root, table, _summed(keys, cols))

"""Small building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONG_MIN = -(2 ** 63)
SLOT = 100_000  # requests of a log whose answers are looked up in one window


def desc_ts(c: Column | str, nulls_first: bool = False) -> Column:
    """A sort key that orders timestamps newest first when sorted ascending."""
    c = F.col(c) if isinstance(c, str) else c
    key = -F.unix_micros(c)
    if nulls_first:
        return F.coalesce(key, F.lit(LONG_MIN))
    return key


def first_by(df: DataFrame, keys: list[str], order: list[Column], cols: list[str]) -> DataFrame:
    """Per group of ``keys``, the row that sorts first by ``order`` (ascending
    keys, nulls first).

    Computed as ``min(struct(order..., cols...))``: a partial aggregate that
    merges map-side, so a very large group never has to be sorted in one
    task the way a ranking window would.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(f"_c{i}") for i, c in enumerate(cols)])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first._c{i}").alias(c) for i, c in enumerate(cols) if c not in keys])


def outcome_code(*checks: tuple[Column, str], ok: str = "ok") -> Column:
    """The code of the first failing check, in order, else ``ok``."""
    expr = F.lit(ok)
    for cond, code in reversed(checks):
        expr = F.when(cond, F.lit(code)).otherwise(expr)
    return expr


def requests_of(requests: DataFrame, action: str) -> DataFrame:
    return requests.where(F.col("action") == action)


def row_number_by(df: DataFrame, partition_cols: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """1-based row numbers within each group of ``partition_cols`` in
    ``order``, without putting a whole group (or the whole table) in one task.

    Rows are range-partitioned and sorted on ``(partition_cols, order)``, so
    a very large group spreads over several partitions.  Each row's index
    inside its partition comes from ``monotonically_increasing_id``; the
    rows each (partition, group) holds are counted, turned into offsets
    over that small table, and joined back.  ``order`` must be a total
    order (end it with a unique key).
    """
    spark = df.sparkSession
    keys = [F.col(c) for c in partition_cols] + list(order)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Range bounds come from a sample and row ids from task order, so the
    # tagged rows are written once and read twice; a recomputation could
    # otherwise place rows differently than the counts assumed.
    from scanboard.session import shared_dir

    shared_dir(spark)
    tagged = tagged.checkpoint()
    first_local = tagged.groupBy("_pid", *partition_cols).agg(F.min("_local").alias("_first"),
                                                              F.count(F.lit(1)).alias("_n"))
    # The counts table has one row per (partition, group): tiny next to the data.
    w = Window.partitionBy(*partition_cols).orderBy("_pid") if partition_cols else Window.orderBy("_pid")
    offsets = first_local.withColumn("_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("_pid", *partition_cols, "_first", "_before")) if not partition_cols
                         else offsets.select("_pid", *partition_cols, "_first", "_before"),
                         ["_pid", *partition_cols], "inner")
    pos = (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("int")
    return joined.withColumn(name, pos).drop("_pid", "_mid", "_local", "_first", "_before")


def gap_sessions(df: DataFrame, key_cols: list[str], ts_col: str, tie_cols: list[str], gap_micros: int,
                 name: str = "session_no") -> DataFrame:
    """Number gap-separated sessions per key, exactly, without one task per key.

    Rows of a key sorted by ``(ts_col, *tie_cols)`` start a new session when
    more than ``gap_micros`` passed since the previous row.  Rows are
    range-partitioned on the full sort key, so a key holding a third of all
    rows spreads over many partitions.  Gaps are taken inside each
    partition; the first row of a key in a partition is compared with the
    key's last row in the partition before it (a table with one row per
    partition and key); session numbers continue across partitions through
    per-partition offsets.  Adds ``name`` (1-based within the key) and
    ``_new`` (1 where a session starts).
    """
    spark = df.sparkSession
    from scanboard.session import shared_dir

    shared_dir(spark)
    order = [F.col(c) for c in key_cols] + [F.col(ts_col)] + [F.col(c) for c in tie_cols]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    t = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_seq", F.monotonically_increasing_id())).checkpoint()
    local = Window.partitionBy("_pid", *key_cols).orderBy("_seq")
    us = F.unix_micros(F.col(ts_col))
    t = t.withColumn("_prev", F.lag(us).over(local)).withColumn("_us", us)
    # The key's last timestamp in each partition, and the one before it.
    edges = t.groupBy("_pid", *key_cols).agg(F.max("_us").alias("_last"))
    w_key = Window.partitionBy(*key_cols).orderBy("_pid")
    edges = edges.withColumn("_carry", F.lag("_last").over(w_key)).drop("_last")
    t = t.join(edges, ["_pid", *key_cols], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    t = t.withColumn("_new", F.when(prev.isNull() | (F.col("_us") - prev > gap_micros), 1).otherwise(0))
    t = t.withColumn("_local_no", F.sum("_new").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = t.groupBy("_pid", *key_cols).agg(F.sum("_new").alias("_starts"))
    starts = starts.withColumn(
        "_offset", F.coalesce(F.sum("_starts").over(w_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    t = t.join(starts.drop("_starts"), ["_pid", *key_cols], "left")
    return (t.withColumn(name, (F.col("_offset") + F.col("_local_no")).cast("long"))
            .drop("_pid", "_seq", "_prev", "_us", "_carry", "_local_no", "_offset"))


def latest_before(df: DataFrame, events: DataFrame, keys: list[str], at: str, value: str, width: int,
                  name: str = "latest") -> DataFrame:
    """Add the latest event strictly before each row, by whole number ``at``, among those with equal ``keys``.

    ``events`` has ``keys``, ``at`` and ``value``; ``name`` is a struct of
    the last two, null where no event came before.  A key's rows are split
    into slots of ``width`` along ``at``, each a window of its own; what
    came before a slot is found on one row per key and slot.  So a key with
    a third of all rows spreads over many tasks.
    """
    rows = df.select(*keys, at, F.struct(*df.columns).alias("_row"))
    marks = events.select(*keys, at, F.struct(at, value).alias("_event"))
    both = rows.unionByName(marks, allowMissingColumns=True).withColumn("_slot", F.floor(F.col(at) / width))
    slots = both.groupBy(*keys, "_slot").agg(F.max("_event").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("_carried", F.max("_last").over(earlier)).drop("_last")
    within = Window.partitionBy(*keys, "_slot").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_within", F.max("_event").over(within)).where(F.col("_row").isNotNull())
    return (found.join(slots, [*keys, "_slot"], "left")
            .select("_row.*", F.coalesce("_within", "_carried").alias(name)))


def sum_before(df: DataFrame, keys: list[str], at: str, value: str, width: int, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows strictly before each row, by
    whole number ``at``, among those with equal ``keys`` (0 if there are none).

    A key's rows are split into slots of ``width`` as in ``latest_before``,
    so a key with a third of all rows spreads over many tasks.
    """
    df = df.withColumn("_slot", F.floor(F.col(at) / width))
    slots = df.groupBy(*keys, "_slot").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("_carried", F.sum("_sum").over(earlier)).drop("_sum")
    within = Window.partitionBy(*keys, "_slot").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    total = F.coalesce("_within", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return (df.withColumn("_within", F.sum(value).over(within)).join(slots, [*keys, "_slot"], "left")
            .withColumn(name, total).drop("_slot", "_within", "_carried"))


def ordered_listing(df: DataFrame, order: list[Column], per: list[str] | None = None, limit: int | None = None,
                    name: str = "position") -> DataFrame:
    """Rows numbered in ``order`` (within each ``per`` group), optionally
    keeping the first ``limit`` of each group.  Use ``asc_nulls_last`` /
    ``desc_nulls_first`` to sort nulls the way a database does by default.
    """
    out = row_number_by(df, per or [], order, name)
    return out.where(F.col(name) <= limit) if limit is not None else out


def outcome_record(code: Column | str, as_json: bool = False, **fields: Column) -> Column:
    """The result record of a request: ``ok`` (code is ``ok``), ``code`` and
    any named fields, as a struct or as its JSON text (the shape a portal
    call returns)."""
    code_col = F.col(code) if isinstance(code, str) else code
    record = F.struct((code_col == "ok").alias("ok"), code_col.alias("code"),
                      *[c.alias(name) for name, c in fields.items()])
    return F.to_json(record) if as_json else record

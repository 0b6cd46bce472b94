"""The payment feed as a stream: subscription state and boss flags kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard.operators import billing as B
from scanboard.streaming.common import (
    STATE_STORE,
    commit_batch,
    commit_deltas,
    first_deliveries,
    read_merged,
    read_stream,
    read_versions,
    run_available,
)


def _run(spark: SparkSession, base: str, apply, checkpoint: str, files_per_batch: int | None) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    feed = first_deliveries(read_stream(spark, base, "billing_events", files_per_batch))
    run_available(feed.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint))


def dedupe_deliveries(spark: SparkSession, base: str, out_root: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Each event's first arrival (smallest ``seq``), whatever the time between deliveries and across restarts."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.sparkSession, out_root, batch_id, {"first_deliveries": batch.select("event_id", "seq", "received_at", "type")})

    _run(spark, base, apply, checkpoint, files_per_batch)
    out = read_versions(spark, out_root, "first_deliveries")
    if out is None:
        return spark.createDataFrame([], "event_id string, seq bigint, received_at timestamp, type string")
    return out.groupBy("event_id").agg(F.min_by(F.struct("seq", "received_at", "type"), "seq").alias("first")).select("event_id", "first.*")


def subscription_stream(spark: SparkSession, base: str, out_root: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep subscription state and boss flags current as events arrive.

    A micro-batch commits only what its own events say about their
    subscriptions and accounts; readers merge these marks, and every few
    batches they are merged into one table.  No watermark limits the state:
    a late payment event is always applied.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = B.parse_billing_events(batch).cache()
        commit_deltas(batch.sparkSession, out_root, batch_id, {
            "subscription_marks": (B.subscription_marks(parsed), B.merge_marks),
            "boss_flags": (B.boss_flag_changes(parsed), latest_flags),
        }, {"billing_rejects": B.rejected_events(parsed)})
        parsed.unpersist()

    _run(spark, base, apply, checkpoint, files_per_batch)
    marks = read_merged(spark, out_root, "subscription_marks", B.merge_marks)
    return spark.createDataFrame([], B.STATE_SCHEMA) if marks is None else B.subscription_state(marks)


def latest_flags(changes: DataFrame) -> DataFrame:
    """Per account, the flag of its latest accepted event so far."""
    return changes.groupBy("user_id").agg(F.max_by("is_boss", "last_seq").alias("is_boss"), F.max("last_seq").alias("last_seq"))


def cards_with_flags(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """The card table with the stream's latest boss flags applied."""
    from scanboard.sources.readers import read_table

    profiles = read_table(spark, base, "profiles")
    flags = read_merged(spark, out_root, "boss_flags", latest_flags)
    return profiles if flags is None else B.set_flags(profiles, flags)

"""Activity streams: weekly windows, live per-card counters and lead alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard.operators.engagement import SAVE_CHANNEL
from scanboard.sources.readers import read_table
from scanboard.streaming.common import commit_counts, not_applied, read_counts, read_stream, run_available

# Epoch time 0 is a Thursday 00:00 UTC; 102 hours later is Monday 06:00.
WEEK_OFFSET = "102 hours"


def week_opening(ts) -> F.Column:
    """The Monday 06:00 UTC that opens the week of ``ts``."""
    return F.window(ts, "7 days", "7 days", WEEK_OFFSET).start


def live_counters(spark: SparkSession, base: str, out_root: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Running scans, taps, contact saves and leads per card.

    Facts of unknown or null cards are dropped by a stream-static join to
    the card table.  Scans and taps whose id an earlier batch has counted
    are left out; repeats share their time, so only the ids of a batch's
    days are read.  Each batch commits its counts and ids together; counts
    are compacted into totals every few batches.  Late rows count whenever
    they arrive.
    """
    cards = read_table(spark, base, "profiles").select(F.col("id").alias("profile_id"))
    cols = ["scans", "taps", "saves", "leads"]

    def facts_of(table: str, kind: str, fact_id: str, at: str, saves=None) -> DataFrame:
        counts = [F.lit(int(c == kind)).cast("bigint").alias(c) if c != "saves" or saves is None else saves.alias(c) for c in cols]
        return read_stream(spark, base, table, files_per_batch).select(
            "profile_id", F.lit(kind).alias("kind"), F.col(fact_id).alias("fact_id"), F.to_date(at).alias("day"), *counts)

    saved = F.coalesce((F.lower(F.trim("channel")) == SAVE_CHANNEL).cast("bigint"), F.lit(0))
    facts = (facts_of("scans", "scans", "scan_id", "scanned_at")
             .unionByName(facts_of("card_taps", "taps", "tap_id", "tapped_at", saved))
             .unionByName(facts_of("leads", "leads", "id", "created_at")).join(cards, "profile_id", "left_semi"))
    keys = ["kind", "fact_id"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = not_applied(batch.dropDuplicates(keys), out_root, "counted_facts", batch_id, keys, "day").cache()
        delta = new.groupBy("profile_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
        commit_counts(batch.sparkSession, out_root, batch_id, delta, ["profile_id"], cols, "card_counters",
                      others={"counted_facts": new.select(*keys, "day")})
        new.unpersist()

    run_available(facts.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    out = read_counts(spark, out_root, "card_counters", ["profile_id"], cols)
    if out is None:
        return spark.createDataFrame([], "profile_id string, scans bigint, taps bigint, saves bigint, leads bigint")
    return out


def lead_alerts(spark: SparkSession, base: str, out_path: str, checkpoint: str,
                files_per_batch: int | None = None) -> DataFrame:
    """One notification per new lead of a known card, appended to an outbox
    by an exactly-once file sink (a restart sends no alert twice)."""
    cards = read_table(spark, base, "profiles").select(
        F.col("id").alias("profile_id"), F.col("email").alias("owner_email"), F.col("name").alias("card_name"))
    leads = read_stream(spark, base, "leads", files_per_batch)
    alerts = leads.join(cards, "profile_id", "inner").select(
        F.col("id").alias("lead_id"), "profile_id", "owner_email", "card_name", "client_name", "client_phone",
        "created_at")
    run_available(alerts.writeStream.format("parquet").option("path", out_path)
                  .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(out_path)


def closed_weeks_stream(spark: SparkSession, base: str, out_path: str, checkpoint: str, delay: str = "2 days",
                        files_per_batch: int | None = None) -> DataFrame:
    """Weekly scans and leads per card, appended once each week has closed.

    An event-time watermark ``delay`` behind the newest event decides when
    a week (Monday 06:00 UTC onwards) is final; append mode then writes it
    exactly once, and the state of closed weeks is dropped.  Rows arriving
    after their week was written, and weeks the watermark has not closed
    yet, are added by ``recover_weeks``.
    """
    # One event-time watermark per stream; repeated scan deliveries share
    # their scan time, so they are dropped within that same watermark.
    scans = (read_stream(spark, base, "scans", files_per_batch).withWatermark("scanned_at", delay)
             .dropDuplicatesWithinWatermark(["scan_id"])
             .select("profile_id", F.col("scanned_at").alias("ts"), F.lit(1).alias("is_scan")))
    leads = (read_stream(spark, base, "leads", files_per_batch).withWatermark("created_at", delay)
             .select("profile_id", F.col("created_at").alias("ts"), F.lit(0).alias("is_scan")))
    facts = scans.unionByName(leads).where(F.col("profile_id").isNotNull())
    weeks = (facts.groupBy("profile_id", F.window("ts", "7 days", "7 days", WEEK_OFFSET).alias("w"))
             .agg(F.sum("is_scan").cast("bigint").alias("scans"), F.sum(1 - F.col("is_scan")).cast("bigint").alias("leads"))
             .select("profile_id", F.col("w.start").alias("week_start"), "scans", "leads"))
    run_available(weeks.writeStream.format("parquet").option("path", out_path)
                  .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(out_path)


def batch_weeks(scans: DataFrame, leads: DataFrame) -> DataFrame:
    """The weekly counts recomputed over stored rows (distinct scan ids)."""
    s = (scans.where(F.col("profile_id").isNotNull()).groupBy("profile_id", week_opening("scanned_at").alias("week_start"))
         .agg(F.count_distinct("scan_id").alias("scans")))
    ld = (leads.where(F.col("profile_id").isNotNull()).groupBy("profile_id", week_opening("created_at").alias("week_start"))
          .agg(F.count("id").alias("leads")))
    return (s.join(ld, ["profile_id", "week_start"], "full_outer")
            .select("profile_id", "week_start", F.coalesce("scans", F.lit(0)).cast("bigint").alias("scans"),
                    F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads")))


def recover_weeks(emitted: DataFrame, scans: DataFrame, leads: DataFrame) -> DataFrame:
    """Corrections to the appended weeks from a batch pass: every week that
    is missing or whose counts changed after it was written (late rows).
    The appended rows with these corrections taking precedence give the
    exact weekly table."""
    exact = batch_weeks(scans, leads)
    done = emitted.select("profile_id", "week_start", F.col("scans").alias("_s"), F.col("leads").alias("_l"))
    j = exact.join(done, ["profile_id", "week_start"], "left")
    return j.where(F.col("_s").isNull() | (F.col("_s") != F.col("scans")) | (F.col("_l") != F.col("leads"))) \
        .select("profile_id", "week_start", "scans", "leads")

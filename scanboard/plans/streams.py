"""Stream jobs run over the stored tables until the available input is done.

Each run takes a fresh folder under the shared folder for its output and
checkpoint; pass ``out_root`` and ``checkpoint`` to resume a standing job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanboard.session import ensure_utc, scratch_dir
from scanboard.streaming import activity, billing


def _dirs(spark, name, out_root, checkpoint):
    run = scratch_dir(spark, name) if out_root is None or checkpoint is None else None
    return (out_root or f"{run}/out", checkpoint or f"{run}/checkpoint")


def subscription_stream(spark: SparkSession, base: str, out_root: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Subscription state kept current from the payment feed as a stream."""
    ensure_utc(spark)
    out_root, checkpoint = _dirs(spark, "subscription_stream", out_root, checkpoint)
    return billing.subscription_stream(spark, base, out_root, checkpoint)


def dedupe_deliveries(spark: SparkSession, base: str, out_root: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Each payment event's first arrival, as a stream."""
    ensure_utc(spark)
    out_root, checkpoint = _dirs(spark, "dedupe_deliveries", out_root, checkpoint)
    return billing.dedupe_deliveries(spark, base, out_root, checkpoint)


def weekly_windows_stream(spark: SparkSession, base: str, out_root: str | None = None, checkpoint: str | None = None,
                 delay: str = "2 days") -> DataFrame:
    """Weekly scans and leads per card: weeks appended as the watermark
    closes them, then a batch pass over the stored rows for late rows and
    weeks still open.  Returns the exact weekly table."""
    from scanboard.sources import TableSet

    ensure_utc(spark)
    out_root, checkpoint = _dirs(spark, "weekly_windows", out_root, checkpoint)
    emitted = activity.closed_weeks_stream(spark, base, f"{out_root}/weeks", checkpoint, delay)
    t = TableSet(spark, base)
    fixes = activity.recover_weeks(emitted, t.scans, t.leads)
    keys = ["profile_id", "week_start"]
    return emitted.join(fixes.select(*keys), keys, "left_anti").unionByName(fixes)


def live_counters(spark: SparkSession, base: str, out_root: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Running per-card totals, as a stream."""
    ensure_utc(spark)
    out_root, checkpoint = _dirs(spark, "live_counters", out_root, checkpoint)
    return activity.live_counters(spark, base, out_root, checkpoint)


def lead_alerts(spark: SparkSession, base: str, out_root: str | None = None,
                checkpoint: str | None = None) -> DataFrame:
    """Lead notifications, as a stream."""
    ensure_utc(spark)
    out_root, checkpoint = _dirs(spark, "lead_alerts", out_root, checkpoint)
    return activity.lead_alerts(spark, base, f"{out_root}/alerts", checkpoint)


WEEKLY_WINDOWS_STREAM_SQL = """
WITH f AS (
  SELECT DISTINCT profile_id, scanned_at AS ts, scan_id AS fid, 1 AS is_scan FROM scans WHERE profile_id IS NOT NULL
  UNION ALL SELECT profile_id, created_at, id, 0 FROM leads WHERE profile_id IS NOT NULL)
SELECT profile_id,
  TIMESTAMPTZ '1970-01-05 06:00:00+00' + to_days(CAST(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '1970-01-05 06:00:00+00'))
     / 604800000000.0) * 7 AS INTEGER)) AS week_start,
  sum(is_scan)::BIGINT AS scans, sum(1 - is_scan)::BIGINT AS leads
FROM f GROUP BY 1, 2
"""

LIVE_COUNTERS_SQL = """
WITH c AS (SELECT id FROM profiles),
s AS (SELECT profile_id, count(DISTINCT scan_id) AS scans FROM scans WHERE profile_id IN (SELECT id FROM c) GROUP BY 1),
t AS (SELECT profile_id, count(DISTINCT tap_id) AS taps,
        count(DISTINCT tap_id) FILTER (WHERE lower(trim(channel)) = 'save_contact') AS saves
      FROM card_taps WHERE profile_id IN (SELECT id FROM c) GROUP BY 1),
l AS (SELECT profile_id, count(*) AS leads FROM leads WHERE profile_id IN (SELECT id FROM c) GROUP BY 1),
k AS (SELECT profile_id FROM s UNION SELECT profile_id FROM t UNION SELECT profile_id FROM l)
SELECT k.profile_id, coalesce(s.scans, 0) AS scans, coalesce(t.taps, 0) AS taps, coalesce(t.saves, 0) AS saves,
  coalesce(l.leads, 0) AS leads
FROM k LEFT JOIN s USING (profile_id) LEFT JOIN t USING (profile_id) LEFT JOIN l USING (profile_id)
"""

LEAD_ALERTS_SQL = """
SELECT l.id AS lead_id, l.profile_id, p.email AS owner_email, p.name AS card_name, l.client_name, l.client_phone,
  l.created_at FROM leads l JOIN profiles p ON p.id = l.profile_id
"""

DEDUPE_DELIVERIES_SQL = """
SELECT event_id, min(seq) AS seq, arg_min(received_at, seq) AS received_at, arg_min(type, seq) AS type
FROM billing_events GROUP BY event_id
"""

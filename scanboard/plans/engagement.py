"""Engagement reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanboard import DEFAULT_AS_OF
from scanboard.operators import engagement as E
from scanboard.session import ensure_utc
from scanboard.sources import TableSet


def weekly_stats(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scans and leads of the last seven days for every card with an owner email."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    return E.weekly_stats(t.profiles, t.scans, t.leads, as_of)



def lead_response_times(spark: SparkSession, base: str) -> DataFrame:
    """Time from each lead to the card owner's next portal request, per card."""
    t = TableSet(spark, base)
    return E.lead_response_times(t.leads, t.profiles, t.portal_requests)


WEEKLY_STATS_SQL = """
SELECT p.id AS profile_id, p.name, p.email,
  (SELECT count(DISTINCT s.scan_id) FROM scans s
    WHERE s.profile_id = p.id AND s.scanned_at >= TIMESTAMPTZ '2026-02-02 00:00:00+00' - INTERVAL 7 DAY) AS scans,
  (SELECT count(*) FROM leads l
    WHERE l.profile_id = p.id AND l.created_at >= TIMESTAMPTZ '2026-02-02 00:00:00+00' - INTERVAL 7 DAY) AS leads
FROM profiles p
WHERE p.email IS NOT NULL AND p.email <> ''
"""


def weekly_digest_outbox(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, preview: bool = False,
                         outbox_root: str | None = None) -> DataFrame:
    """The weekly digest job: one delivery row per active card with an email.

    With ``outbox_root`` the rows are written to ``outbox_root/as_of=<as_of>``,
    replacing an earlier run for the same ``as_of``; preview runs write nothing.
    """
    outbox = E.digest_outbox(weekly_stats(spark, base, as_of), preview=preview)
    if outbox_root and not preview:
        tag = str(as_of).replace(" ", "T").replace(":", "")
        outbox.write.mode("overwrite").parquet(f"{outbox_root.rstrip('/')}/as_of={tag}")
    return outbox


def weekly_digest_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counters of the weekly digest: cards considered, queued and skipped."""
    return E.digest_summary(weekly_stats(spark, base, as_of))


def digest_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Digests sent, failed and unanswered, per weekly run."""
    t = TableSet(spark, base)
    return E.digest_deliveries(t.profiles, t.scans, t.leads, t.table("delivery_receipts"))


DIGEST_DELIVERY_REPORT_SQL = """
WITH runs AS (SELECT DISTINCT run_at FROM delivery_receipts),
cards AS (SELECT id FROM profiles WHERE email <> ''),
digests AS (
  SELECT r.run_at, c.id FROM runs r, cards c
  WHERE c.id IN (SELECT profile_id FROM scans WHERE scanned_at >= r.run_at - INTERVAL 7 DAY AND received_at < r.run_at)
     OR c.id IN (SELECT profile_id FROM leads WHERE created_at >= r.run_at - INTERVAL 7 DAY AND created_at < r.run_at)),
answered AS (SELECT d.run_at, d.id, bool_or(x.delivered) AS ok FROM digests d
             LEFT JOIN delivery_receipts x ON x.run_at = d.run_at AND x.profile_id = d.id GROUP BY ALL)
SELECT r.run_at, (SELECT count(*) FROM cards) AS profiles,
  (SELECT count(*) FROM digests d WHERE d.run_at = r.run_at) AS queued,
  (SELECT count(*) FROM cards) - (SELECT count(*) FROM digests d WHERE d.run_at = r.run_at) AS skipped,
  (SELECT count(*) FROM answered a WHERE a.run_at = r.run_at AND ok) AS sent,
  (SELECT count(*) FROM answered a WHERE a.run_at = r.run_at AND NOT ok) AS failed,
  (SELECT count(*) FROM answered a WHERE a.run_at = r.run_at AND ok IS NULL) AS unanswered,
  (SELECT count(*) FROM delivery_receipts x WHERE x.run_at = r.run_at
     AND NOT EXISTS (SELECT 1 FROM digests d WHERE d.run_at = x.run_at AND d.id = x.profile_id)) AS stray
FROM runs r
"""


def card_overview(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime scans, saves, leads and conversion per card."""
    t = TableSet(spark, base)
    return E.card_overview(t.profiles, t.scans, t.leads)


def team_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Company totals of cards, scans, saves and leads."""
    t = TableSet(spark, base)
    return E.team_kpis(t.profiles, t.scans, t.leads)


def leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Each company's cards ranked by lifetime leads."""
    t = TableSet(spark, base)
    return E.leaderboard(t.profiles, t.leads)


def daily_scans(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 5, tz: str = "Europe/Sofia") -> DataFrame:
    """Scans per card per local day over the last ``days`` days, zero-filled."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    return E.daily_scans(t.profiles, t.scans, as_of, days, tz)


def click_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """All-time taps per card and channel."""
    return E.click_breakdown(TableSet(spark, base).card_taps)


def accumulate_saves(spark: SparkSession, base: str, out_root: str | None = None, version: str | None = None) -> DataFrame:
    """Stored save counters plus new contact downloads; optionally writes a
    new card table version."""
    t = TableSet(spark, base)
    acc = E.accumulate_saves(t.profiles, t.card_taps)
    if out_root:
        from scanboard.sources.sinks import commit_tables
        commit_tables(spark, out_root, version or "saves", {"profiles": E.apply_saves(t.profiles, acc)})
    return acc


def conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per company and week: scans, taps, contact downloads and leads."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    return E.conversion_funnel(t.profiles, t.scans, t.card_taps, t.leads)


def scan_heatmap(spark: SparkSession, base: str, tz: str = "Europe/Sofia") -> DataFrame:
    """Scans per company by local weekday and hour."""
    t = TableSet(spark, base)
    return E.scan_heatmap(t.profiles, t.scans, tz)


WEEKLY_DIGEST_OUTBOX_SQL = None  # the body's form encoding has no DuckDB equivalent

WEEKLY_DIGEST_SUMMARY_SQL = f"""
WITH s AS ({WEEKLY_STATS_SQL})
SELECT count(*) AS profiles,
       count(*) FILTER (WHERE scans + leads > 0 AND email <> '') AS queued,
       count(*) - count(*) FILTER (WHERE scans + leads > 0 AND email <> '') AS skipped
FROM s
"""

CARD_OVERVIEW_SQL = """
SELECT p.id AS profile_id,
  (SELECT count(DISTINCT scan_id) FROM scans s WHERE s.profile_id = p.id) AS scans,
  coalesce(p.saves_count, 0) AS saves,
  (SELECT count(*) FROM leads l WHERE l.profile_id = p.id) AS leads,
  CASE WHEN (SELECT count(DISTINCT scan_id) FROM scans s WHERE s.profile_id = p.id) = 0 THEN NULL
       ELSE (SELECT count(*) FROM leads l WHERE l.profile_id = p.id)::DOUBLE
            / (SELECT count(DISTINCT scan_id) FROM scans s WHERE s.profile_id = p.id) END AS conversion
FROM profiles p
"""

TEAM_KPIS_SQL = """
SELECT p.company_id, count(*) AS cards,
  sum((SELECT count(DISTINCT scan_id) FROM scans s WHERE s.profile_id = p.id))::BIGINT AS scans,
  sum(coalesce(p.saves_count, 0))::BIGINT AS saves,
  sum((SELECT count(*) FROM leads l WHERE l.profile_id = p.id))::BIGINT AS leads
FROM profiles p WHERE p.company_id IS NOT NULL GROUP BY p.company_id
"""

LEADERBOARD_SQL = """
WITH c AS (SELECT p.company_id, p.id AS profile_id,
  (SELECT count(*) FROM leads l WHERE l.profile_id = p.id) AS leads
  FROM profiles p WHERE p.company_id IS NOT NULL)
SELECT company_id, profile_id, leads,
  (1 + (SELECT count(*) FROM c c2 WHERE c2.company_id = c.company_id AND c2.leads > c.leads))::INTEGER AS rank
FROM c
"""

DAILY_SCANS_SQL = """
WITH d AS (SELECT CAST(timezone('Europe/Sofia', TIMESTAMPTZ '2026-02-02 00:00:00+00') AS DATE) AS last_day),
days AS (SELECT CAST(last_day - CAST(i AS INTEGER) AS DATE) AS day FROM d, range(0, 5) t(i))
SELECT p.id AS profile_id, days.day,
  (SELECT count(DISTINCT s.scan_id) FROM scans s
    WHERE s.profile_id = p.id AND CAST(timezone('Europe/Sofia', s.scanned_at) AS DATE) = days.day) AS scans
FROM profiles p, days
"""

CLICK_BREAKDOWN_SQL = """
SELECT profile_id, lower(trim(channel)) AS channel, count(DISTINCT tap_id) AS taps
FROM card_taps WHERE profile_id IS NOT NULL GROUP BY 1, 2
"""

ACCUMULATE_SAVES_SQL = """
SELECT p.id AS profile_id,
  (SELECT count(DISTINCT tap_id) FROM card_taps t WHERE t.profile_id = p.id AND lower(trim(t.channel)) = 'save_contact') AS new_saves,
  coalesce(p.saves_count, 0) + (SELECT count(DISTINCT tap_id) FROM card_taps t
     WHERE t.profile_id = p.id AND lower(trim(t.channel)) = 'save_contact') AS saves_count
FROM profiles p
"""

CONVERSION_FUNNEL_SQL = """
WITH cards AS (SELECT id, company_id FROM profiles WHERE company_id IS NOT NULL),
f AS (
  SELECT c.company_id, CAST(date_trunc('week', timezone('UTC', s.scanned_at)) AS DATE) AS week_start,
         'scan' AS kind, s.scan_id AS fid, NULL AS channel FROM scans s JOIN cards c ON s.profile_id = c.id
  UNION ALL
  SELECT c.company_id, CAST(date_trunc('week', timezone('UTC', t.tapped_at)) AS DATE), 'tap', t.tap_id, lower(trim(t.channel))
  FROM card_taps t JOIN cards c ON t.profile_id = c.id
  UNION ALL
  SELECT c.company_id, CAST(date_trunc('week', timezone('UTC', l.created_at)) AS DATE), 'lead', l.id, NULL
  FROM leads l JOIN cards c ON l.profile_id = c.id)
SELECT company_id, week_start,
  count(DISTINCT fid) FILTER (WHERE kind = 'scan') AS scans,
  count(DISTINCT fid) FILTER (WHERE kind = 'tap') AS taps,
  count(DISTINCT fid) FILTER (WHERE kind = 'tap' AND channel = 'save_contact') AS saves,
  count(*) FILTER (WHERE kind = 'lead') AS leads
FROM f GROUP BY 1, 2
"""

SCAN_HEATMAP_SQL = """
SELECT p.company_id, isodow(timezone('Europe/Sofia', s.scanned_at))::INTEGER AS weekday,
       hour(timezone('Europe/Sofia', s.scanned_at))::INTEGER AS hour, count(DISTINCT s.scan_id) AS scans
FROM scans s JOIN profiles p ON s.profile_id = p.id
WHERE p.company_id IS NOT NULL GROUP BY 1, 2, 3
"""

LEAD_RESPONSE_TIMES_SQL = """
WITH answers AS (
  SELECT l.profile_id, l.id, l.created_at, min(r.requested_at) AS answered_at
  FROM leads l JOIN profiles p ON p.id = l.profile_id
  LEFT JOIN portal_requests r ON r.caller_id = p.user_id AND r.requested_at > l.created_at
  GROUP BY l.profile_id, l.id, l.created_at)
SELECT profile_id, count(*) AS leads, count(answered_at) AS answered,
  avg(epoch_us(answered_at) - epoch_us(created_at)) / 1e6 AS mean_seconds,
  median(epoch_us(answered_at) - epoch_us(created_at)) / 1e6 AS median_seconds,
  max(epoch_us(answered_at) - epoch_us(created_at)) / 1e6 AS max_seconds
FROM answers GROUP BY profile_id
"""

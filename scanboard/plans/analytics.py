"""Approximate and behavioural analytics, directory reports, and SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanboard import DEFAULT_AS_OF
from scanboard.operators import analytics as AN
from scanboard.operators import directory as D
from scanboard.session import ensure_utc
from scanboard.sources import TableSet


def approx_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct visitors per card and week."""
    ensure_utc(spark)
    return AN.approx_unique_visitors(TableSet(spark, base).scans)


def approx_scan_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate spread of lifetime scans over each company's cards."""
    t = TableSet(spark, base)
    return AN.approx_scan_percentiles(t.profiles, t.scans)


def heavy_hitter_cards(spark: SparkSession, base: str) -> DataFrame:
    """Cards drawing a large share of all scans."""
    return AN.heavy_hitter_cards(TableSet(spark, base).scans)


def visitor_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Visitors' scans and taps grouped into 30-minute sessions."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    return AN.visitor_sessions(t.scans, t.card_taps)


def duplicate_leads(spark: SparkSession, base: str) -> DataFrame:
    """Double submissions of leads within a minute."""
    return AN.duplicate_leads(TableSet(spark, base).leads)


def churn_risk(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, seed: int = 7) -> DataFrame:
    """Cancellation risk of every current subscription."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    scores, _ = AN.churn_risk(t.subscriptions, t.profiles, t.scans, t.leads, t.card_taps, as_of, seed)
    return scores


def company_directory(spark: SparkSession, base: str) -> DataFrame:
    """Every company with a label for operators' pickers."""
    return D.company_directory(TableSet(spark, base).profiles)


def profile_directory(spark: SparkSession, base: str) -> DataFrame:
    """Each card's role and manager."""
    return D.profile_directory(TableSet(spark, base).profiles)


def assignment_lists(spark: SparkSession, base: str) -> DataFrame:
    """The operators' card and boss pick lists."""
    return D.assignment_lists(TableSet(spark, base).profiles)


def manager_chains(spark: SparkSession, base: str) -> DataFrame:
    """Manager chains from every card to the top."""
    return D.manager_chains(TableSet(spark, base).profiles)


def duplicate_card_groups(spark: SparkSession, base: str) -> DataFrame:
    """Cards that are probably the same person."""
    return D.duplicate_card_groups(TableSet(spark, base).profiles)


PORTAL_VIEWS = ["weekly_stats", "team_summary", "employee_leads", "subscription_status", "company_entitlement",
                "viewer_entitlement", "offer_for_users", "admin_company", "latest_subscription", "seats_used"]


def register_portal_views(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> list[str]:
    """Expose the portal's read queries as temporary SQL views, computed for
    all viewers at once; analysts filter by ``viewer_id`` or ``user_id``."""
    from scanboard.plans import access, engagement, subscriptions

    jobs = {
        "weekly_stats": lambda: engagement.weekly_stats(spark, base, as_of),
        "team_summary": lambda: access.team_summary(spark, base, as_of),
        "employee_leads": lambda: access.employee_leads(spark, base, as_of),
        "subscription_status": lambda: subscriptions.subscription_status(spark, base, as_of),
        "company_entitlement": lambda: access.company_entitlement(spark, base, as_of),
        "viewer_entitlement": lambda: access.viewer_entitlement(spark, base, as_of),
        "offer_for_users": lambda: access.offer_for_users(spark, base),
        "admin_company": lambda: access.admin_company(spark, base),
        "latest_subscription": lambda: subscriptions.latest_subscription(spark, base, as_of),
        "seats_used": lambda: subscriptions.seats_used(spark, base),
    }
    for name in PORTAL_VIEWS:
        jobs[name]().createOrReplaceTempView(f"portal_{name}")
    return [f"portal_{n}" for n in PORTAL_VIEWS]


def portal_sql_views(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Register the portal views and report each view's row count through SQL."""
    views = register_portal_views(spark, base, as_of)
    register_sql_functions(spark)
    sql = " UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in views)
    return spark.sql(sql)


APPROX_UNIQUE_VISITORS_EXACT_SQL = """
SELECT profile_id, CAST(date_trunc('week', timezone('UTC', scanned_at)) AS DATE) AS week_start,
  count(DISTINCT visitor_hash)::DOUBLE AS visitors
FROM scans WHERE profile_id IS NOT NULL AND visitor_hash IS NOT NULL GROUP BY 1, 2
"""

COMPANY_DIRECTORY_SQL = """
WITH c AS (SELECT * FROM profiles WHERE company_id IS NOT NULL),
rep AS (SELECT company_id, arg_min(id, (CASE WHEN coalesce(is_boss, false) THEN 0 ELSE 1 END,
          coalesce(-epoch_us(created_at), -9223372036854775808), id)) AS rid FROM c GROUP BY company_id)
SELECT rep.company_id, rep.rid AS representative_id,
  CASE WHEN coalesce(p.company, '') <> '' THEN p.company ELSE coalesce(p.name, 'null') END
    || ' · ' || substr(rep.company_id, 1, 8) AS label
FROM rep JOIN profiles p ON p.id = rep.rid
"""

PROFILE_DIRECTORY_SQL = """
WITH mgr AS (SELECT user_id, arg_min(name, (coalesce(-epoch_us(created_at), -9223372036854775808), id)) AS mname,
               count(*) AS n FROM profiles GROUP BY user_id)
SELECT p.id AS profile_id, p.name, CASE WHEN coalesce(p.is_boss, false) THEN 'boss' ELSE 'employee' END AS role,
  CASE WHEN p.parent_boss_id IS NULL OR p.parent_boss_id = '' THEN 'none'
       WHEN m.user_id IS NULL THEN 'unknown' ELSE 'found' END AS manager_state,
  CASE WHEN p.parent_boss_id IS NULL OR p.parent_boss_id = '' THEN NULL ELSE m.mname END AS manager_name,
  (row_number() OVER (ORDER BY p.created_at DESC NULLS FIRST, p.id COLLATE "C"))::INTEGER AS position
FROM profiles p LEFT JOIN mgr m ON m.user_id = p.parent_boss_id
"""

ASSIGNMENT_LISTS_SQL = """
SELECT 'cards' AS list, (row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id COLLATE "C"))::INTEGER AS position,
  id AS value, coalesce(name, 'null') || ' (' || id || ')' ||
  CASE WHEN company_id IS NOT NULL THEN ' ✓' ELSE ' — без фирма' END AS label FROM profiles
UNION ALL
SELECT 'bosses', (row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id COLLATE "C"))::INTEGER,
  user_id, coalesce(name, 'null') || ' (Шеф)' FROM profiles WHERE is_boss
"""

DUPLICATE_LEADS_SQL = """
WITH k AS (SELECT id, created_at, md5(coalesce(profile_id, '\x01') || '\x02' || coalesce(client_name, '\x01') || '\x02' ||
  coalesce(client_phone, '\x01') || '\x02' || coalesce(client_email, '\x01') || '\x02' || coalesce(client_message, '\x01')) AS k
  FROM leads),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
            OR epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 60000000 THEN 1 ELSE 0 END AS n
      FROM k WINDOW w AS (PARTITION BY k ORDER BY created_at, id)),
c AS (SELECT *, sum(n) OVER (PARTITION BY k ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS chain FROM g)
SELECT c.id AS lead_id, f.id AS original_id FROM c JOIN c f ON f.k = c.k AND f.chain = c.chain AND f.n = 1
WHERE c.n = 0
"""

VISITOR_SESSIONS_SQL = """
WITH ev AS (
  SELECT DISTINCT visitor_hash, scanned_at AS ts, profile_id, scan_id AS eid, 1 AS is_scan FROM scans WHERE visitor_hash IS NOT NULL
  UNION ALL
  SELECT DISTINCT visitor_hash, tapped_at, profile_id, tap_id, 0 FROM card_taps WHERE visitor_hash IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                THEN 1 ELSE 0 END AS n FROM ev WINDOW w AS (PARTITION BY visitor_hash ORDER BY ts, is_scan, eid)),
s AS (SELECT *, sum(n) OVER (PARTITION BY visitor_hash ORDER BY ts, is_scan, eid ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT visitor_hash, min(ts) AS session_start, max(ts) AS session_end, sum(is_scan)::BIGINT AS scans,
  sum(1 - is_scan)::BIGINT AS taps, count(DISTINCT profile_id) AS cards
FROM s GROUP BY visitor_hash, sid
"""


def working_status(spark: SparkSession, base: str, at=DEFAULT_AS_OF, tz: str = "Europe/Sofia") -> DataFrame:
    """Whether each card's owner is at work at ``at``."""
    ensure_utc(spark)
    return D.working_status(TableSet(spark, base).profiles, at, tz)


# Scalar SQL functions for analysts, written in SQL so they run inside
# Spark's code generation like any built-in expression.
SQL_FUNCTIONS = {
    "price_to_cents": (
        "price STRING", "BIGINT",
        "CASE WHEN try_cast(regexp_extract(price, '^\\\\s*([+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+))', 1) AS DOUBLE) >= 0 "
        "THEN CAST(floor(try_cast(regexp_extract(price, '^\\\\s*([+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+))', 1) "
        "AS DOUBLE) * 100 + 0.5) AS BIGINT) END"),
    "annual_price_cents": ("monthly_cents BIGINT", "BIGINT", "monthly_cents * 11"),
    "has_cyrillic": ("t STRING", "BOOLEAN", "t RLIKE '[\\\\x{0400}-\\\\x{04FF}]'"),
    "is_active_subscription": ("status STRING, period_end TIMESTAMP, as_of TIMESTAMP", "BOOLEAN",
                               "status = 'active' AND period_end > as_of"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the scalar helpers as temporary SQL functions."""
    for name, (args, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)

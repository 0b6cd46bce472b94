"""Team-subscription reports, the daily sweep and manual activations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanboard import DEFAULT_AS_OF
from scanboard.operators import subscriptions as S
from scanboard.session import ensure_utc
from scanboard.sources import TableSet
from scanboard.sources.sinks import commit_tables


def plan_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The fixed plans with how many stored subscriptions use each."""
    return S.plan_catalog_usage(spark, TableSet(spark, base).subscriptions)


def latest_subscription(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per boss, the latest subscription over all rows and over active rows."""
    ensure_utc(spark)
    return S.latest_subscription(TableSet(spark, base).subscriptions, as_of)


def seats_used(spark: SparkSession, base: str) -> DataFrame:
    """Cards linked to each boss as manager."""
    return S.seats_used(TableSet(spark, base).profiles)


def subscription_status(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The subscription state every account's dashboard shows."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    return S.subscription_status(t.accounts, t.profiles, t.subscriptions, as_of)


def expire_subscriptions(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out_root: str | None = None,
                         version: str | None = None) -> DataFrame:
    """The daily expiry sweep; with ``out_root`` it also commits the new
    subscriptions version.  The number of returned rows is the sweep's count."""
    ensure_utc(spark)
    new, expired = S.expire_subscriptions(TableSet(spark, base).subscriptions, as_of)
    if out_root:
        commit_tables(spark, out_root, version or "expire", {"subscriptions": new})
    return expired


def expiry_notices(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, warn_days: int = 7) -> DataFrame:
    """Active, expiring or expired notices for subscription holders."""
    ensure_utc(spark)
    return S.expiry_notices(TableSet(spark, base).subscriptions, as_of, warn_days)


def active_revenue(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recurring revenue of current subscriptions by plan and interval."""
    ensure_utc(spark)
    return S.active_revenue(TableSet(spark, base).subscriptions, as_of)


def card_utilisation(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cards in use against subscribed seats per subscribed company."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    return S.card_utilisation(t.profiles, t.subscriptions, as_of)


def company_health_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One operator report row per company."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    return S.company_health_report(t.profiles, t.subscriptions, t.company_admins, t.scans, t.leads, as_of)


def activate_subscriptions(spark: SparkSession, base: str, out_root: str | None = None,
                           version: str | None = None) -> DataFrame:
    """Apply manual activations; with ``out_root`` commit the new
    subscriptions and cards together."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    outcomes, subs, profiles = S.activate_subscriptions(t.portal_requests, t.profiles, t.subscriptions)
    if out_root:
        commit_tables(spark, out_root, version or "activate", {"subscriptions": subs, "profiles": profiles})
    return outcomes


_AS_OF = "TIMESTAMPTZ '2026-02-02 00:00:00+00'"
_ACTIVE = f"status = 'active' AND current_period_end > {_AS_OF}"

PLAN_CATALOG_SQL = """
SELECT c.plan, c.seats, c.price_cents, (SELECT count(*) FROM subscriptions s WHERE s.plan = c.plan) AS subscriptions
FROM (VALUES ('team5', 5::INTEGER, 600::BIGINT), ('team10', 10, 1000), ('team20', 20, 1800)) c(plan, seats, price_cents)
"""

LATEST_SUBSCRIPTION_SQL = f"""
SELECT boss_user_id, false AS active_only, arg_min(id, (-epoch_us(current_period_end), id)) AS subscription_id,
  arg_min(status, (-epoch_us(current_period_end), id)) AS status, max(current_period_end) AS current_period_end
FROM subscriptions GROUP BY boss_user_id
UNION ALL
SELECT boss_user_id, true, arg_min(id, (-epoch_us(current_period_end), id)),
  arg_min(status, (-epoch_us(current_period_end), id)), max(current_period_end)
FROM subscriptions WHERE {_ACTIVE} GROUP BY boss_user_id
"""

SEATS_USED_SQL = """
SELECT parent_boss_id AS boss_user_id, count(*) AS seats_used FROM profiles
WHERE parent_boss_id IS NOT NULL GROUP BY 1
"""

SUBSCRIPTION_STATUS_SQL = f"""
WITH latest AS (
  SELECT boss_user_id, arg_min(plan, (-epoch_us(current_period_end), id)) AS plan,
    arg_min(seats, (-epoch_us(current_period_end), id)) AS seats,
    arg_min(status, (-epoch_us(current_period_end), id)) AS status,
    max(current_period_end) AS current_period_end
  FROM subscriptions GROUP BY boss_user_id)
SELECT a.id AS user_id, l.boss_user_id IS NOT NULL AS has_subscription,
  coalesce(l.status = 'active' AND l.current_period_end > {_AS_OF}, false) AS is_active,
  l.plan, coalesce(l.seats, 0) AS seats,
  CASE WHEN l.boss_user_id IS NULL THEN 0
       ELSE (SELECT count(*) FROM profiles p WHERE p.parent_boss_id = a.id) END AS seats_used,
  l.current_period_end,
  (SELECT p.company_id FROM profiles p WHERE p.user_id = a.id ORDER BY p.id LIMIT 1) AS company_id
FROM accounts a LEFT JOIN latest l ON l.boss_user_id = a.id
"""

EXPIRE_SUBSCRIPTIONS_SQL = f"""
SELECT id, boss_user_id, current_period_end, 'expired' AS status, {_AS_OF} AS updated_at
FROM subscriptions WHERE status = 'active' AND current_period_end <= {_AS_OF}
"""

EXPIRY_NOTICES_SQL = f"""
SELECT id, boss_user_id, current_period_end,
  ceil((epoch_us(current_period_end) - epoch_us({_AS_OF})) / 86400000000.0)::INTEGER AS days_left,
  CASE WHEN current_period_end <= {_AS_OF} THEN 'expired'
       WHEN ceil((epoch_us(current_period_end) - epoch_us({_AS_OF})) / 86400000000.0) <= 7 THEN 'expiring'
       ELSE 'active' END AS notice
FROM subscriptions WHERE status = 'active'
"""

ACTIVE_REVENUE_SQL = f"""
SELECT plan, interval, count(*) AS subscriptions, sum(seats)::BIGINT AS seats, sum(price_cents)::BIGINT AS price_cents,
  sum(CASE WHEN interval = 'year' THEN price_cents / 12.0 ELSE price_cents END)::DOUBLE AS monthly_cents
FROM subscriptions WHERE {_ACTIVE} GROUP BY 1, 2
"""

CARD_UTILISATION_SQL = f"""
WITH s AS (SELECT company_id, arg_min(id, (-epoch_us(current_period_end), id)) AS subscription_id,
             arg_min(seats, (-epoch_us(current_period_end), id)) AS seats
           FROM subscriptions WHERE {_ACTIVE} GROUP BY company_id)
SELECT s.company_id, s.subscription_id,
  (SELECT count(*) FROM profiles p WHERE p.company_id = s.company_id) AS cards, s.seats,
  (SELECT count(*) FROM profiles p WHERE p.company_id = s.company_id)::DOUBLE / s.seats AS utilisation
FROM s
"""

COMPANY_HEALTH_REPORT_SQL = f"""
WITH ent AS (SELECT DISTINCT company_id FROM subscriptions WHERE {_ACTIVE}),
seat AS (SELECT company_id, arg_min(seats, (-epoch_us(current_period_end), id)) AS seats
         FROM subscriptions WHERE {_ACTIVE} GROUP BY company_id),
comp AS (SELECT company_id, count(*) AS cards FROM profiles WHERE company_id IS NOT NULL GROUP BY 1)
SELECT c.company_id, c.company_id IN (SELECT company_id FROM ent) AS entitled, c.cards,
  (SELECT seats FROM seat WHERE seat.company_id = c.company_id) AS seats,
  (SELECT count(*) FROM company_admins a WHERE a.company_id = c.company_id) AS admins,
  (SELECT count(DISTINCT s.scan_id) FROM scans s JOIN profiles p ON s.profile_id = p.id
     WHERE p.company_id = c.company_id AND s.scanned_at >= {_AS_OF} - INTERVAL 7 DAY) AS scans_7d,
  (SELECT count(*) FROM leads l JOIN profiles p ON l.profile_id = p.id
     WHERE p.company_id = c.company_id AND l.created_at >= {_AS_OF} - INTERVAL 7 DAY) AS leads_7d
FROM comp c
"""

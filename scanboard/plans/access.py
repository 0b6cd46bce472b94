"""Entitlements, row visibility and the company portal's reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanboard import DEFAULT_AS_OF
from scanboard.operators import access as A
from scanboard.operators import engagement as E
from scanboard.session import ensure_utc
from scanboard.sources import TableSet


def admin_company(spark: SparkSession, base: str) -> DataFrame:
    """For every account, the company it administers, or null."""
    t = TableSet(spark, base)
    return A.admin_company(t.accounts, t.company_admins)


def company_entitlement(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each company has a paid, current subscription."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    return A.company_entitlement(t.profiles, t.subscriptions, t.company_admins, as_of)


def viewer_entitlement(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each account may use the paid company portal."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    return A.viewer_entitlement(t.accounts, t.company_admins, t.subscriptions, as_of)


def team_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, gated: bool = True) -> DataFrame:
    """The company portal's card list with lifetime counts, for every admin."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    return E.team_summary(t.company_admins, t.subscriptions, t.profiles, t.scans, t.leads, as_of, gated)


def employee_leads(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, gated: bool = True) -> DataFrame:
    """The company portal's lead drill-down, for every admin."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    return E.employee_leads(t.company_admins, t.subscriptions, t.profiles, t.leads, as_of, gated)


def offer_for_users(spark: SparkSession, base: str) -> DataFrame:
    """The business offer each account may buy."""
    t = TableSet(spark, base)
    return A.offer_for_users(t.profiles, t.business_offers)


def visible_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows visible to every account under the three row policies."""
    t = TableSet(spark, base)
    return A.visible_rows(t.accounts, t.subscriptions, t.company_admins, t.business_offers, t.profiles)


def flag_site_admins(spark: SparkSession, base: str, allowlist=A.DEFAULT_SITE_ADMINS) -> DataFrame:
    """Which logged portal calls come from site administrators."""
    return A.flag_site_admins(TableSet(spark, base).portal_requests, allowlist)


_AS_OF = "TIMESTAMPTZ '2026-02-02 00:00:00+00'"
_ENTITLED = f"(SELECT DISTINCT company_id FROM subscriptions WHERE status = 'active' AND current_period_end > {_AS_OF})"

ADMIN_COMPANY_SQL = """
SELECT a.id AS user_id, (SELECT c.company_id FROM company_admins c WHERE c.user_id = a.id) AS company_id
FROM accounts a
"""

COMPANY_ENTITLEMENT_SQL = f"""
SELECT company_id, company_id IN {_ENTITLED} AS entitled FROM (
  SELECT company_id FROM profiles UNION SELECT company_id FROM subscriptions UNION SELECT company_id FROM company_admins)
WHERE company_id IS NOT NULL
"""

VIEWER_ENTITLEMENT_SQL = f"""
SELECT a.id AS user_id,
  EXISTS (SELECT 1 FROM company_admins c WHERE c.user_id = a.id AND c.company_id IN {_ENTITLED}) AS entitled
FROM accounts a
"""

TEAM_SUMMARY_SQL = f"""
WITH v AS (SELECT user_id AS viewer_id, company_id FROM company_admins WHERE company_id IN {_ENTITLED}),
c AS (SELECT p.company_id, p.id AS profile_id, p.name, p.title, p.avatar_url,
  (SELECT count(DISTINCT scan_id) FROM scans s WHERE s.profile_id = p.id) AS scans,
  coalesce(p.saves_count, 0) AS saves,
  (SELECT count(*) FROM leads l WHERE l.profile_id = p.id) AS leads
  FROM profiles p)
SELECT v.viewer_id, c.company_id, c.profile_id, c.name, c.title, c.avatar_url, c.scans, c.saves, c.leads,
  (row_number() OVER (PARTITION BY v.viewer_id ORDER BY c.name COLLATE "C" ASC NULLS LAST, c.profile_id COLLATE "C"))::INTEGER AS position
FROM v JOIN c ON c.company_id = v.company_id
"""

EMPLOYEE_LEADS_SQL = f"""
WITH v AS (SELECT user_id AS viewer_id, company_id FROM company_admins WHERE company_id IN {_ENTITLED})
SELECT v.viewer_id, l.profile_id, l.id AS lead_id, l.created_at, l.client_name, l.client_phone,
  (row_number() OVER (PARTITION BY v.viewer_id, l.profile_id ORDER BY l.created_at DESC, l.id))::INTEGER AS position
FROM v JOIN profiles p ON p.company_id = v.company_id JOIN leads l ON l.profile_id = p.id
"""

OFFER_FOR_USERS_SQL = """
WITH c AS (SELECT p.user_id, p.id, p.company_id FROM profiles p
           WHERE p.company_id IN (SELECT company_id FROM business_offers)),
pick AS (SELECT user_id, arg_min(company_id, id) AS company_id FROM c GROUP BY user_id)
SELECT pick.user_id, o.company_id, o.seats, o.monthly_price_cents, o.trial, o.label
FROM pick JOIN business_offers o ON o.company_id = pick.company_id
"""

VISIBLE_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT boss_user_id AS viewer_id, 'subscriptions' AS policy, id AS row_key FROM subscriptions
  UNION ALL SELECT user_id, 'company_admins', user_id FROM company_admins
  UNION ALL SELECT DISTINCT p.user_id, 'business_offers', p.company_id FROM profiles p
    WHERE p.company_id IN (SELECT company_id FROM business_offers))
WHERE viewer_id IN (SELECT id FROM accounts)
"""

FLAG_SITE_ADMINS_SQL = """
SELECT seq, coalesce(lower(caller_email) IN ('ops.one@operator.example', 'ops.two@operator.example'), false)
  AS is_site_admin FROM portal_requests
"""

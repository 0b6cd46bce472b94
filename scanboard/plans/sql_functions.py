"""The portal's read queries as SQL table functions, for any viewer and any time.

Each function answers as the portal would have at that time: only a paid
company's admin sees its cards, and later scans and leads don't count::

    SELECT * FROM team_summary('<account id>', TIMESTAMP '2026-01-01 00:00:00')
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanboard import DEFAULT_AS_OF
from scanboard.session import ensure_utc
from scanboard.sources import TableSet

TABLES = ["accounts", "profiles", "subscriptions", "company_admins", "business_offers", "scans", "leads"]

# The company of a viewer who may see its portal.
_PAID_ADMIN = """SELECT DISTINCT a.company_id FROM portal_company_admins a
  JOIN portal_subscriptions s ON s.company_id = a.company_id AND s.status = 'active' AND s.current_period_end > at_time
  WHERE a.user_id = viewer"""

# Name, parameters, result columns and query of each function.
FUNCTIONS = {
    "team_summary": (
        "viewer STRING, at_time TIMESTAMP",
        "company_id STRING, profile_id STRING, name STRING, title STRING, scans BIGINT, saves BIGINT, leads BIGINT",
        f"""SELECT p.company_id, p.id, p.name, p.title, count(DISTINCT f.scan_id), coalesce(any_value(p.saves_count), 0), count(DISTINCT f.lead_id)
        FROM ({_PAID_ADMIN}) v JOIN portal_profiles p ON p.company_id = v.company_id
        LEFT JOIN portal_activity f ON f.profile_id = p.id AND f.at < at_time
        GROUP BY p.company_id, p.id, p.name, p.title"""),
    "employee_leads": (
        "viewer STRING, card STRING, at_time TIMESTAMP",
        "lead_id BIGINT, created_at TIMESTAMP, client_name STRING, client_phone STRING",
        f"""SELECT l.id, l.created_at, l.client_name, l.client_phone
        FROM ({_PAID_ADMIN}) v JOIN portal_profiles p ON p.company_id = v.company_id AND p.id = card
        JOIN portal_leads l ON l.profile_id = p.id AND l.created_at < at_time"""),
    "business_offer": (
        "viewer STRING", "company_id STRING, seats INT, monthly_price_cents BIGINT, trial BOOLEAN, label STRING",
        """SELECT o.company_id, o.seats, o.monthly_price_cents, o.trial, o.label
        FROM (SELECT min_by(p.company_id, p.id) AS company_id FROM portal_profiles p
              LEFT SEMI JOIN portal_business_offers b ON b.company_id = p.company_id WHERE p.user_id = viewer) c
        JOIN portal_business_offers o ON o.company_id = c.company_id"""),
    "weekly_report": (
        "at_time TIMESTAMP", "profile_id STRING, name STRING, email STRING, scans BIGINT, leads BIGINT",
        """SELECT p.id, p.name, p.email, count(DISTINCT f.scan_id), count(DISTINCT f.lead_id)
        FROM portal_profiles p LEFT JOIN portal_activity f ON f.profile_id = p.id AND f.at >= at_time - INTERVAL 7 DAYS AND f.at < at_time
        WHERE p.email <> '' GROUP BY p.id, p.name, p.email"""),
}


def register_portal_functions(spark: SparkSession, base: str) -> list[str]:
    """Register the functions over the tables of a folder; they read the tables when called."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    for name in TABLES:
        t.table(name).createOrReplaceTempView(f"portal_{name}")
    spark.sql("""CREATE OR REPLACE TEMPORARY VIEW portal_activity AS
        SELECT profile_id, scanned_at AS at, scan_id, CAST(NULL AS BIGINT) AS lead_id FROM portal_scans
        UNION ALL SELECT profile_id, created_at, NULL, id FROM portal_leads""")
    for name, (parameters, columns, query) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE({columns}) RETURN {query}")
    return list(FUNCTIONS)


def portal_sql_functions(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Register the functions and return the weekly report that one of them gives for ``as_of``."""
    register_portal_functions(spark, base)
    return spark.sql("SELECT * FROM weekly_report(CAST(:at AS TIMESTAMP))", {"at": str(as_of)})

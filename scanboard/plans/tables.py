"""Ingest, imports and table maintenance over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard import DEFAULT_AS_OF
from scanboard.operators import ingest as I
from scanboard.operators import tables as T
from scanboard.session import ensure_utc
from scanboard.sources import TableSet
from scanboard.sources.readers import table_path
from scanboard.sources.schemas import ROSTER_CSV
from scanboard.sources.sinks import commit_tables, write_csv_by


def scan_ingest(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Clean, deduplicated scans of known cards.  With ``out_root`` the
    clean rows are appended (new scan ids only) under ``scans`` partitioned
    by ``scan_date`` and the rest written to ``scans_quarantine``."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    clean, quarantine = I.clean_scans(t.scans, t.profiles)
    if out_root:
        I.append_new(spark, clean, f"{out_root}/scans", "scan_id", "scan_date")
        quarantine.write.mode("overwrite").parquet(f"{out_root}/scans_quarantine")
    return clean


def tap_ingest(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Clean, deduplicated taps of known cards with normalised channels."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    clean, quarantine = I.clean_taps(t.card_taps, t.profiles)
    if out_root:
        I.append_new(spark, clean, f"{out_root}/card_taps", "tap_id", "tap_date")
        quarantine.write.mode("overwrite").parquet(f"{out_root}/card_taps_quarantine")
    return clean


def lead_ingest(spark: SparkSession, base: str, site_name: str = "Card Site", out_path: str | None = None) -> DataFrame:
    """Leads shaped as enquiry records; optionally appended to an enquiry table."""
    shaped = I.shape_leads(TableSet(spark, base).leads, site_name)
    if out_path:
        I.append_new(spark, shaped.withColumn("lead_date", F.to_date("created_at")), out_path, "id", "lead_date")
    return shaped


def read_roster_files(spark: SparkSession, path: str) -> DataFrame:
    """Roster CSV files as lines: every field text, absent values empty,
    with the file name as ``batch`` and the line number as ``row_no``."""
    raw = (spark.read.schema(ROSTER_CSV).option("header", True).option("emptyValue", "")
           .option("nullValue", "\u0000").csv(path))
    with_file = raw.withColumn("batch", F.element_at(F.split(F.input_file_name(), "/"), -1))
    from pyspark.sql import Window
    # Line numbers within each file, in file order (header is line 1).
    ordered = with_file.withColumn("_mid", F.monotonically_increasing_id())
    w = Window.partitionBy("batch").orderBy("_mid")
    return ordered.withColumn("row_no", (F.row_number().over(w) + 1).cast("int")).drop("_mid") \
        .fillna("", subset=[f.name for f in ROSTER_CSV.fields])


def roster_import(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out_root: str | None = None,
                  version: str | None = None, files: str | None = None) -> DataFrame:
    """Roster import outcomes; with ``out_root`` the new accounts and cards
    are committed together (both or neither are published).  ``files``
    names CSV files or their folder, read in place of the stored lines."""
    ensure_utc(spark)
    t = TableSet(spark, base)
    lines = read_roster_files(spark, files) if files else t.roster_rows
    outcomes, accounts, profiles = I.import_roster(lines, t.accounts, t.profiles, as_of)
    if out_root:
        commit_tables(spark, out_root, version or "roster", {"accounts": accounts, "profiles": profiles})
    return outcomes


def conform_schema(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """The stored cards and subscriptions in the current layout.

    Tables are read as they are stored, whatever their layout: existing
    values survive and only columns that are missing take defaults.
    Returns every row as JSON (``table_name``, ``id``, ``record``); with
    ``out_root`` both tables are written there.
    """
    ensure_utc(spark)
    rows = []
    for name in ("profiles", "subscriptions"):
        table = T.conform_schema(spark.read.parquet(table_path(base, name)), name)
        if out_root:
            table.write.mode("overwrite").parquet(f"{out_root}/{name}")
        record = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})
        rows.append(table.select(F.lit(name).alias("table_name"), "id", record.alias("record")))
    return rows[0].unionByName(rows[1])


def validate_tables(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Every constraint violation; with ``out_root`` the valid rows and the
    violations are written as separate outputs."""
    t = TableSet(spark, base)
    violations = T.validate_tables(t.subscriptions, t.business_offers, t.company_admins, t.profiles, t.accounts)
    if out_root:
        violations.write.mode("overwrite").parquet(f"{out_root}/violations")
        for name, key in (("subscriptions", "id"), ("business_offers", "company_id"),
                          ("company_admins", "user_id"), ("profiles", "id")):
            T.valid_rows(t.table(name), violations, name, key).write.mode("overwrite").parquet(f"{out_root}/{name}")
    return violations


def export_leads(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Leads of every company's cards; with ``out_path`` one UTF-8 CSV
    folder per company."""
    t = TableSet(spark, base)
    cards = t.profiles.where(F.col("company_id").isNotNull()).select(
        F.col("id").alias("profile_id"), "company_id", F.col("name").alias("employee_name"))
    rows = t.leads.join(cards, "profile_id", "inner").select(
        "company_id", "profile_id", "employee_name", F.col("id").alias("lead_id"), "created_at",
        "client_name", "client_phone", "client_email", "client_message")
    if out_path:
        write_csv_by(rows, out_path, "company_id")
    return rows


def roster_patches(roster: DataFrame) -> DataFrame:
    """Bulk edits taken from roster lines: each non-empty field of a line
    sets that field of the card with the line's slug; later lines (by
    batch, then line number) win."""
    fields = ["name", "title", "phone", "email", "viber", "whatsapp", "linkedin"]
    named = F.array_compact(F.array(*[F.when(F.trim(F.col(c)) != "", F.lit(c)) for c in fields]))
    return (roster.dropDuplicates(["batch", "row_no"])
            .select(F.lower(F.trim("slug")).alias("id"), F.struct("batch", "row_no").alias("seq"),
                    named.alias("columns"), *fields)
            .where(F.col("id") != ""))


def update_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Cards after applying the roster lines as bulk field edits."""
    t = TableSet(spark, base)
    return T.update_profiles(t.profiles, roster_patches(t.roster_rows))


def apply_retention(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enquiries the retention policy keeps at ``as_of``, each with the time it may stay until."""
    return T.apply_retention(TableSet(spark, base).table("enquiries"), as_of)


VALIDATE_TABLES_SQL = """
SELECT 'subscriptions' AS table_name, id AS row_key, rule FROM (
  SELECT id, unnest(list_filter([
    CASE WHEN status IS NULL OR status NOT IN ('active', 'canceled', 'expired') THEN 'bad_status' END,
    CASE WHEN interval IS NULL OR interval NOT IN ('month', 'year') THEN 'bad_interval' END,
    CASE WHEN plan IS NULL OR plan NOT IN ('team5', 'team10', 'team20', 'business') THEN 'bad_plan' END,
    CASE WHEN seats <= 0 THEN 'bad_seats' END,
    CASE WHEN boss_user_id NOT IN (SELECT id FROM accounts) OR boss_user_id IS NULL THEN 'unknown_boss' END],
    lambda x: x IS NOT NULL)) AS rule FROM subscriptions)
UNION ALL SELECT 'subscriptions', id, 'dup_provider_subscription' FROM subscriptions
  WHERE provider_subscription_id IN (SELECT provider_subscription_id FROM subscriptions
    WHERE provider_subscription_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'subscriptions', id, 'dup_provider_session' FROM subscriptions
  WHERE provider_session_id IN (SELECT provider_session_id FROM subscriptions
    WHERE provider_session_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'business_offers', company_id, 'bad_seats' FROM business_offers WHERE seats <= 0
UNION ALL SELECT 'business_offers', company_id, 'bad_price' FROM business_offers WHERE monthly_price_cents < 0
UNION ALL SELECT 'company_admins', user_id, 'unknown_user' FROM company_admins
  WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM accounts)
UNION ALL SELECT 'profiles', id, 'unknown_user' FROM profiles
  WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM accounts)
"""

EXPORT_LEADS_SQL = """
SELECT p.company_id, l.profile_id, p.name AS employee_name, l.id AS lead_id, l.created_at,
  l.client_name, l.client_phone, l.client_email, l.client_message
FROM leads l JOIN profiles p ON p.id = l.profile_id WHERE p.company_id IS NOT NULL
"""

SCAN_INGEST_SQL = """
SELECT DISTINCT s.scan_id, s.profile_id, s.scanned_at, s.received_at, lower(trim(s.source)) AS source,
  s.visitor_hash, s.user_agent, s.accept_language, s.saved_lang, CAST(timezone('UTC', s.scanned_at) AS DATE) AS scan_date
FROM scans s WHERE s.profile_id IN (SELECT id FROM profiles)
"""

TAP_INGEST_SQL = """
SELECT DISTINCT t.tap_id, t.profile_id, t.tapped_at, lower(trim(t.channel)) AS channel, t.visitor_hash,
  CAST(timezone('UTC', t.tapped_at) AS DATE) AS tap_date
FROM card_taps t WHERE t.profile_id IN (SELECT id FROM profiles)
"""

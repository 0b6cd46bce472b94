"""Tenant entitlements and row visibility, for every account at once.

A single caller's question ("may I see my company's portal?") becomes a
column over all accounts: the caller is a join key, the clock an ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanboard import DEFAULT_AS_OF
from scanboard.functions import ts_lit

# Site administrators' login emails (lower case).
DEFAULT_SITE_ADMINS = ("ops.one@operator.example", "ops.two@operator.example")


def active_subscriptions(subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions that are paid and current: active and ending strictly
    after ``as_of`` (a row ending exactly then no longer counts)."""
    return subs.where((F.col("status") == "active") & (F.col("current_period_end") > ts_lit(as_of)))


def entitled_companies(subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct companies with at least one active subscription."""
    return (active_subscriptions(subs, as_of).where(F.col("company_id").isNotNull())
            .select("company_id").distinct())


def company_entitlement(profiles: DataFrame, subs: DataFrame, admins: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every known company and whether its portal is unlocked."""
    companies = (profiles.select("company_id")
                 .unionByName(subs.select("company_id"))
                 .unionByName(admins.select("company_id"))
                 .where(F.col("company_id").isNotNull()).distinct())
    ent = entitled_companies(subs, as_of).withColumn("_paid", F.lit(True))
    return (companies.join(ent, "company_id", "left")
            .select("company_id", F.coalesce("_paid", F.lit(False)).alias("entitled")))


def admin_company(accounts: DataFrame, admins: DataFrame) -> DataFrame:
    """For every account, the company it administers, or null."""
    a = admins.select(F.col("user_id").alias("_uid"), "company_id")
    return (accounts.select(F.col("id").alias("user_id"))
            .join(a, F.col("user_id") == F.col("_uid"), "left").select("user_id", "company_id"))


def entitled_admins(admins: DataFrame, subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Admin rows whose company is entitled, whoever paid."""
    return admins.join(entitled_companies(subs, as_of), "company_id", "left_semi")


def viewer_entitlement(accounts: DataFrame, admins: DataFrame, subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each account may use the paid company portal."""
    ok = entitled_admins(admins, subs, as_of).select(F.col("user_id").alias("_uid"), F.lit(True).alias("_ok"))
    return (accounts.select(F.col("id").alias("user_id"))
            .join(ok, F.col("user_id") == F.col("_uid"), "left")
            .select("user_id", F.coalesce("_ok", F.lit(False)).alias("entitled")))


def offer_for_users(profiles: DataFrame, offers: DataFrame) -> DataFrame:
    """The business offer each account may buy: through the card with the
    smallest id among its cards in companies that have an offer."""
    from scanboard.operators.common import first_by

    cards = (profiles.where(F.col("company_id").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", F.col("id").alias("card_id"), "company_id"))
    with_offer = cards.join(offers.select("company_id"), "company_id", "left_semi")
    chosen = first_by(with_offer, ["user_id"], [F.col("card_id")], ["company_id"])
    o = offers.select("company_id", "seats", "monthly_price_cents", "trial", "label")
    return chosen.join(o, "company_id", "inner").select(
        "user_id", "company_id", "seats", "monthly_price_cents", "trial", "label")


def visible_rows(accounts: DataFrame, subs: DataFrame, admins: DataFrame, offers: DataFrame,
                 profiles: DataFrame) -> DataFrame:
    """Rows each account may see under the three row policies."""
    acc = accounts.select(F.col("id").alias("viewer_id")).distinct()
    own_subs = subs.select(F.col("boss_user_id").alias("viewer_id"), F.lit("subscriptions").alias("policy"),
                           F.col("id").alias("row_key"))
    own_admin = admins.select(F.col("user_id").alias("viewer_id"), F.lit("company_admins").alias("policy"),
                              F.col("user_id").alias("row_key"))
    member = (profiles.where(F.col("company_id").isNotNull())
              .select(F.col("user_id").alias("viewer_id"), "company_id").distinct())
    offer_rows = (member.join(offers.select("company_id"), "company_id", "left_semi")
                  .select("viewer_id", F.lit("business_offers").alias("policy"), F.col("company_id").alias("row_key")))
    rows = own_subs.unionByName(own_admin).unionByName(offer_rows)
    return rows.join(acc, "viewer_id", "left_semi").distinct()


def is_site_admin(email_col, allowlist=DEFAULT_SITE_ADMINS):
    """Lower-cased email in the allow-list (not trimmed); null gives false."""
    c = F.col(email_col) if isinstance(email_col, str) else email_col
    return F.coalesce(F.lower(c).isin(list(allowlist)), F.lit(False))


def flag_site_admins(requests: DataFrame, allowlist=DEFAULT_SITE_ADMINS) -> DataFrame:
    return requests.select("seq", is_site_admin("caller_email", allowlist).alias("is_site_admin"))

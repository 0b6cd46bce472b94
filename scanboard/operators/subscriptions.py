"""Team subscriptions: status, seats, sweeps, notices, revenue and activations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard import DEFAULT_AS_OF
from scanboard.functions import add_months, ts_lit
from scanboard.operators.access import active_subscriptions, entitled_companies
from scanboard.operators.common import desc_ts, first_by, outcome_code, requests_of
from scanboard.sources.catalog import CATALOG_PLAN_NAMES, catalog_price, catalog_seats, plan_catalog



def _sub_order():
    """Latest period end first, ties by the smallest id."""
    return [desc_ts("current_period_end"), F.col("id")]


def latest_subscription(subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per boss, the subscription with the latest period end (ties: smallest
    id), over all rows (``active_only`` false) and over active rows (true)."""
    cols = ["id", "status", "current_period_end"]
    every = first_by(subs, ["boss_user_id"], _sub_order(), cols).withColumn("active_only", F.lit(False))
    active = first_by(active_subscriptions(subs, as_of), ["boss_user_id"], _sub_order(), cols) \
        .withColumn("active_only", F.lit(True))
    return every.unionByName(active).select(
        "boss_user_id", "active_only", F.col("id").alias("subscription_id"), "status", "current_period_end")


def seats_used(profiles: DataFrame) -> DataFrame:
    """Cards linked to each boss as manager, whatever their company."""
    return (profiles.where(F.col("parent_boss_id").isNotNull())
            .groupBy(F.col("parent_boss_id").alias("boss_user_id")).agg(F.count(F.lit(1)).alias("seats_used")))


def subscription_status(accounts: DataFrame, profiles: DataFrame, subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The team-subscription state each account's dashboard shows.

    The chosen row is the latest of any status, so a canceled row ending
    after an active one shows the account as inactive.
    """
    latest = first_by(subs, ["boss_user_id"], _sub_order(), ["plan", "seats", "status", "current_period_end"])
    company = first_by(profiles.where(F.col("user_id").isNotNull()), ["user_id"], [F.col("id")], ["company_id"])
    used = seats_used(profiles)
    acc = accounts.select(F.col("id").alias("user_id"))
    out = (acc.join(latest.withColumnRenamed("boss_user_id", "user_id"), "user_id", "left")
           .join(used.withColumnRenamed("boss_user_id", "user_id"), "user_id", "left")
           .join(company, "user_id", "left"))
    has = F.col("status").isNotNull()
    active = has & (F.col("status") == "active") & (F.col("current_period_end") > ts_lit(as_of))
    return out.select(
        "user_id",
        has.alias("has_subscription"),
        F.coalesce(active, F.lit(False)).alias("is_active"),
        "plan",
        F.when(has, F.col("seats")).otherwise(F.lit(0)).alias("seats"),
        F.when(has, F.coalesce("seats_used", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("seats_used"),
        "current_period_end",
        "company_id",
    )


def expire_subscriptions(subs: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """The daily sweep.  Returns ``(new_subscriptions, expired_rows)``.

    Active rows whose period end is at or before ``as_of`` become expired
    with ``updated_at = as_of``; every other row is unchanged.  Sweeping the
    result again expires nothing.
    """
    at = ts_lit(as_of)
    due = (F.col("status") == "active") & (F.col("current_period_end") <= at)
    new = subs.withColumns({
        "status": F.when(due, F.lit("expired")).otherwise(F.col("status")),
        "updated_at": F.when(due, at).otherwise(F.col("updated_at")),
    })
    expired = subs.where(due).select("id", "boss_user_id", "current_period_end",
                                     F.lit("expired").alias("status"), at.alias("updated_at"))
    return new, expired


def expiry_notices(subs: DataFrame, as_of=DEFAULT_AS_OF, warn_days: int = 7) -> DataFrame:
    """Active, expiring within ``warn_days`` (days rounded up), or expired."""
    at = ts_lit(as_of)
    diff = F.unix_micros("current_period_end") - F.unix_micros(at)
    days_left = F.ceil(diff / F.lit(86_400_000_000.0)).cast("int")
    notice = (F.when(F.col("current_period_end") <= at, F.lit("expired"))
              .when(F.col("days_left") <= warn_days, F.lit("expiring")).otherwise(F.lit("active")))
    return (subs.where(F.col("status") == "active")
            .select("id", "boss_user_id", "current_period_end", days_left.alias("days_left"))
            .withColumn("notice", notice))


def active_revenue(subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recurring revenue of current subscriptions by plan and interval."""
    monthly = F.when(F.col("interval") == "year", F.col("price_cents") / 12.0).otherwise(F.col("price_cents").cast("double"))
    return (active_subscriptions(subs, as_of)
            .groupBy("plan", "interval")
            .agg(F.count(F.lit(1)).alias("subscriptions"), F.sum("seats").cast("bigint").alias("seats"),
                 F.sum("price_cents").cast("bigint").alias("price_cents"), F.sum(monthly).alias("monthly_cents")))


def company_seat_row(subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per company, its active subscription with the latest end (ties:
    smallest id).  Seats are never summed over subscriptions."""
    return first_by(active_subscriptions(subs, as_of), ["company_id"], _sub_order(), ["id", "seats"])


def card_utilisation(profiles: DataFrame, subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cards in use against subscribed seats, per company with an active subscription."""
    seat = company_seat_row(subs, as_of)
    cards = profiles.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.count(F.lit(1)).alias("cards"))
    out = seat.join(cards, "company_id", "left").fillna(0, subset=["cards"])
    return out.select("company_id", F.col("id").alias("subscription_id"), "cards", "seats",
                      (F.col("cards") / F.col("seats")).alias("utilisation"))


def plan_catalog_usage(spark: SparkSession, subs: DataFrame) -> DataFrame:
    """The fixed plans, each with how many stored subscriptions use it."""
    used = subs.groupBy("plan").agg(F.count(F.lit(1)).alias("subscriptions"))
    return (plan_catalog(spark).join(used, "plan", "left").fillna(0, subset=["subscriptions"])
            .select("plan", "seats", "price_cents", "subscriptions"))


def activation_id(seq_col) -> F.Column:
    """Stable id of the subscription a manual activation creates."""
    return F.concat(F.lit("sub-"), F.substring(F.sha2(F.concat(F.lit("activation:"), seq_col.cast("string")), 256), 1, 32))


def activate_subscriptions(requests: DataFrame, profiles: DataFrame, subs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Manual activations by the operator.

    Returns ``(outcomes, new_subscriptions, new_profiles)``.  Each accepted
    request appends a catalog-priced monthly row ending ``months`` calendar
    months after the request (null means 1, clamped to the month's end);
    existing rows are never extended, and the boss's cards are flagged.
    """
    reqs = requests_of(requests, "activate_subscription")
    boss_card = first_by(profiles.where(F.col("user_id").isNotNull()), ["user_id"], [F.col("id")], ["company_id"]) \
        .select(F.col("user_id").alias("_boss"), F.col("company_id").alias("_company"), F.lit(True).alias("_has_card"))
    r = reqs.join(boss_card, F.col("boss_user_id") == F.col("_boss"), "left")
    code = outcome_code(
        (~F.coalesce(F.col("plan").isin(CATALOG_PLAN_NAMES), F.lit(False)), "unknown_plan"),
        (F.col("_has_card").isNull() | F.col("_company").isNull(), "no_company"),
    )
    r = r.withColumn("code", code).withColumn("ok", F.col("code") == "ok")
    end_at = add_months("requested_at", F.coalesce(F.col("months"), F.lit(1)))
    r = r.withColumns({
        "_end": F.when(F.col("ok"), end_at),
        "_seats": F.when(F.col("ok"), catalog_seats(F.col("plan"))),
        "_price": F.when(F.col("ok"), catalog_price(F.col("plan"))),
        "_co": F.when(F.col("ok"), F.col("_company")),
    })
    outcomes = r.select("seq", "ok", "code", F.col("_co").alias("company_id"), F.col("_seats").alias("seats"),
                        F.col("_price").alias("price_cents"), F.col("_end").alias("end_at"))
    accepted = r.where("ok")
    appended = accepted.select(
        activation_id(F.col("seq")).alias("id"), F.col("_company").alias("company_id"), "boss_user_id", "plan",
        F.col("_seats").alias("seats"), F.col("_price").alias("price_cents"), F.lit("active").alias("status"),
        F.col("_end").alias("current_period_end"), F.lit("month").alias("interval"),
        F.lit(None).cast("timestamp").alias("trial_end"), F.lit(None).cast("string").alias("provider_customer_id"),
        F.lit(None).cast("string").alias("provider_subscription_id"),
        F.lit(None).cast("string").alias("provider_session_id"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))
    new_subs = subs.join(appended.select("id"), "id", "left_anti").unionByName(appended)
    bosses = accepted.select(F.col("boss_user_id").alias("_b")).distinct()
    new_profiles = (profiles.join(bosses, F.col("user_id") == F.col("_b"), "left")
                    .withColumn("is_boss", F.when(F.col("_b").isNotNull(), F.lit(True)).otherwise(F.col("is_boss")))
                    .select(*profiles.columns))
    return outcomes, new_subs, new_profiles


def company_health_report(profiles: DataFrame, subs: DataFrame, admins: DataFrame, scans: DataFrame,
                          leads: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per company: entitlement, cards, seats, admins and last week's engagement."""
    from scanboard.operators.engagement import lead_counts, scan_counts

    companies = profiles.where(F.col("company_id").isNotNull())
    cards = companies.groupBy("company_id").agg(F.count(F.lit(1)).alias("cards"))
    ent = entitled_companies(subs, as_of).withColumn("entitled", F.lit(True))
    seat = company_seat_row(subs, as_of).select("company_id", "seats")
    adm = admins.groupBy("company_id").agg(F.count(F.lit(1)).alias("admins"))
    card_company = companies.select(F.col("id").alias("profile_id"), "company_id")
    s7 = (scan_counts(scans, as_of, 7, name="scans_7d").join(card_company, "profile_id")
          .groupBy("company_id").agg(F.sum("scans_7d").cast("bigint").alias("scans_7d")))
    l7 = (lead_counts(leads, as_of, 7, name="leads_7d").join(card_company, "profile_id")
          .groupBy("company_id").agg(F.sum("leads_7d").cast("bigint").alias("leads_7d")))
    out = (cards.join(ent, "company_id", "left").join(seat, "company_id", "left")
           .join(adm, "company_id", "left").join(s7, "company_id", "left").join(l7, "company_id", "left"))
    entitled = F.coalesce("entitled", F.lit(False))
    return out.select("company_id", entitled.alias("entitled"), "cards",
                      F.when(entitled, F.col("seats")).alias("seats"),
                      F.coalesce("admins", F.lit(0)).cast("bigint").alias("admins"),
                      F.coalesce("scans_7d", F.lit(0)).cast("bigint").alias("scans_7d"),
                      F.coalesce("leads_7d", F.lit(0)).cast("bigint").alias("leads_7d"))

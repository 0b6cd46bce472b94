"""Keyed-table maintenance: upserts, schema conformance, constraint checks,
bulk edits and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanboard import DEFAULT_AS_OF
from scanboard.functions import ts_lit
from scanboard.sources.catalog import BUSINESS_PLAN, CATALOG_PLAN_NAMES
from scanboard.sources.schemas import SCHEMAS

# Columns added by later layouts that take a value other than null.
CONFORM_DEFAULTS = {
    "profiles": {"hours_enabled": False, "share_enabled": False},
    "subscriptions": {"interval": "month"},
}


def conform_schema(df: DataFrame, name: str) -> DataFrame:
    """Bring a table stored in an older layout up to the current one.

    Missing columns are added as null, except the defaults above; existing
    columns are cast to their declared types, and nulls in defaulted
    columns take the default, as a database default would on migration.
    """
    schema = SCHEMAS[name]
    defaults = CONFORM_DEFAULTS.get(name, {})
    cols = []
    for field in schema.fields:
        default = defaults.get(field.name)
        if field.name in df.columns:
            c = F.col(field.name).cast(field.dataType)
            if default is not None:
                c = F.coalesce(c, F.lit(default).cast(field.dataType))
        else:
            c = F.lit(default).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def upsert(target: DataFrame, changes: DataFrame, keys: list[str], update_cols: list[str],
           order_col: str = "seq") -> DataFrame:
    """Insert new keys; on conflict overwrite only ``update_cols`` (nulls
    included).  Null keys never conflict.  The last change (by
    ``order_col``) per key wins.
    """
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    # The last change per key, as an aggregate (partial, map-side).
    payload = [c for c in changes.columns if c not in keys and c != order_col]
    keyed = (changes.where(non_null).groupBy(*keys)
             .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), order_col).alias("_last"))
             .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in payload]))
    null_keyed = changes.where(~non_null).drop(order_col)
    t_null = target.where(~non_null)
    t = target.where(non_null)
    c = keyed.select(*keys, *[F.col(x).alias(f"_new_{x}") for x in update_cols if x not in keys],
                     F.lit(True).alias("_matched"), *[F.col(x).alias(f"_ins_{x}") for x in target.columns if x not in keys])
    j = t.withColumn("_present", F.lit(True)).join(c, keys, "full_outer")
    out = []
    for col in target.columns:
        if col in keys:
            out.append(F.col(col))
        elif col in update_cols:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{col}")).otherwise(F.col(col)).alias(col))
        else:
            ins = F.col(f"_ins_{col}") if f"_ins_{col}" in c.columns else F.lit(None)
            out.append(F.when(F.col("_present"), F.col(col)).otherwise(ins).alias(col))
    merged = j.select(*out)
    inserted_nulls = null_keyed.select(*[F.col(x) if x in null_keyed.columns else F.lit(None).alias(x)
                                         for x in target.columns])
    return merged.unionByName(t_null).unionByName(inserted_nulls)


def _violations(df: DataFrame, table: str, key: str, rules: list[tuple[str, object]]) -> DataFrame:
    flags = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules])
    return (df.select(F.col(key).alias("row_key"), F.explode(F.array_compact(flags)).alias("rule"))
            .select(F.lit(table).alias("table_name"), "row_key", "rule"))


def _dup_flag(df: DataFrame, col: str, key: str) -> DataFrame:
    """Rows whose non-null ``col`` value appears on more than one row."""
    dups = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
            .where("_c > 1").select(col))
    return df.join(dups, col, "left_semi").select(F.col(key).alias("row_key"))


def validate_tables(subs: DataFrame, offers: DataFrame, admins: DataFrame, profiles: DataFrame,
                    accounts: DataFrame) -> DataFrame:
    """Every violation of the declared constraints, one row per (table, row, rule)."""
    acc = accounts.select(F.col("id").alias("_acc")).distinct().withColumn("_known", F.lit(True))

    def with_known(df, col):
        return df.join(acc, F.col(col) == F.col("_acc"), "left")

    s = with_known(subs, "boss_user_id")
    out = _violations(s, "subscriptions", "id", [
        ("bad_status", ~F.coalesce(F.col("status").isin("active", "canceled", "expired"), F.lit(False))),
        ("bad_interval", ~F.coalesce(F.col("interval").isin("month", "year"), F.lit(False))),
        ("bad_plan", ~F.coalesce(F.col("plan").isin(CATALOG_PLAN_NAMES + [BUSINESS_PLAN]), F.lit(False))),
        ("bad_seats", F.coalesce(F.col("seats") <= 0, F.lit(False))),
        ("unknown_boss", F.col("_known").isNull()),
    ])
    for col, rule in (("provider_subscription_id", "dup_provider_subscription"),
                      ("provider_session_id", "dup_provider_session")):
        out = out.unionByName(_dup_flag(subs, col, "id").select(
            F.lit("subscriptions").alias("table_name"), "row_key", F.lit(rule).alias("rule")))
    out = out.unionByName(_violations(offers, "business_offers", "company_id", [
        ("bad_seats", F.coalesce(F.col("seats") <= 0, F.lit(False))),
        ("bad_price", F.coalesce(F.col("monthly_price_cents") < 0, F.lit(False))),
    ]))
    out = out.unionByName(_violations(with_known(admins, "user_id"), "company_admins", "user_id", [
        ("unknown_user", F.col("_known").isNull())]))
    out = out.unionByName(_violations(with_known(profiles, "user_id"), "profiles", "id", [
        ("unknown_user", F.col("_known").isNull())]))
    return out


def valid_rows(df: DataFrame, violations: DataFrame, table: str, key: str) -> DataFrame:
    bad = violations.where(F.col("table_name") == table).select(F.col("row_key").alias(key)).distinct()
    return df.join(bad, key, "left_anti")


def update_profiles(profiles: DataFrame, patches: DataFrame) -> DataFrame:
    """Bulk edits of card fields.

    ``patches`` has ``id``, ``seq``, ``columns`` (the names a patch sets)
    and one column per editable field.  A field named in ``columns`` takes
    the patch's value, null included; the latest patch naming a field wins.
    """
    editable = [c for c in patches.columns if c not in ("id", "seq", "columns") and c in profiles.columns]
    per_field = []
    for c in editable:
        per_field.append(F.max_by(F.when(F.array_contains("columns", F.lit(c)), F.struct(F.col(c).alias("v"))),
                                  F.when(F.array_contains("columns", F.lit(c)), F.col("seq"))).alias(f"_p_{c}"))
    latest = patches.groupBy(F.col("id").alias("_pid")).agg(*per_field)
    j = profiles.join(latest, F.col("id") == F.col("_pid"), "left")
    return j.select(*[F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v")).otherwise(F.col(c)).alias(c)
                      if c in editable else F.col(c) for c in profiles.columns])


def apply_retention(enquiries: DataFrame, as_of=DEFAULT_AS_OF, contact_months: int = 6,
                    order_years: int = 10) -> DataFrame:
    """Enquiries the privacy notice allows keeping at ``as_of``.

    ``enquiries`` has ``last_contact_at`` and ``ordered_at`` (null without
    an order).  Without an order an enquiry is kept until six months after
    the last contact; with one, the order record is kept ten years from the
    order.  Adds ``retain_until``.
    """
    at = ts_lit(as_of)
    until = F.when(F.col("ordered_at").isNotNull(),
                   F.col("ordered_at") + F.make_interval(F.lit(order_years)))
    until = F.coalesce(until, F.col("last_contact_at") + F.make_interval(F.lit(0), F.lit(contact_months)))
    return enquiries.withColumn("retain_until", until).where(F.col("retain_until") > at)

"""Loading raw deliveries into clean tables, and importing roster files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanboard.functions import empty_to_null, utrim
from scanboard.operators.admin import derived_id


def _split_known(facts: DataFrame, id_col: str, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by ``id_col`` (rows sharing it are copies) and split into
    rows of known cards and quarantined rows with a reason."""
    once = facts.dropDuplicates([id_col])
    known = profiles.select(F.col("id").alias("profile_id")).distinct()
    clean = once.join(known, "profile_id", "left_semi")
    rest = once.join(known, "profile_id", "left_anti")
    quarantine = rest.withColumn(
        "reason", F.when(F.col("profile_id").isNull(), F.lit("null_card")).otherwise(F.lit("unknown_card")))
    return clean, quarantine


def clean_scans(scans: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(clean, quarantine)``: one row per scan id; the source
    trimmed and lower-cased; ``scan_date`` the UTC date of the scan."""
    clean, quarantine = _split_known(scans, "scan_id", profiles)
    clean = clean.withColumns({"source": F.lower(F.trim("source")), "scan_date": F.to_date("scanned_at")})
    cols = ["scan_id", "profile_id", "scanned_at", "received_at", "source", "visitor_hash", "user_agent",
            "accept_language", "saved_lang", "scan_date"]
    return clean.select(*cols), quarantine


def clean_taps(taps: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(clean, quarantine)``: one row per tap id with a normalised channel."""
    clean, quarantine = _split_known(taps, "tap_id", profiles)
    clean = clean.withColumns({"channel": F.lower(F.trim("channel")), "tap_date": F.to_date("tapped_at")})
    return clean.select("tap_id", "profile_id", "tapped_at", "channel", "visitor_hash", "tap_date"), quarantine


def append_new(spark, clean: DataFrame, path: str, id_col: str, partition_col: str) -> DataFrame:
    """Append rows whose id the table at ``path`` does not hold yet, so a
    rerun or a restart adds no duplicate id.  Repeats are identical, so only
    the partitions that the new rows fall into are read."""
    from scanboard.session import path_exists

    new = clean
    if path_exists(spark, path):
        first, last = clean.agg(F.min(partition_col), F.max(partition_col)).first()
        same = F.col(partition_col).between(F.lit(first), F.lit(last)) | F.col(partition_col).isNull()
        have = spark.read.parquet(path).where(same).select(id_col)
        new = clean.join(have, id_col, "left_anti")
    new.write.mode("append").partitionBy(partition_col).parquet(path)
    return new


def shape_leads(leads: DataFrame, site_name: str = "Card Site") -> DataFrame:
    """Contact requests as clean enquiry records with a subject line."""
    name = empty_to_null(utrim("client_name"))
    subject = F.concat(F.lit(f"New enquiry from {site_name} ("), F.coalesce(name, F.lit("")), F.lit(")"))
    return leads.select(
        "id", "profile_id", "created_at", name.alias("client_name"),
        empty_to_null(utrim("client_phone")).alias("client_phone"),
        empty_to_null(F.lower(utrim("client_email"))).alias("client_email"),
        "client_message", subject.alias("subject"))


ROSTER_FIELDS = ["name", "title", "phone", "email", "viber", "whatsapp", "linkedin", "company_id"]


def import_roster(roster: DataFrame, accounts: DataFrame, profiles: DataFrame,
                  as_of=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply roster lines in (batch, row_no) order.  Returns ``(outcomes,
    new_accounts, new_profiles)``.

    Each person's login account is found by exact email or created once
    (its id derived from the email, so reruns agree); each card is inserted
    or updated by its trimmed, lower-cased slug, the last line winning.
    A second run over the result inserts nothing and creates no account.
    """
    lines = roster.dropDuplicates(["batch", "row_no"]).withColumn("slug", F.lower(F.trim("slug")))
    accepted = (F.coalesce(F.col("slug"), F.lit("")) != "") & (F.coalesce(F.trim("login_email"), F.lit("")) != "")
    lines = lines.withColumn("_ok", accepted)
    acc = accounts.select(F.col("email").alias("login_email"), F.col("id").alias("_acc_id")).dropDuplicates(["login_email"])
    lines = lines.join(acc, "login_email", "left")
    order = ["batch", "row_no"]
    existing = profiles.select(F.lower("id").alias("slug")).distinct().withColumn("_exists", F.lit(True))
    lines = lines.join(existing, "slug", "left")
    # The first accepted line per login email and per slug, as aggregates
    # (partial, map-side), so one email or slug on many lines is no hot spot.
    line_key = F.struct(*[F.col(c) for c in order])
    accepted_lines = lines.where("_ok")
    first_email = accepted_lines.groupBy("login_email").agg(F.min(line_key).alias("_fe"))
    first_slug = accepted_lines.groupBy("slug").agg(F.min(line_key).alias("_fs"))
    lines = lines.join(first_email, "login_email", "left").join(first_slug, "slug", "left")
    lines = lines.withColumns({
        "_first_email": F.col("_ok") & (line_key == F.col("_fe")),
        "_first_slug": F.col("_ok") & (line_key == F.col("_fs")),
        "_uid": F.coalesce(F.col("_acc_id"), derived_id("acct-", F.lit("roster"), F.col("login_email"))),
    })
    outcomes = lines.select(
        "batch", "row_no", "slug", "login_email",
        F.when(F.col("_ok"), F.col("_acc_id").isNull() & F.col("_first_email")).alias("account_is_new"),
        F.when(~F.col("_ok"), F.lit("rejected"))
        .when(F.col("_exists").isNull() & F.col("_first_slug"), F.lit("insert")).otherwise(F.lit("update")).alias("action"))
    ok = lines.where("_ok")
    created = ok.where(F.col("_acc_id").isNull() & F.col("_first_email")).select(
        F.col("_uid").alias("id"), F.col("login_email").alias("email"),
        F.lit(as_of).cast("timestamp").alias("created_at"), F.lit(as_of).cast("timestamp").alias("updated_at"))
    new_accounts = accounts.unionByName(created)
    last = ok.groupBy("slug").agg(F.max_by(F.struct(
        F.col("_uid").alias("user_id"), *[empty_to_null(F.col(c)).alias(c) for c in ROSTER_FIELDS]),
        F.struct(*[F.col(c) for c in order])).alias("_new"))
    cur = profiles.withColumn("_slug", F.lower("id"))
    # Cards whose id differs only in case from the slug are the same card.
    hit = cur.join(last, F.col("_slug") == F.col("slug"), "left")
    overwritten = ["user_id"] + ROSTER_FIELDS
    updated = hit.withColumns({c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c))
                               for c in overwritten}).select(*profiles.columns)
    fresh = last.join(cur.select("_slug"), F.col("slug") == F.col("_slug"), "left_anti")
    blank = {c: F.lit(None).cast(profiles.schema[c].dataType) for c in profiles.columns}
    blank.update({c: F.col(f"_new.{c}") for c in overwritten})
    blank.update({"id": F.col("slug"), "hours_enabled": F.lit(False), "share_enabled": F.lit(False),
                  "created_at": F.lit(as_of).cast("timestamp")})
    inserted = fresh.select(*[blank[c].alias(c) for c in profiles.columns])
    return outcomes, new_accounts, updated.unionByName(inserted)

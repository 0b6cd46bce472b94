"""Approximate and behavioural analytics: visitors, spread, heavy hitters,
sessions, duplicate leads and churn risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanboard import DEFAULT_AS_OF
from scanboard.functions import ts_lit, week_start
from scanboard.operators.common import gap_sessions
from scanboard.operators.engagement import scan_counts


def approx_unique_visitors(scans: DataFrame) -> DataFrame:
    """Distinct visitors per card and UTC week.

    Counted exactly with a two-level aggregation: distinct (card, week,
    visitor) triples first (partially aggregated, shuffled on all three, so
    a card with most of the traffic still spreads), then a count per card
    and week.  A register sketch such as HyperLogLog++ cannot promise 5%
    on small groups, where two visitors sharing a register already cost
    one count out of ten.
    """
    triples = (scans.where(F.col("profile_id").isNotNull() & F.col("visitor_hash").isNotNull())
               .select("profile_id", week_start("scanned_at").alias("week_start"), "visitor_hash")
               .distinct())
    return (triples.groupBy("profile_id", "week_start")
            .agg(F.count(F.lit(1)).cast("double").alias("visitors")))


def approx_scan_percentiles(profiles: DataFrame, scans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per company: cards, and approximate 50th, 90th and 99th percentiles
    of lifetime scans per card (idle cards count 0)."""
    counts = scan_counts(scans).withColumnRenamed("profile_id", "_pid")
    cards = (profiles.where(F.col("company_id").isNotNull()).select("id", "company_id")
             .join(counts, F.col("id") == F.col("_pid"), "left").fillna(0, subset=["scans"]))
    pct = F.percentile_approx("scans", [0.5, 0.9, 0.99], accuracy)
    out = cards.groupBy("company_id").agg(F.count(F.lit(1)).alias("cards"), pct.alias("_p"))
    return out.select("company_id", "cards", *[F.col("_p")[i].cast("bigint").alias(n)
                                               for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_cards(scans: DataFrame, share: float = 0.0075) -> DataFrame:
    """Cards holding at least ``share`` of all scans.

    Counts are exact: one aggregation with map-side combining, the cheapest
    single pass there is on Spark, and exact counts meet any error bound.
    The default threshold sits between the 0.5% that must be left out and
    the 1% that must be reported.
    """
    from scanboard.session import shared_dir

    shared_dir(scans.sparkSession)
    # One pass over the scans: the per-card counts (one row per card) are
    # written once and read for both the total and the report.
    per_card = scan_counts(scans).checkpoint()
    total = per_card.agg(F.sum("scans").alias("n")).collect()[0]["n"] or 0
    return (per_card.where(F.col("scans") >= F.lit(share * total))
            .select("profile_id", "scans", (F.col("scans") / F.lit(float(total) if total else None)).alias("share")))


SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def visitor_sessions(scans: DataFrame, taps: DataFrame) -> DataFrame:
    """Each visitor's scans and taps grouped into sessions split by more
    than 30 idle minutes (exactly 30 minutes continues the session).

    Sessions are numbered by a distributed gap scan (a visitor with a third
    of all events still spreads over many tasks), then aggregated per
    session with map-side combining.
    """
    s = (scans.where(F.col("visitor_hash").isNotNull()).dropDuplicates(["scan_id"])
         .select("visitor_hash", F.col("scanned_at").alias("ts"), "profile_id", F.lit(1).alias("is_scan"),
                 F.col("scan_id").alias("eid")))
    t = (taps.where(F.col("visitor_hash").isNotNull()).dropDuplicates(["tap_id"])
         .select("visitor_hash", F.col("tapped_at").alias("ts"), "profile_id", F.lit(0).alias("is_scan"),
                 F.col("tap_id").alias("eid")))
    ev = gap_sessions(s.unionByName(t), ["visitor_hash"], "ts", ["is_scan", "eid"], SESSION_GAP_MICROS)
    return (ev.groupBy("visitor_hash", "session_no")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.sum("is_scan").cast("bigint").alias("scans"), F.sum(1 - F.col("is_scan")).cast("bigint").alias("taps"),
                 F.count_distinct("profile_id").alias("cards"))
            .drop("session_no"))


LEAD_CONTENT = ["profile_id", "client_name", "client_phone", "client_email", "client_message"]


def duplicate_leads(leads: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Leads repeating an earlier lead's card and content within a minute.

    Leads with equal content (nulls equal) are ordered by time and id; a
    lead more than ``window_seconds`` after the previous one starts a new
    chain (a distributed gap scan, so one content repeated very often is
    no hot spot).  Every lead after the first of its chain is reported with
    the chain's first id.
    """
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in LEAD_CONTENT])), 256)
    ld = leads.select("id", "created_at", content.alias("_k"))
    ld = gap_sessions(ld, ["_k"], "created_at", ["id"], window_seconds * 1_000_000, name="_chain")
    firsts = ld.where("_new = 1").select("_k", "_chain", F.col("id").alias("original_id"))
    return (ld.where("_new = 0").join(firsts, ["_k", "_chain"])
            .select(F.col("id").alias("lead_id"), "original_id"))


def churn_features(subs: DataFrame, profiles: DataFrame, scans: DataFrame, leads: DataFrame, taps: DataFrame,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per subscription: its terms and its company's engagement up to ``as_of``."""
    from scanboard.operators.engagement import lead_counts

    at = ts_lit(as_of)
    cards = profiles.where(F.col("company_id").isNotNull()).select(F.col("id").alias("profile_id"), "company_id")
    s_all = scan_counts(scans.where(F.col("scanned_at") <= at), name="scans")
    l_all = lead_counts(leads.where(F.col("created_at") <= at), name="leads")
    t_all = (taps.where((F.col("tapped_at") <= at) & F.col("profile_id").isNotNull())
             .groupBy("profile_id").agg(F.count_distinct("tap_id").alias("taps")))
    per_card = cards.join(s_all, "profile_id", "left").join(l_all, "profile_id", "left").join(t_all, "profile_id", "left")
    company = per_card.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("cards"), F.sum(F.coalesce("scans", F.lit(0))).alias("scans"),
        F.sum(F.coalesce("leads", F.lit(0))).alias("leads"), F.sum(F.coalesce("taps", F.lit(0))).alias("taps"))
    f = subs.join(company, "company_id", "left").fillna(0, subset=["cards", "scans", "leads", "taps"])
    tenure_days = (F.unix_micros("current_period_end") - F.unix_micros("created_at")) / 86_400_000_000.0
    return f.select(
        "id", "company_id", "status", "current_period_end",
        F.log1p(F.col("cards").cast("double")).alias("f_cards"),
        F.log1p(F.col("scans").cast("double")).alias("f_scans"),
        F.log1p(F.col("leads").cast("double")).alias("f_leads"),
        F.log1p(F.col("taps").cast("double")).alias("f_taps"),
        (F.col("seats").cast("double")).alias("f_seats"),
        F.log1p(F.col("price_cents").cast("double")).alias("f_price"),
        (F.col("interval") == "year").cast("double").alias("f_yearly"),
        F.col("trial_end").isNotNull().cast("double").alias("f_trial"),
        F.col("provider_subscription_id").isNull().cast("double").alias("f_manual"),
        F.coalesce(tenure_days, F.lit(0.0)).alias("f_tenure"),
        F.when(F.col("cards") > 0, F.col("cards") / F.col("seats")).otherwise(F.lit(0.0)).alias("f_util"),
    )


FEATURES = ["f_cards", "f_scans", "f_leads", "f_taps", "f_seats", "f_price", "f_yearly", "f_trial", "f_manual",
            "f_tenure", "f_util"]


def churn_risk(subs: DataFrame, profiles: DataFrame, scans: DataFrame, leads: DataFrame, taps: DataFrame,
               as_of=DEFAULT_AS_OF, seed: int = 7) -> tuple[DataFrame, object]:
    """Score current subscriptions' risk of cancellation.

    A logistic regression (Spark ML, trained across the cluster) learns
    from subscriptions not active at ``as_of`` (label: canceled) using
    terms and company engagement only; status never enters the features.
    Returns ``(scores, model)``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    at = ts_lit(as_of)
    feats = churn_features(subs, profiles, scans, leads, taps, as_of)
    active = (F.col("status") == "active") & (F.col("current_period_end") > at)
    train = feats.where(~active).withColumn("label", (F.col("status") == "canceled").cast("double"))
    score = feats.where(active)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])
    model = pipe.fit(train)
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(score).select("id", "company_id", vector_to_array("probability")[1].alias("churn_score"))
    return scored, model


def churn_holdout_auc(subs: DataFrame, profiles: DataFrame, scans: DataFrame, leads: DataFrame, taps: DataFrame,
                      as_of=DEFAULT_AS_OF, holdout_share: float = 0.3) -> float:
    """Area under the ROC curve of the churn model on training rows held
    out by subscription id (a hash split, so it is the same on every run)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    at = ts_lit(as_of)
    feats = churn_features(subs, profiles, scans, leads, taps, as_of)
    active = (F.col("status") == "active") & (F.col("current_period_end") > at)
    rows = feats.where(~active).withColumn("label", (F.col("status") == "canceled").cast("double"))
    bucket = (F.xxhash64("id") % 1000 + 1000) % 1000
    held = rows.where(bucket < int(holdout_share * 1000))
    fit_rows = rows.where(bucket >= int(holdout_share * 1000))
    # Fit on the remaining rows only: the held-out ones are relabelled as
    # if current, so the model never sees them.
    fit_subs = subs.join(held.select("id"), "id", "left_anti")
    _, model = churn_risk(fit_subs, profiles, scans, leads, taps, as_of)
    scored = model.transform(held)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(scored))

"""Engagement analytics: scans, taps, saves and leads per card, week and company.

Facts are always aggregated per card before they meet the card table.
Partial (map-side) aggregation absorbs the very popular cards, so a card
holding a tenth of all scans never lands in one task, and counts of
different facts never multiply one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanboard import DEFAULT_AS_OF
from scanboard.functions import form_encode, iso_weekday, local_ts, ts_lit, week_start
from scanboard.operators.common import latest_before, row_number_by

SAVE_CHANNEL = "save_contact"


def _since(df: DataFrame, ts: str, as_of, days: int | None, bounded: bool = False) -> DataFrame:
    if days is None:
        return df
    at = ts_lit(as_of)
    cond = F.col(ts) >= at - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))
    if bounded:
        cond = cond & (F.col(ts) < at)
    return df.where(cond)


def scan_counts(scans: DataFrame, as_of=DEFAULT_AS_OF, days: int | None = None, bounded: bool = False,
                name: str = "scans") -> DataFrame:
    """Distinct scan ids per card, optionally over the trailing ``days``.

    Repeated deliveries share a scan id, so they count once.
    """
    facts = _since(scans.select("profile_id", "scan_id", "scanned_at"), "scanned_at", as_of, days, bounded)
    return (facts.where(F.col("profile_id").isNotNull())
            .groupBy("profile_id").agg(F.count_distinct("scan_id").alias(name)))


def lead_counts(leads: DataFrame, as_of=DEFAULT_AS_OF, days: int | None = None, bounded: bool = False,
                name: str = "leads") -> DataFrame:
    """Leads per card (each lead row once; double submissions count twice)."""
    facts = _since(leads.select("profile_id", "id", "created_at"), "created_at", as_of, days, bounded)
    return (facts.where(F.col("profile_id").isNotNull())
            .groupBy("profile_id").agg(F.count("id").alias(name)))


def _attach(cards: DataFrame, counts: DataFrame, *cols: str) -> DataFrame:
    """Left-join per-card counts on the exact card id, zero-filling idle cards."""
    out = cards.join(counts.withColumnRenamed("profile_id", "_pid"), F.col("profile_id") == F.col("_pid"), "left")
    out = out.drop("_pid")
    return out.fillna(0, subset=list(cols))


def reportable_profiles(profiles: DataFrame) -> DataFrame:
    """Cards whose owner email is neither null nor empty (not trimmed)."""
    return profiles.where(F.col("email").isNotNull() & (F.col("email") != ""))


def weekly_stats(profiles: DataFrame, scans: DataFrame, leads: DataFrame, as_of=DEFAULT_AS_OF,
                 days: int = 7, bounded: bool = False) -> DataFrame:
    """The weekly engagement report.

    One row per card with an owner email: scans (distinct) and leads of the
    trailing ``days``.  The window starts ``as_of - days`` inclusive and by
    default has no upper bound, so rows dated after ``as_of`` count;
    ``bounded=True`` stops at ``as_of`` (for backfills).
    """
    cards = reportable_profiles(profiles).select(F.col("id").alias("profile_id"), "name", "email")
    out = _attach(cards, scan_counts(scans, as_of, days, bounded), "scans")
    out = _attach(out, lead_counts(leads, as_of, days, bounded), "leads")
    return out.select("profile_id", "name", "email", "scans", "leads")


def digest_recipients(stats: DataFrame) -> DataFrame:
    """Cards with some activity and an email: those that get a digest."""
    return stats.where((F.coalesce("scans", F.lit(0)) + F.coalesce("leads", F.lit(0)) > 0)
                       & F.col("email").isNotNull() & (F.col("email") != ""))


def digest_outbox(stats: DataFrame, preview: bool = False) -> DataFrame:
    """One delivery row per digest, with its form-encoded request body.

    ``preview=True`` returns every report row, unfiltered.
    """
    rows = stats if preview else digest_recipients(stats)
    name = F.coalesce(F.col("name"), F.lit(""))
    scans = F.coalesce("scans", F.lit(0)).cast("bigint")
    leads = F.coalesce("leads", F.lit(0)).cast("bigint")
    body = F.concat(
        F.lit("owner_email="), form_encode(F.col("email")),
        F.lit("&name="), form_encode(name),
        F.lit("&scans="), scans.cast("string"),
        F.lit("&leads="), leads.cast("string"),
    )
    return rows.select("profile_id", F.col("email").alias("owner_email"), name.alias("name"),
                       scans.alias("scans"), leads.alias("leads"), body.alias("body"))


def digest_summary(stats: DataFrame, receipts: DataFrame | None = None) -> DataFrame:
    """Counters of a digest run: cards considered, digests queued, skipped.

    With delivery ``receipts (profile_id, delivered)`` it also counts sent
    and failed digests from them (a queued digest without a receipt is
    neither).
    """
    queued = ((F.coalesce("scans", F.lit(0)) + F.coalesce("leads", F.lit(0)) > 0)
              & F.col("email").isNotNull() & (F.col("email") != ""))
    base = (stats.agg(F.count(F.lit(1)).alias("profiles"), F.count_if(queued).alias("queued"))
            .select("profiles", "queued", (F.col("profiles") - F.col("queued")).alias("skipped")))
    if receipts is None:
        return base
    r = receipts.groupBy(F.col("profile_id").alias("_rid")).agg(F.max(F.col("delivered").cast("int")).alias("_ok"))
    joined = stats.join(r, F.col("profile_id") == F.col("_rid"), "left")
    return joined.agg(
        F.count(F.lit(1)).alias("profiles"), F.count_if(queued).alias("queued"),
        (F.count(F.lit(1)) - F.count_if(queued)).alias("skipped"),
        F.count_if(queued & (F.col("_ok") == 1)).alias("sent"),
        F.count_if(queued & (F.col("_ok") == 0)).alias("failed"))


WEEK = 7 * 86_400


def digest_deliveries(profiles: DataFrame, scans: DataFrame, leads: DataFrame, receipts: DataFrame) -> DataFrame:
    """How each digest run in ``receipts`` went, for all runs in one pass over the facts.

    A card gets a digest if it had a scan or lead in the seven days before
    the run that had arrived by then.  So a fact concerns the runs between
    its arrival and seven days after it happened; facts meet runs by week
    and no fact is compared with all runs.  The few runs are sent to the
    facts: dealt out by week, all facts of a week would meet in one task.  A
    digest counts as ``sent`` if any of its receipts says so, hence a retry
    counts once; ``stray`` receipts belong to no digest.
    """
    cards = reportable_profiles(profiles).select(F.col("id").alias("profile_id"))
    runs = receipts.select("run_at").distinct()
    facts = (scans.select("profile_id", F.col("scanned_at").alias("at"), F.col("received_at").alias("arrived"))
             .unionByName(leads.select("profile_id", F.col("created_at").alias("at"), F.col("created_at").alias("arrived"))))
    last = F.col("at") + F.expr("interval 7 days")
    week = F.explode(F.sequence(F.floor(F.unix_seconds("arrived") / WEEK), F.floor(F.unix_seconds(last) / WEEK)))
    facts = (facts.where(F.col("profile_id").isNotNull() & (F.col("arrived") < last))
             .select("profile_id", "arrived", last.alias("last"), week.alias("week")))
    digests = (facts.join(F.broadcast(runs.withColumn("week", F.floor(F.unix_seconds("run_at") / WEEK))), "week")
               .where((F.col("arrived") < F.col("run_at")) & (F.col("run_at") <= F.col("last")))
               .select("run_at", "profile_id").distinct().join(cards, "profile_id", "left_semi").withColumn("queued", F.lit(True)))
    answers = receipts.groupBy("run_at", "profile_id").agg(F.bool_or("delivered").alias("delivered"), F.count(F.lit(1)).alias("receipts"))
    counted = (digests.join(answers, ["run_at", "profile_id"], "full_outer").groupBy("run_at").agg(
        F.count("queued").alias("queued"), F.count_if(F.col("queued") & F.col("delivered")).alias("sent"),
        F.count_if(F.col("queued") & ~F.col("delivered")).alias("failed"),
        F.count_if(F.col("queued") & F.col("delivered").isNull()).alias("unanswered"),
        F.coalesce(F.sum(F.when(F.col("queued").isNull(), F.col("receipts"))), F.lit(0)).alias("stray")))
    every = cards.agg(F.count(F.lit(1))).scalar()
    return counted.withColumn("profiles", every).select(
        "run_at", "profiles", "queued", (F.col("profiles") - F.col("queued")).alias("skipped"), "sent", "failed", "unanswered", "stray")


def card_totals(profiles: DataFrame, scans: DataFrame, leads: DataFrame) -> DataFrame:
    """Lifetime scans, saves (stored counter, null as 0) and leads of every card."""
    cards = profiles.select(F.col("id").alias("profile_id"), "company_id", "name", "title", "avatar_url",
                            F.coalesce("saves_count", F.lit(0)).cast("bigint").alias("saves"))
    out = _attach(cards, scan_counts(scans), "scans")
    return _attach(out, lead_counts(leads), "leads")


def card_overview(profiles: DataFrame, scans: DataFrame, leads: DataFrame) -> DataFrame:
    """Lifetime totals per card and the conversion of scans into leads."""
    t = card_totals(profiles, scans, leads)
    conversion = F.when(F.col("scans") > 0, F.col("leads").cast("double") / F.col("scans"))
    return t.select("profile_id", "scans", "saves", "leads", conversion.alias("conversion"))


def team_kpis(profiles: DataFrame, scans: DataFrame, leads: DataFrame) -> DataFrame:
    """Company totals of cards, scans, saves and leads (not gated)."""
    t = card_totals(profiles.where(F.col("company_id").isNotNull()), scans, leads)
    return (t.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("cards"), F.sum("scans").alias("scans"),
                 F.sum("saves").alias("saves"), F.sum("leads").alias("leads")))


def leaderboard(profiles: DataFrame, leads: DataFrame, k: int | None = None) -> DataFrame:
    """Cards of each company ranked by lifetime leads; ties share a rank.

    A card's rank is 1 plus the number of cards of its company with
    strictly more leads.  That comes from a small table of card counts per
    (company, lead count) with a running sum, joined back on both keys, so
    no task ever has to sort a whole company.  ``k`` keeps ranks up to k
    (a top-k report; ties at the boundary are all kept).
    """
    from pyspark.sql import Window

    cards = profiles.where(F.col("company_id").isNotNull()).select(F.col("id").alias("profile_id"), "company_id")
    t = _attach(cards, lead_counts(leads), "leads")
    levels = t.groupBy("company_id", "leads").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy("company_id").orderBy(F.desc("leads")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("rank", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int"))
    if k is not None:
        levels = levels.where(F.col("rank") <= k)
    return t.join(levels.select("company_id", "leads", "rank"), ["company_id", "leads"]).select(
        "company_id", "profile_id", "leads", "rank")


def daily_scans(profiles: DataFrame, scans: DataFrame, as_of=DEFAULT_AS_OF, days: int = 5,
                tz: str = "Europe/Sofia") -> DataFrame:
    """Scans per card per local day for the ``days`` days ending on the local
    day of ``as_of``, zero-filled (scans after ``as_of`` on that day count)."""
    last_day = F.to_date(local_ts(ts_lit(as_of), tz))
    day_range = F.sequence(F.date_sub(last_day, days - 1), last_day)
    scan_day = F.to_date(local_ts("scanned_at", tz))
    # Plain bounds on the stored time, a day wider than any time zone needs, reach the scan.
    near = F.col("scanned_at").between(F.date_sub(last_day, days).cast("timestamp"), F.date_add(last_day, 2).cast("timestamp"))
    counts = (scans.where(F.col("profile_id").isNotNull() & near)
              .select("profile_id", "scan_id", scan_day.alias("day"))
              .where((F.col("day") >= F.date_sub(last_day, days - 1)) & (F.col("day") <= last_day))
              .groupBy("profile_id", "day").agg(F.count_distinct("scan_id").alias("scans")))
    grid = profiles.select(F.col("id").alias("profile_id"), F.explode(day_range).alias("day"))
    out = grid.join(counts, ["profile_id", "day"], "left").fillna(0, subset=["scans"])
    return out.select("profile_id", "day", "scans")


def normalized_channel(c="channel"):
    return F.lower(F.trim(F.col(c)))


def click_breakdown(taps: DataFrame) -> DataFrame:
    """All-time distinct taps per card and normalised channel."""
    return (taps.where(F.col("profile_id").isNotNull())
            .select("profile_id", normalized_channel().alias("channel"), "tap_id")
            .groupBy("profile_id", "channel").agg(F.count_distinct("tap_id").alias("taps")))


def accumulate_saves(profiles: DataFrame, taps: DataFrame) -> DataFrame:
    """Stored save counters plus the contact downloads in the tap log.

    Returns every card with ``new_saves`` and the updated ``saves_count``;
    ``apply_saves`` turns it into a new card table.
    """
    saves = (taps.where(F.col("profile_id").isNotNull() & (normalized_channel() == SAVE_CHANNEL))
             .groupBy("profile_id").agg(F.count_distinct("tap_id").alias("new_saves")))
    cards = profiles.select(F.col("id").alias("profile_id"), "saves_count")
    out = _attach(cards, saves, "new_saves")
    return out.select("profile_id", "new_saves",
                      (F.coalesce("saves_count", F.lit(0)) + F.col("new_saves")).alias("saves_count"))


def apply_saves(profiles: DataFrame, accumulated: DataFrame) -> DataFrame:
    upd = accumulated.select(F.col("profile_id").alias("_pid"), F.col("saves_count").alias("_sc"))
    out = profiles.join(upd, F.col("id") == F.col("_pid"), "left")
    return out.withColumn("saves_count", F.coalesce("_sc", "saves_count")).select(*profiles.columns)


def _company_facts(profiles: DataFrame, facts: DataFrame) -> DataFrame:
    """Attach each fact to its card's company (exact id), dropping the rest.

    The card side is one row per card, bounded by the card table rather
    than the facts, and the join is on the card id.
    """
    cards = profiles.where(F.col("company_id").isNotNull()).select(F.col("id").alias("profile_id"), "company_id")
    return facts.join(cards, "profile_id", "inner")


def conversion_funnel(profiles: DataFrame, scans: DataFrame, taps: DataFrame, leads: DataFrame) -> DataFrame:
    """Per company and UTC week (starting Monday): scans, taps, contact
    downloads and leads of its cards, each counted by its own event time."""
    s = (scans.select("profile_id", week_start("scanned_at").alias("week_start"), "scan_id")
         .groupBy("profile_id", "week_start").agg(F.count_distinct("scan_id").alias("scans")))
    t = (taps.select("profile_id", week_start("tapped_at").alias("week_start"), "tap_id",
                     normalized_channel().alias("channel"))
         .groupBy("profile_id", "week_start")
         .agg(F.count_distinct("tap_id").alias("taps"),
              F.count_distinct(F.when(F.col("channel") == SAVE_CHANNEL, F.col("tap_id"))).alias("saves")))
    ld = (leads.select("profile_id", week_start("created_at").alias("week_start"), "id")
          .groupBy("profile_id", "week_start").agg(F.count("id").alias("leads")))
    zero = F.lit(0).cast("bigint")
    per_card = (s.select("profile_id", "week_start", "scans", zero.alias("taps"), zero.alias("saves"), zero.alias("leads"))
                .unionByName(t.select("profile_id", "week_start", zero.alias("scans"), "taps", "saves", zero.alias("leads")))
                .unionByName(ld.select("profile_id", "week_start", zero.alias("scans"), zero.alias("taps"), zero.alias("saves"), "leads")))
    out = _company_facts(profiles, per_card.where(F.col("profile_id").isNotNull()))
    return (out.groupBy("company_id", "week_start")
            .agg(*(F.sum(c).cast("bigint").alias(c) for c in ("scans", "taps", "saves", "leads"))))


def scan_heatmap(profiles: DataFrame, scans: DataFrame, tz: str = "Europe/Sofia") -> DataFrame:
    """Scans per company by local weekday (1 Monday to 7 Sunday) and hour.

    Counted per card first (a scan id belongs to one card), so the join to
    companies sees at most 168 rows per card.
    """
    local = local_ts("scanned_at", tz)
    per_card = (scans.where(F.col("profile_id").isNotNull())
                .select("profile_id", "scan_id", iso_weekday(local).alias("weekday"), F.hour(local).alias("hour"))
                .groupBy("profile_id", "weekday", "hour").agg(F.count_distinct("scan_id").alias("scans")))
    out = _company_facts(profiles, per_card)
    return (out.groupBy("company_id", "weekday", "hour").agg(F.sum("scans").cast("bigint").alias("scans"))
            .select("company_id", F.col("weekday").cast("int"), F.col("hour").cast("int"), "scans"))


def team_summary(admins: DataFrame, subs: DataFrame, profiles: DataFrame, scans: DataFrame, leads: DataFrame,
                 as_of=DEFAULT_AS_OF, gated: bool = True) -> DataFrame:
    """The company portal for every admin at once.

    One row per admin of an entitled company (every admin when
    ``gated=False``) and per card of that company, with lifetime counts.
    The per-card rows and their position (name ascending in binary order,
    nulls last, ties by id) are computed once per company; admins are
    joined last, so company totals never multiply by the number of admins.
    """
    from scanboard.operators.access import entitled_admins

    viewers = entitled_admins(admins, subs, as_of) if gated else admins
    viewers = viewers.select(F.col("user_id").alias("viewer_id"), "company_id")
    members = (profiles.where(F.col("company_id").isNotNull())
               .join(viewers.select("company_id").distinct(), "company_id", "left_semi"))
    # Positions depend on names only, so they are computed on a light
    # projection; the lifetime counts join them by card id.
    order = members.select("company_id", F.col("id").alias("profile_id"), "name")
    order = row_number_by(order, ["company_id"], [F.asc_nulls_last("name"), F.asc("profile_id")])
    totals = card_totals(members, scans, leads).drop("company_id", "name")
    cards = order.join(totals, "profile_id", "inner")
    return viewers.join(cards, "company_id", "inner").select(
        "viewer_id", "company_id", "profile_id", "name", "title", "avatar_url", "scans", "saves", "leads", "position")


def employee_leads(admins: DataFrame, subs: DataFrame, profiles: DataFrame, leads: DataFrame,
                   as_of=DEFAULT_AS_OF, gated: bool = True) -> DataFrame:
    """The portal's lead drill-down for every admin: the leads of each card
    of their company, newest first (ties by lead id), matched exactly by id."""
    from scanboard.operators.access import entitled_admins

    viewers = entitled_admins(admins, subs, as_of) if gated else admins
    viewers = viewers.select(F.col("user_id").alias("viewer_id"), "company_id")
    cards = (profiles.where(F.col("company_id").isNotNull()).select(F.col("id").alias("profile_id"), "company_id")
             .join(viewers.select("company_id").distinct(), "company_id", "left_semi"))
    card_leads = leads.select("profile_id", F.col("id").alias("lead_id"), "created_at", "client_name", "client_phone") \
        .join(cards, "profile_id", "inner")
    card_leads = row_number_by(card_leads, ["profile_id"], [F.desc("created_at"), F.asc("lead_id")])
    return viewers.join(card_leads, "company_id", "inner").select(
        "viewer_id", "profile_id", "lead_id", "created_at", "client_name", "client_phone", "position")


DAY_MICROS = 86_400_000_000


def lead_response_times(leads: DataFrame, profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Time from each lead to the card owner's next portal request, per card with leads.

    Returns ``leads``, ``answered`` and the mean, exact median and largest
    number of seconds of the answered ones.
    """
    owners = profiles.select(F.col("id").alias("profile_id"), F.col("user_id").alias("owner"))
    # Time runs backwards here: the next request is the latest one before.
    asked = leads.select("profile_id", "id", (-F.unix_micros("created_at")).alias("at")).join(owners, "profile_id")
    calls = requests.where("caller_id is not null").select(
        F.col("caller_id").alias("owner"), (-F.unix_micros("requested_at")).alias("at"), F.lit(True).alias("call"))
    found = latest_before(asked, calls, ["owner"], "at", "call", DAY_MICROS, "answer")
    times = found.select("profile_id", "id", (F.col("at") - F.col("answer.at")).alias("micros"))
    answered = row_number_by(times.where("micros is not null"), ["profile_id"], [F.col("micros"), F.col("id")], "place")
    counts = times.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("leads"), F.count("micros").alias("answered"), (F.avg("micros") / 1e6).alias("mean_seconds"),
        (F.max("micros") / 1e6).alias("max_seconds"))
    middle = (answered.join(counts.select("profile_id", "answered"), "profile_id")
              .where(F.abs(2 * F.col("place") - F.col("answered") - 1) <= 1)
              .groupBy("profile_id").agg((F.avg("micros") / 1e6).alias("median_seconds")))
    return counts.join(middle, "profile_id", "left").select(
        "profile_id", "leads", "answered", "mean_seconds", "median_seconds", "max_seconds")

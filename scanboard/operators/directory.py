"""The operators' directory: companies, roles, managers and pick lists,
manager chains and probable duplicate cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanboard.operators.common import desc_ts, first_by, row_number_by
from scanboard.operators.graph import connected_components, follow_links


def newest_first():
    """Cards newest first: created_at descending with nulls first, ties by id."""
    return [desc_ts("created_at", nulls_first=True), F.col("id")]


def company_directory(profiles: DataFrame) -> DataFrame:
    """Every company with a label named after its newest boss (else its
    newest card): the card's company, or its name when that is empty,
    then `` · `` and the first 8 characters of the company id."""
    cards = profiles.where(F.col("company_id").isNotNull())
    is_boss = F.coalesce(F.col("is_boss"), F.lit(False))
    order = [~is_boss] + newest_first()
    rep = first_by(cards, ["company_id"], order, ["id", "company", "name"])
    shown = F.when(F.coalesce(F.col("company"), F.lit("")) != "", F.col("company")).otherwise(
        F.coalesce(F.col("name"), F.lit("null")))
    label = F.concat(shown, F.lit(" · "), F.substring("company_id", 1, 8))
    return rep.select("company_id", F.col("id").alias("representative_id"), label.alias("label"))


def _positions(profiles: DataFrame) -> DataFrame:
    """Each card's 1-based position in newest-first order.

    A global ordering: range-partitioned by the sort key, so no single
    task holds every card.
    """
    return row_number_by(profiles, [], [F.desc_nulls_first("created_at"), F.asc("id")])


def manager_cards(profiles: DataFrame) -> DataFrame:
    """Per account, its newest card: the card that speaks for it as a manager."""
    return first_by(profiles.where(F.col("user_id").isNotNull()), ["user_id"], newest_first(), ["id", "name"]) \
        .select(F.col("user_id").alias("_mgr_user"), F.col("id").alias("_mgr_card"), F.col("name").alias("_mgr_name"))


def profile_directory(profiles: DataFrame) -> DataFrame:
    """Each card's role and the name of its manager."""
    mgr = manager_cards(profiles)
    cards = profiles.select("id", "name", "is_boss", "parent_boss_id", "created_at")
    out = cards.join(mgr, F.col("parent_boss_id") == F.col("_mgr_user"), "left")
    no_link = F.col("parent_boss_id").isNull() | (F.col("parent_boss_id") == "")
    state = F.when(no_link, F.lit("none")).when(F.col("_mgr_user").isNull(), F.lit("unknown")).otherwise(F.lit("found"))
    out = _positions(out)
    return out.select(F.col("id").alias("profile_id"), "name",
                      F.when(F.coalesce("is_boss", F.lit(False)), F.lit("boss")).otherwise(F.lit("employee")).alias("role"),
                      state.alias("manager_state"),
                      F.when(state == "found", F.col("_mgr_name")).alias("manager_name"), "position")


def assignment_lists(profiles: DataFrame) -> DataFrame:
    """The two pick lists: all cards, and boss cards keyed by their account."""
    name = F.coalesce(F.col("name"), F.lit("null"))
    cards = _positions(profiles).select(
        F.lit("cards").alias("list"), "position", F.col("id").alias("value"),
        F.concat(name, F.lit(" ("), F.col("id"), F.lit(")"),
                 F.when(F.col("company_id").isNotNull(), F.lit(" ✓")).otherwise(F.lit(" — без фирма"))).alias("label"))
    bosses = _positions(profiles.where(F.coalesce("is_boss", F.lit(False)))).select(
        F.lit("bosses").alias("list"), "position", F.col("user_id").alias("value"),
        F.concat(name, F.lit(" (Шеф)")).alias("label"))
    return cards.unionByName(bosses).select("list", F.col("position").cast("int"), "value", "label")


def manager_chains(profiles: DataFrame) -> DataFrame:
    """Follow manager links upward from every card.

    Returns ``profile_id``, ``depth`` (manager cards reached), ``top_user_id``
    (owner of the last one) and why the walk ended: ``root`` (no link),
    ``dangling`` (a link to no card) or ``cycle`` (the next card's owner was
    visited before).

    All walks use an account's newest card, so they are steps in one graph
    of accounts, followed by doubling: a chain of a thousand managers takes
    ten rounds.  An account's older cards can have another manager; if their
    walk comes back to that account, it ends there.
    """
    mgr = manager_cards(profiles).select(F.col("_mgr_user").alias("node"), F.col("_mgr_card").alias("card"))
    cards = profiles.select(F.col("id").alias("profile_id"), "user_id", F.nullif("parent_boss_id", F.lit("")).alias("link"))
    known = mgr.select(F.col("node").alias("next"))
    cards = cards.join(known, F.col("link") == F.col("next"), "left").checkpoint()
    links = mgr.join(cards, F.col("card") == F.col("profile_id")).select("node", "next", "link").checkpoint()
    walks, lift = follow_links(links.select("node", "next"))
    ends = walks.join(links.select(F.col("node").alias("last"), "link"), "last").select(
        "node", "last", "steps", "circle", "on_circle", "to_circle", "place", "round",
        F.when(F.col("circle").isNotNull(), "cycle").when(F.col("link").isNull(), "root").otherwise("dangling").alias("end")).checkpoint()

    newest = cards.join(mgr.select(F.col("card").alias("profile_id"), "node"), "profile_id")
    done = newest.join(ends, "node").select("profile_id", "steps", F.col("last").alias("top_user_id"), "end")
    older = cards.join(mgr.select(F.col("card").alias("profile_id")), "profile_id", "left_anti")
    own = ends.select(F.col("node").alias("user_id"), *[F.col(c).alias(f"own_{c}") for c in ("last", "steps", "circle", "on_circle", "to_circle", "place")])
    older = older.join(ends.withColumnRenamed("node", "next"), "next", "left").join(own, "user_id", "left")
    # How far the card's own account would be above its manager, if it is there at all.
    same_circle = F.col("circle") == F.col("own_circle")
    far = (F.when(F.col("next") == F.col("user_id"), 0)
           .when(F.col("circle").isNull() & F.col("own_circle").isNull() & (F.col("last") == F.col("own_last")), F.col("steps") - F.col("own_steps"))
           .when(same_circle & (F.col("own_to_circle") == 0), F.col("to_circle") + F.pmod(F.col("place") - F.col("own_place"), F.col("round")))
           .when(same_circle & (F.col("on_circle") == F.col("own_on_circle")), F.col("to_circle") - F.col("own_to_circle")))
    older = older.withColumn("far", far).checkpoint()
    asked = older.where("far > 0").select("profile_id", "user_id", F.col("next").alias("at"), (F.col("far") - 1).alias("left"))
    back = (lift(asked).join(links.select(F.col("node").alias("at"), F.col("next").alias("above")), "at").where("above = user_id")
            .select("profile_id", F.col("at").alias("before")))
    older = older.join(back, "profile_id", "left")
    returns = F.coalesce(F.col("next") == F.col("user_id"), F.lit(False)) | F.col("before").isNotNull()
    older = older.select("profile_id",
                         F.when(returns, F.col("far")).when(F.col("next").isNull(), 0).otherwise(F.col("steps") + 1).alias("steps"),
                         F.when(returns, F.coalesce("before", "user_id")).otherwise(F.coalesce("last", "user_id")).alias("top_user_id"),
                         F.when(returns, "cycle").when(F.col("link").isNull(), "root").when(F.col("next").isNull(), "dangling")
                         .otherwise(F.col("end")).alias("end"))
    return done.unionByName(older).select("profile_id", F.col("steps").cast("int").alias("depth"), "top_user_id", "end")


def duplicate_card_groups(profiles: DataFrame) -> DataFrame:
    """Groups of cards linked, transitively, by a shared email (trimmed,
    lower-cased, non-empty) or phone (digits only, at least 8)."""
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace(F.coalesce("phone", F.lit("")), "[^0-9]", "")
    keys = (profiles.select(F.col("id").alias("src"), F.concat(F.lit("e:"), email).alias("dst"))
            .where(F.coalesce(email, F.lit("")) != "")
            .unionByName(profiles.select(F.col("id").alias("src"), F.concat(F.lit("p:"), phone).alias("dst"))
                         .where(F.length(phone) >= 8)))
    # Card ids sort before key nodes only by accident; label by card ids alone.
    keys = keys.select(F.concat(F.lit("c:"), F.col("src")).alias("src"), "dst")
    comp = connected_components(keys).where(F.col("node").startswith("c:"))
    cards = comp.select(F.substring("node", 3, 1 << 20).alias("profile_id"), "component")
    groups = cards.groupBy("component").agg(F.min("profile_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return (cards.join(groups.where(F.col("group_size") >= 2), "component")
            .select("profile_id", "group_id", "group_size"))


_DAYS_LIST = r"^\[\s*([0-7](\s*,\s*[0-7])*)?\s*\]$"
_HHMM = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def working_status(profiles: DataFrame, at, tz: str = "Europe/Sofia") -> DataFrame:
    """Whether each card's owner is at work at ``at`` (``open``/``closed``).

    Null when hours are disabled or the working hours are missing or
    malformed (``days`` must list integers 0 to 7, ``from`` and ``to`` be
    ``HH:MM``).  Monday is 1, Sunday 0 or 7; the range is ``[from, to)``,
    and an overnight range (``to <= from``) belongs to the day it starts.
    """
    from scanboard.functions import local_ts, ts_lit

    wh = F.col("working_hours")
    days_json = F.get_json_object(wh, "$.days")
    start = F.get_json_object(wh, "$.from")
    end = F.get_json_object(wh, "$.to")
    well_formed = (days_json.rlike(_DAYS_LIST) & start.rlike(_HHMM) & end.rlike(_HHMM)
                   # One JSON object and nothing after it, with a real list of days.
                   & (F.json_array_length(F.concat(F.lit("["), wh, F.lit("]"))) == 1) & F.trim(wh).startswith("{")
                   & F.from_json(wh, "days array<int>").days.isNotNull())
    days = F.from_json(days_json, "array<int>")
    local = local_ts(ts_lit(at), tz)
    dow = F.dayofweek(local)  # 1 Sunday .. 7 Saturday
    today = (dow - 1).cast("int")  # 0 Sunday .. 6 Saturday
    yesterday = ((dow + 5) % 7).cast("int")

    def listed(day):
        return F.array_contains(days, day) | ((day == 0) & F.array_contains(days, F.lit(7)))

    def minutes(hhmm):
        return F.split(hhmm, ":")[0].cast("int") * 60 + F.split(hhmm, ":")[1].cast("int")

    now = (F.hour(local) * 60 + F.minute(local)).cast("double") + F.second(local) / 60.0
    f, t = minutes(start), minutes(end)
    open_same_day = listed(today) & (now >= f) & (now < t)
    open_overnight = (listed(today) & (now >= f)) | (listed(yesterday) & (now < t))
    is_open = F.when(f < t, open_same_day).otherwise(open_overnight)
    status = (F.when(~F.coalesce("hours_enabled", F.lit(False)) | wh.isNull(), F.lit(None))
              .when(F.coalesce(well_formed, F.lit(False)),
                    F.when(is_open, F.lit("open")).otherwise(F.lit("closed"))))
    return profiles.select(F.col("id").alias("profile_id"), status.cast("string").alias("status"))

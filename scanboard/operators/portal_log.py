"""The whole log of portal and admin calls, applied to one evolving state.

Every request sees what all earlier ones did, so the log looks like a job
for one thread.  But what a request needs to know was mostly decided by
requests of other kinds, and those kinds form layers:

1. which cards and accounts exist (creations and deletions of clients);
2. the company of each card, given the cards;
3. admins, manual activations, quotes and all subscriptions, given those;
4. the teams: who manages which card and how many seats are taken.

Each layer leaves a history (what changed, and at which ``seq``), and the
layers above look up the latest change before each request.  Only in the
last layer do requests of one kind depend on each other.  There, a card's
time is cut into terms wherever an operator sets its manager; claims and
releases that could succeed are folded in order, in groups of bosses who
contend for the same cards, and all others are answered by lookups.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanboard.functions import add_months
from scanboard.operators.access import DEFAULT_SITE_ADMINS, is_site_admin
from scanboard.operators.admin import CREATE, DELETE, client_account_id, client_rows, derived_id, set_business_offers, settle_clients
from scanboard.operators.billing import CHECKOUT, KNOWN_PLANS, confirm_checkouts, parse_billing_events
from scanboard.operators.common import SLOT, desc_ts, first_by, latest_before, outcome_code, requests_of
from scanboard.operators.graph import connected_components
from scanboard.operators.seats import CLAIM, RELEASE
from scanboard.operators.subscriptions import activation_id
from scanboard.session import shared_dir, ship_package
from scanboard.sources.catalog import BUSINESS_PLAN, CATALOG_PLAN_NAMES, catalog_price, catalog_seats

STATE = ["accounts", "profiles", "subscriptions", "company_admins", "business_offers"]
START = -(1 << 62)  # before every request
DAY = 86_400_000_000

FOLD_SCHEMA = "seq long, kind string, code string, user string, change long, term string, manager string"


def _equal(a: str | Column, b: str | Column) -> Column:
    return F.coalesce((F.col(a) if isinstance(a, str) else a) == (F.col(b) if isinstance(b, str) else b), F.lit(False))


def card_lives(profiles: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per card and time from its creation (``born``) to its deletion (``died``)."""
    kept = profiles.select(F.col("id").alias("card_id"), F.lit(START).alias("born"), "user_id", F.lower("email").alias("card_email"),
                           F.col("name").isNotNull().alias("named"), F.col("company_id").alias("first_company"),
                           F.col("parent_boss_id").alias("first_manager"))
    made = clients.where((F.col("action") == CREATE) & (F.col("code") == "ok")).select(
        F.col("slug").alias("card_id"), F.col("seq").alias("born"), client_account_id().alias("user_id"), F.lit(True).alias("named"))
    ends = clients.where((F.col("action") == DELETE) & (F.col("code") == "ok")).select(F.col("slug").alias("card_id"), F.col("seq").alias("end"))
    lives = kept.unionByName(made, allowMissingColumns=True)
    died = lives.select("card_id", "born").join(ends, "card_id").where("end > born").groupBy("card_id", "born").agg(F.min("end").alias("died"))
    return lives.join(died, ["card_id", "born"], "left")


def _alive() -> Column:
    return (F.col("born") < F.col("seq")) & (F.col("died").isNull() | (F.col("seq") <= F.col("died")))


def _subscription_rows(subs: DataFrame, activations: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Every version of every subscription row: stored ones, activations, and confirmed checkouts by the provider's key."""
    provider = F.coalesce(F.concat(F.lit("p:"), F.col("provider_subscription_id")), F.concat(F.lit("s:"), F.col("provider_session_id")))
    stored = subs.withColumn("_provider", provider)
    # Should several stored rows have one provider key, the first of them stands for it.
    main = stored.where("_provider is not null").groupBy("_provider").agg(F.min("id").alias("_main"))
    stored = stored.join(main, "_provider", "left").withColumn("row_key", F.when(F.col("id") == F.col("_main"), F.col("_provider"))
                                                               .otherwise(F.concat(F.lit("i:"), F.col("id"))))
    stored = stored.drop("_provider", "_main").withColumn("since", F.lit(START))
    appended = activations.withColumn("row_key", F.concat(F.lit("i:"), F.col("id")))
    upserted = confirmed.withColumn("row_key", provider).withColumn("id", derived_id("sub-", F.col("row_key"), F.col("since")))
    return stored.unionByName(appended).unionByName(upserted)


def subscription_history(rows: DataFrame, removals: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Versions of subscription rows with their end: ``replaced`` by the next
    version, ``removed`` with the boss's account, or ``expired`` by a sweep.

    ``removals`` has ``boss_user_id`` and ``seq``, ``sweeps`` ``seq`` and
    ``requested_at``.  A version that replaces a living one keeps its ``id``
    and ``created_at``.
    """
    gone = (rows.select("row_key", "since", "boss_user_id").join(removals, "boss_user_id").where(F.col("seq") > F.col("since"))
            .groupBy("row_key", "since").agg(F.min("seq").alias("removed")))
    order = Window.partitionBy("row_key").orderBy("since")
    fresh = F.lag("since").over(order).isNull() | F.coalesce(F.lag("removed").over(order) < F.col("since"), F.lit(False))
    h = rows.join(gone, ["row_key", "since"], "left").withColumns({"replaced": F.lead("since").over(order), "_fresh": fresh})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = h.withColumns({c: F.last(F.when(F.col("_fresh"), F.col(c)), ignorenulls=True).over(so_far) for c in ("id", "created_at")}).drop("_fresh")
    # The first sweep at or after the period's end; the clock never runs back along the log.
    at = F.greatest(F.unix_micros("current_period_end"), F.when(F.col("since") > START, F.unix_micros("updated_at")))
    events = sweeps.select(F.lit(0).alias("_all"), (-F.unix_micros("requested_at")).alias("_at"), F.struct((-F.col("seq")).alias("back"), "requested_at").alias("sweep"))
    h = h.withColumns({"_all": F.lit(0), "_at": 1 - at})
    h = latest_before(h, events, ["_all"], "_at", "sweep", DAY, "_found").drop("_all", "_at")
    seq, swept = -F.col("_found.sweep.back"), F.col("_found.sweep.requested_at")
    end = F.least("replaced", "removed")
    due = (F.col("status") == "active") & seq.isNotNull() & (end.isNull() | (seq < end))
    return h.withColumns({"expired": F.when(due, seq), "expired_at": F.when(due, swept)}).drop("_found")


def _fold(pdf: pd.DataFrame) -> pd.DataFrame:
    """Apply what one group of bosses and card terms saw, in ``seq`` order.

    ``change`` counts the cards that a boss gained since the start; each
    output row is an answer, a change to a boss's cards, or both.
    """
    columns = ["seq", "kind", "user", "seats", "held", "term", "card_id", "manager", "step"]
    manager: dict[str, str | None] = {}
    change: dict[str, int] = {}
    out, answered = [], {}
    rows = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    for seq, kind, user, seats, held, term, card, first, step in rows.sort_values(["seq", "step", "card_id"]).itertuples(index=False, name=None):
        if term is not None:
            manager.setdefault(term, first)
        if kind == CLAIM:
            if held + change.get(user, 0) >= seats:
                code = "no_seats"
            elif manager[term] == user:
                code = "already_mine"
            elif manager[term] is not None:
                code = "other_team"
            else:
                code, manager[term] = "ok", user
                change[user] = change.get(user, 0) + 1
            out.append((seq, kind, code, user, change.get(user, 0), term, manager[term]))
        elif kind == RELEASE:
            answered.setdefault(seq, len(out))
            if answered[seq] == len(out):
                out.append((seq, kind, "not_in_team", user, change.get(user, 0), term, manager[term]))
            if manager[term] == user and out[answered[seq]][2] != "ok":
                manager[term] = None
                change[user] = change.get(user, 0) - 1
                out[answered[seq]] = (seq, kind, "ok", user, change[user], term, None)
        else:
            user = manager[term] if kind == "end" else user
            if user is not None:
                change[user] = change.get(user, 0) + int(step)
                out.append((seq, kind, None, user, change[user], None, None))
    return pd.DataFrame(out, columns=["seq", "kind", "code", "user", "change", "term", "manager"])


def _teams(claims: DataFrame, releases: DataFrame, relations: DataFrame, lives: DataFrame,
           profiles: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Answer claims and releases.  Returns ``(seq, code)``, the manager each
    card ends with ``(card_id, born, manager)``, and the accepted claims."""
    spark = claims.sparkSession
    # A term of a card starts with its life or when an operator sets its manager.
    starts = relations.select("card_id", "born", "seq", F.struct(F.col("seq").alias("since"), F.col("boss_user_id").alias("manager")).alias("term"))
    bounds = (relations.select("card_id", "born", "seq", "first_manager")
              .unionByName(lives.where("died is not null").select("card_id", "born", F.col("died").alias("seq"), "first_manager"))
              .withColumn("kind", F.lit("end")))
    named = claims.where("card_id is not null").withColumn("kind", F.lit(CLAIM)).unionByName(
        releases.withColumn("kind", F.lit(RELEASE)), allowMissingColumns=True).unionByName(bounds, allowMissingColumns=True)
    named = latest_before(named, starts, ["card_id", "born"], "seq", "term", SLOT, "_last")
    in_first = F.col("_last").isNull()
    named = named.withColumns({
        "manager": F.when(in_first, F.col("first_manager")).otherwise(F.col("_last.term.manager")),
        "term": F.concat_ws("\u001f", "card_id", F.col("born").cast("string"),
                            F.when(in_first, F.col("born")).otherwise(F.col("_last.term.since")).cast("string")),
    }).drop("_last").checkpoint()

    open_claims = named.where((F.col("kind") == CLAIM) & _equal("user_company", "company") & ~_equal("user_id", "user"))
    claimed = open_claims.select("term", "user").distinct().withColumn("claimed", F.lit(True))
    open_releases = (named.where(F.col("kind") == RELEASE).join(claimed, ["term", "user"], "left")
                     .where(F.col("claimed") | _equal("manager", "user")).drop("claimed"))
    contested = open_claims.unionByName(open_releases).checkpoint()
    terms = contested.select("term", "manager").distinct()

    # Cards that bosses gain or lose by operators' requests.
    ends = named.where("kind = 'end'")
    folded_ends = ends.join(terms.select("term"), "term", "left_semi").select("seq", "kind", "term", "manager", F.lit(-1).alias("step"))
    lost = ends.join(terms.select("term"), "term", "left_anti").select("seq", F.col("manager").alias("user"), F.lit(-1).alias("step"))
    gained = relations.select("seq", F.col("boss_user_id").alias("user"), F.lit(1).alias("step"))
    claimers = claims.select("user").distinct()
    steps = (lost.unionByName(gained).join(claimers, "user", "left_semi").withColumn("kind", F.lit("step")))

    def boss(c):
        return F.concat(F.lit("u:"), F.col(c))

    card = F.concat(F.lit("x:"), F.col("term"))
    groups = connected_components(contested.select(boss("user").alias("src"), card.alias("dst"))
                                  .unionByName(terms.where("manager is not null").select(boss("manager").alias("src"), card.alias("dst"))))
    rows = (contested.select("seq", "kind", "user", "seats", "held", "term", "card_id", "manager", F.lit(0).alias("step"), boss("user").alias("node"))
            .unionByName(folded_ends.withColumn("node", card), allowMissingColumns=True)
            .unionByName(steps.withColumn("node", boss("user")), allowMissingColumns=True))
    ship_package(spark)
    done = (rows.join(groups, "node", "left").groupBy(F.coalesce("component", "node").alias("component"))
            .applyInPandas(_fold, FOLD_SCHEMA)).checkpoint()

    # Every other claim is refused; what it is told depends on the latest changes before it.
    cards_log = done.where("term is not null").select("term", "seq", F.struct("manager").alias("now"))
    rest = claims.join(done.where(F.col("kind") == CLAIM).select("seq"), "seq", "left_anti")
    rest = rest.join(named.where(F.col("kind") == CLAIM).select("seq", "term", "manager"), "seq", "left")
    rest = latest_before(rest, done.select("user", "seq", "change"), ["user"], "seq", "change", SLOT, "_user")
    unknown = rest.where("term is null").withColumn("_card", F.lit(None).cast("struct<seq:bigint,now:struct<manager:string>>"))
    rest = latest_before(rest.where("term is not null"), cards_log, ["term"], "seq", "now", SLOT, "_card").unionByName(unknown)
    manager = F.when(F.col("_card").isNull(), F.col("manager")).otherwise(F.col("_card.now.manager"))
    refused = rest.select("seq", outcome_code(
        (F.col("held") + F.coalesce("_user.change", F.lit(0)) >= F.col("seats"), "no_seats"), (F.col("card_id").isNull(), "not_found"),
        (_equal("user_id", "user"), "self"), (_equal(manager, "user"), "already_mine"), (manager.isNotNull(), "other_team"),
        ok="other_company").alias("code"))
    codes = done.where("code is not null").select("seq", "code").unionByName(refused)

    last = relations.groupBy("card_id", "born").agg(F.max_by(F.struct(F.col("seq").alias("since"), F.col("boss_user_id").alias("manager")), "seq").alias("last"))
    final = (lives.where("died is null").join(last, ["card_id", "born"], "left")
             .withColumn("term", F.concat_ws("\u001f", "card_id", F.col("born").cast("string"), F.coalesce("last.since", "born").cast("string"))))
    moved = cards_log.groupBy("term").agg(F.max_by("now", "seq").alias("now"))
    final = final.join(moved, "term", "left").select("card_id", F.when(F.col("now").isNotNull(), F.col("now.manager")).when(
        F.col("last").isNotNull(), F.col("last.manager")).otherwise(F.col("first_manager")).alias("_manager"))
    return codes, final, done.where((F.col("kind") == CLAIM) & (F.col("code") == "ok")).select("user", "seq")


def apply_portal_log(requests: DataFrame, state: dict[str, DataFrame], events: DataFrame,
                     allowlist=DEFAULT_SITE_ADMINS) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply all requests in ``seq`` order, each with the rules of its own job.

    ``state`` holds the tables named in ``STATE``; ``events`` is the payment
    feed, read for the checkouts that requests confirm.  Returns the
    outcomes ``(seq, action, ok, code)`` and the tables after the last
    request.  Applying a log in several runs, each on the tables that the
    one before returned, gives the same outcomes and tables.
    """
    shared_dir(requests.sparkSession)
    accounts, profiles, subs, admins, offers = (state[name] for name in STATE)
    admin = is_site_admin("caller_email", allowlist)

    # 1. Cards and accounts.
    clients = settle_clients(requests, accounts, profiles, allowlist).checkpoint()
    lives = card_lives(profiles, clients).checkpoint()
    removals = clients.where((F.col("action") == DELETE) & (F.col("code") == "ok") & F.col("owner").isNotNull()).select("owner", "seq")
    account_end = removals.groupBy("owner").agg(F.min("seq").alias("closed"))

    # 2. Companies of cards.
    def targets(action: str) -> DataFrame:
        reqs = requests_of(requests, action).withColumn("admin", admin)
        found = reqs.select("seq", "target").join(lives, F.col("target") == F.col("card_id")).where(_alive()).drop("target")
        return reqs.join(found.withColumnRenamed("user_id", "owner"), "seq", "left")

    moves = targets("set_company").withColumn("code", outcome_code(
        (~F.col("admin"), "not_admin"), (~F.coalesce("named", F.lit(False)), "not_found"))).withColumn(
        "company", F.coalesce("company_id", derived_id("co-", F.lit("set_company"), F.col("seq")))).checkpoint()
    companies = moves.where("code = 'ok'").select("card_id", "born", "seq", F.struct("company").alias("now"))
    relations = targets("set_relation").withColumn("code", outcome_code(
        (~F.col("admin"), "not_admin"), (F.col("card_id").isNull(), "not_found"))).checkpoint()
    grants = targets("grant_admin")

    # 3. The cards that requests look at, with their companies at that time.
    life = ["card_id", "born", "user_id", "first_company", "first_manager"]
    seats_asked = requests.where(F.col("action").isin(CLAIM, RELEASE) & F.col("caller_id").isNotNull()).select(
        "seq", "action", "requested_at", F.col("caller_id").alias("user"), F.lower(F.trim("target")).alias("slug"))
    bosses = (seats_asked.where(F.col("action") == CLAIM).select("seq", "user")
              .unionByName(requests_of(requests, "activate_subscription").select("seq", F.col("boss_user_id").alias("user"))))
    own = bosses.join(lives, F.col("user") == F.col("user_id")).where(_alive())
    own = first_by(own, ["seq"], [F.col("card_id")], life).withColumn("view", F.lit("boss"))
    hits = seats_asked.join(lives, F.col("slug") == F.lower("card_id")).where(_alive())
    claimed = first_by(hits.where(F.col("action") == CLAIM), ["seq"], [F.col("card_id")], life).withColumn("view", F.lit("card"))
    quotes = requests_of(requests, "quote_checkout").select("seq", "caller_id", "plan")
    by_user = quotes.join(lives, F.col("caller_id") == F.col("user_id")).where(_alive()).select("seq", *life)
    emails = accounts.where("email is not null").select(F.col("id").alias("caller_id"), F.lower("email").alias("email")).join(
        account_end, F.col("caller_id") == F.col("owner"), "left")
    by_email = (quotes.join(by_user.select("seq"), "seq", "left_anti").join(emails, "caller_id")
                .where("closed is null or seq < closed").join(lives, F.col("email") == F.col("card_email")).where(_alive()).select("seq", *life))
    views = (own.unionByName(claimed).unionByName(by_user.withColumn("view", F.lit("own"))).unionByName(by_email.withColumn("view", F.lit("email")))
             .unionByName(grants.where("card_id is not null").select("seq", *[F.col("owner").alias(c) if c == "user_id" else c for c in life],
                                                                     F.lit("grant").alias("view"))))
    views = latest_before(views, companies, ["card_id", "born"], "seq", "now", SLOT, "_now").withColumn(
        "company", F.when(F.col("_now").isNull(), F.col("first_company")).otherwise(F.col("_now.now.company"))).drop("_now").checkpoint()

    granted = (grants.select("seq", "requested_at", "admin", "card_id").join(
        views.where("view = 'grant'").select("seq", "user_id", "company"), "seq", "left")
        .withColumn("code", outcome_code((~F.col("admin"), "not_admin"), (F.col("card_id").isNull(), "not_found"),
                                         (F.col("company").isNull(), "no_company"))))

    offer_outcomes, new_offers = set_business_offers(requests, offers, allowlist)
    offered = (offers.select("company_id", F.lit(START).alias("seq"))
               .unionByName(offer_outcomes.where("ok").select("company_id", "seq"))
               .groupBy(F.col("company_id").alias("company")).agg(F.min("seq").alias("offered")))
    seen = (views.where("view in ('own', 'email')").join(offered, "company", "left").groupBy("seq").agg(
        F.bool_or(F.col("company").isNotNull()).alias("placed"),
        F.bool_or((F.col("view") == "own") & F.coalesce(F.col("offered") < F.col("seq"), F.lit(False))).alias("offer")))
    quoted = quotes.join(seen, "seq", "left").select("seq", outcome_code(
        (F.col("caller_id").isNull(), "no_session"), (~F.coalesce(F.col("plan").isin(KNOWN_PLANS), F.lit(False)), "unknown_plan"),
        (F.col("placed").isNull(), "no_profile"), (~F.col("placed"), "no_company"),
        ((F.col("plan") == BUSINESS_PLAN) & ~F.col("offer"), "no_offer")).alias("code"))

    boss_company = views.where("view = 'boss'").select("seq", F.col("company").alias("user_company"))
    activated = requests_of(requests, "activate_subscription").join(boss_company, "seq", "left").withColumn("code", outcome_code(
        (~F.coalesce(F.col("plan").isin(CATALOG_PLAN_NAMES), F.lit(False)), "unknown_plan"), (F.col("user_company").isNull(), "no_company")))
    confirmed = confirm_checkouts(requests, events)
    parsed = parse_billing_events(events.where(F.col("type") == CHECKOUT)).where("code = 'ok'")
    sessions = parsed.groupBy("session_id").agg(F.max_by(F.struct(*parsed.columns), "seq").alias("e"))
    paid = (requests_of(requests, "confirm_checkout").select("seq", "requested_at", "session_id", "caller_id")
            .join(confirmed.where("ok").select("seq"), "seq", "left_semi").join(sessions, "session_id"))

    def subscription(rows: DataFrame, **columns: Column) -> DataFrame:
        own = {"status": F.lit("active"), "created_at": F.col("requested_at"), "updated_at": F.col("requested_at"), **columns}
        return rows.select(*[own.get(c, F.lit(None)).cast(subs.schema[c].dataType).alias(c) for c in subs.columns], F.col("seq").alias("since"))

    history = subscription_history(_subscription_rows(
        subs,
        subscription(activated.where("code = 'ok'"), id=activation_id(F.col("seq")), company_id=F.col("user_company"), interval=F.lit("month"),
                     boss_user_id=F.col("boss_user_id"), plan=F.col("plan"), seats=catalog_seats(F.col("plan")), price_cents=catalog_price(F.col("plan")),
                     current_period_end=add_months("requested_at", F.coalesce("months", F.lit(1)))),
        subscription(paid, provider_subscription_id=F.col("e.subscription_id"), provider_session_id=F.col("session_id"),
                     provider_customer_id=F.col("e.customer_id"), boss_user_id=F.col("e.user_id"), current_period_end=F.col("e.period_end"),
                     **{c: F.col(f"e.{c}") for c in ("company_id", "plan", "seats", "price_cents", "interval", "trial_end")})),
        removals.withColumnRenamed("owner", "boss_user_id"), requests_of(requests, "expire_sweep").select("seq", "requested_at")).checkpoint()

    # 4. Teams.
    until = F.least("replaced", "removed", "expired")
    paying = (seats_asked.where(F.col("action") == CLAIM).select("seq", "requested_at", "user")
              .join(history.where("status = 'active'").select("boss_user_id", "id", "seats", "current_period_end", "since", until.alias("until")),
                    F.col("user") == F.col("boss_user_id"))
              .where("since < seq and (until is null or seq < until) and current_period_end > requested_at"))
    seats = first_by(paying, ["seq"], [desc_ts("current_period_end"), F.col("id")], ["seats"])
    held = profiles.where("parent_boss_id is not null").groupBy(F.col("parent_boss_id").alias("user")).agg(F.count(F.lit(1)).alias("held"))
    claims = (seats_asked.where(F.col("action") == CLAIM).select("seq", "user").join(seats, "seq").join(held, "user", "left").fillna(0, ["held"])
              .join(boss_company, "seq", "left").join(views.where("view = 'card'").drop("view", "first_company"), "seq", "left")).checkpoint()
    releases = hits.where(F.col("action") == RELEASE).select("seq", "user", "card_id", "born", "first_manager")
    related = relations.where("code = 'ok'")
    team_codes, managers, won = _teams(claims, releases, related, lives, profiles)

    # Outcomes.
    seat_codes = requests.where(F.col("action").isin(CLAIM, RELEASE)).join(team_codes, "seq", "left").select("seq", F.coalesce(
        "code", F.when(F.col("caller_id").isNull(), "no_session").when(F.col("action") == CLAIM, "no_subscription").otherwise("not_in_team")).alias("code"))
    codes = seat_codes
    for part in (clients, moves, related.unionByName(relations.where("code <> 'ok'")), granted, offer_outcomes, quoted, activated, confirmed,
                 requests_of(requests, "expire_sweep").withColumn("code", F.lit("ok"))):
        codes = codes.unionByName(part.select("seq", "code"))
    outcomes = codes.join(requests.select("seq", "action"), "seq").select("seq", "action", (F.col("code") == "ok").alias("ok"), "code")

    # The tables after the last request.
    more_accounts, more_cards = client_rows(clients.where((F.col("action") == CREATE) & (F.col("code") == "ok")), accounts, profiles)
    last_company = companies.groupBy("card_id", "born").agg(F.max_by("now", "seq").alias("_now"))
    flags = related.where("is_boss is not null").groupBy("card_id", "born").agg(F.max(F.struct("seq", "is_boss")).alias("_flag"))
    bosses = (won.unionByName(activated.where("code = 'ok'").select(F.col("boss_user_id").alias("user"), "seq"))
              .unionByName(paid.select(F.col("caller_id").alias("user"), "seq")).groupBy(F.col("user").alias("_user")).agg(F.max("seq").alias("_boss")))
    living = (lives.where("died is null").select("card_id", "born").join(last_company, ["card_id", "born"], "left")
              .join(flags, ["card_id", "born"], "left").join(managers, "card_id"))
    cards = (profiles.withColumn("born", F.lit(START)).unionByName(more_cards.withColumnRenamed("seq", "born"))
             .join(living.withColumnRenamed("card_id", "id"), ["id", "born"]).join(bosses, F.col("user_id") == F.col("_user"), "left"))
    raised = F.coalesce(F.col("_boss") > F.coalesce("_flag.seq", F.lit(START)), F.lit(False))
    new_profiles = cards.withColumns({
        "company_id": F.when(F.col("_now").isNotNull(), F.col("_now.company")).otherwise(F.col("company_id")),
        "parent_boss_id": F.col("_manager"),
        "is_boss": F.when(raised, True).otherwise(F.coalesce("_flag.is_boss", "is_boss"))}).select(*profiles.columns)
    new_accounts = accounts.unionByName(more_accounts.drop("seq")).join(account_end, F.col("id") == F.col("owner"), "left_anti")
    new_subs = history.where("replaced is null and removed is null").withColumns({
        "status": F.when(F.col("expired").isNotNull(), "expired").otherwise(F.col("status")),
        "updated_at": F.coalesce("expired_at", "updated_at")}).select(*subs.columns)
    gone = removals.groupBy(F.col("owner").alias("user_id")).agg(F.max("seq").alias("gone"))
    given = granted.where("code = 'ok' and user_id is not null").join(gone, "user_id", "left").where("gone is null or seq > gone").groupBy("user_id").agg(
        F.max_by("company", "seq").alias("_company"), F.min_by("requested_at", "seq").alias("_since"))
    new_admins = admins.join(gone, "user_id", "left_anti").join(given, "user_id", "full_outer").select(
        "user_id", F.coalesce("_company", "company_id").alias("company_id"), F.coalesce("created_at", "_since").alias("created_at"))
    return outcomes, dict(zip(STATE, [new_accounts, new_profiles, new_subs, new_admins, new_offers]))

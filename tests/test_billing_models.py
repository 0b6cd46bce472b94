"""The payment feed and operator requests against sequential Python models."""

import calendar
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from scanboard.plans import engagement, subscriptions
from tests.conftest import data_dir

ADMINS = {"ops.one@operator.example", "ops.two@operator.example"}
CATALOG = {"team5": (5, 600), "team10": (10, 1000), "team20": (20, 1800)}
HANDLED = ("checkout.session.completed", "invoice.paid", "customer.subscription.deleted")


def rows(folder, name):
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


def folders():
    return [f for f in ("odd", "sf0.001") if os.path.isdir(data_dir(f))]


def is_admin(email):
    return email is not None and email.lower() in ADMINS


def parse_int(text):
    m = re.match(r"^\s*([+-]?[0-9]+)", text)
    return int(m.group(1)) if m else None


def terms(meta, plan):
    seats_t, price_t = meta.get("seats"), meta.get("price_cents")
    seats = parse_int(seats_t) if seats_t else (CATALOG[plan][0] if plan in CATALOG else None)
    price = parse_int(price_t) if price_t else (CATALOG[plan][1] if plan in CATALOG else None)
    return seats, price, seats is not None and seats != 0 and price is not None


def add_month(ts):
    month = ts.month % 12 + 1
    year = ts.year + (ts.month == 12)
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def utc(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def parse_model(events):
    first = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["type"] in HANDLED and e["event_id"] not in first:
            first[e["event_id"]] = e
    out = {}
    for e in first.values():
        o = e["data"]["object"]
        kind = e["type"]
        if kind == "invoice.paid":
            sd = (o.get("parent") or {}).get("subscription_details") or {}
            meta = dict(sd.get("metadata") or [])
        else:
            meta = dict(o.get("metadata") or [])
        if kind == "checkout.session.completed":
            sub = o["subscription"]
            user = meta.get("supabase_user_id") if meta.get("supabase_user_id") is not None else o["client_reference_id"]
        elif kind == "invoice.paid":
            sd = (o.get("parent") or {}).get("subscription_details") or {}
            sub = o["subscription"] if o["subscription"] is not None else sd.get("subscription")
            user = meta.get("supabase_user_id")
        else:
            sub, user = o["id"], meta.get("supabase_user_id")
        plan, company = meta.get("plan"), meta.get("company_id")
        seats, price, ok_terms = terms(meta, plan)
        if kind == "customer.subscription.deleted":
            code = "ok"
        elif kind == "invoice.paid" and sub is None:
            code = "no_subscription"
        elif not user or not company or not plan:
            code = "incomplete"
        elif plan not in list(CATALOG) + ["business"]:
            code = "bad_plan"
        elif not ok_terms:
            code = "bad_terms"
        else:
            code = "ok"
        cpe = o["current_period_end"]
        period_end = (datetime.fromtimestamp(cpe, timezone.utc).replace(tzinfo=None) if cpe
                      else add_month(utc(e["received_at"])))
        trial = o["trial_end"]
        out[e["seq"]] = dict(
            seq=e["seq"], event_id=e["event_id"], type=kind, code=code, subscription_id=sub,
            session_id=o["id"] if kind == "checkout.session.completed" else None, customer_id=o["customer"],
            user_id=user, company_id=company, plan=plan, interval="year" if meta.get("interval") == "year" else "month",
            seats=seats, price_cents=price, period_end=period_end,
            trial_end=datetime.fromtimestamp(trial, timezone.utc).replace(tzinfo=None) if trial else None)
    return out


def apply_model(parsed):
    state = {}
    for seq in sorted(parsed):
        p = parsed[seq]
        if p["code"] != "ok":
            continue
        if p["type"] == "customer.subscription.deleted":
            if p["subscription_id"] in state:
                state[p["subscription_id"]].update(status="canceled", last_seq=seq)
            continue
        key = p["subscription_id"] if p["subscription_id"] is not None else p["session_id"]
        if key is None:
            continue
        state[key] = dict(provider_subscription_id=key, company_id=p["company_id"], boss_user_id=p["user_id"],
                          plan=p["plan"], seats=p["seats"], price_cents=p["price_cents"], interval=p["interval"],
                          status="active", current_period_end=p["period_end"], trial_end=p["trial_end"],
                          provider_customer_id=p["customer_id"], provider_session_id=p["session_id"], last_seq=seq)
    return state


def as_dicts(df):
    return [{k: utc(v) if isinstance(v, datetime) else v for k, v in r.asDict().items()} for r in df.collect()]


def form(s):
    out = []
    for b in s.encode("utf-8"):
        c = chr(b)
        if c.isascii() and (c.isalnum() or c in "*-._"):
            out.append(c)
        elif c == " ":
            out.append("+")
        else:
            out.append(f"%{b:02X}")
    return "".join(out)


@pytest.mark.parametrize("folder", folders())
def test_digest_outbox_bodies(spark, folder):
    stats = {r.profile_id: r for r in engagement.weekly_stats(spark, data_dir(folder)).collect()}
    want = {}
    for pid, r in stats.items():
        if r.scans + r.leads > 0 and r.email:
            name = r.name if r.name is not None else ""
            want[pid] = f"owner_email={form(r.email)}&name={form(name)}&scans={r.scans}&leads={r.leads}"
    got = {r.profile_id: r.body for r in engagement.weekly_digest_outbox(spark, data_dir(folder)).collect()}
    assert got == want


def test_activation_rows_are_stable_and_flag_bosses(spark):
    from scanboard.operators import subscriptions as S
    from scanboard.sources.readers import TableSet

    t = TableSet(spark, data_dir("sf0.001"))
    out1, subs1, cards1 = S.activate_subscriptions(t.portal_requests, t.profiles, t.subscriptions)
    out2, subs2, _ = S.activate_subscriptions(t.portal_requests, t.profiles, t.subscriptions)
    ok = out1.where("ok").count()
    assert subs1.count() == t.subscriptions.count() + ok
    assert sorted(r.id for r in subs1.collect()) == sorted(r.id for r in subs2.collect())
    bosses = {r.boss_user_id for r in t.portal_requests.join(out1.where("ok"), "seq").collect()}
    flagged = {r.user_id for r in cards1.where("is_boss").collect()}
    assert bosses <= flagged

"""Request jobs and text jobs against plain Python models of their rules,
on the small tables with nulls, repeated rows and case-variant keys."""

import os
import random
import re
import urllib.parse
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from scanboard.operators import directory
from scanboard.plans import analytics, tables
from tests.conftest import data_dir

ADMINS = {"ops.one@operator.example", "ops.two@operator.example"}
CATALOG = {"team5": (5, 600), "team10": (10, 1000), "team20": (20, 1800)}


def rows(folder, name):
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


def folders():
    return [f for f in ("odd", "sf0.001") if os.path.isdir(data_dir(f))]


def is_admin(email):
    return email is not None and email.lower() in ADMINS


@pytest.mark.parametrize("folder", folders())
def test_roster_import(spark, folder):
    existing_emails = {a["email"] for a in rows(folder, "accounts")}
    slugs = {p["id"].lower() for p in rows(folder, "profiles")}
    seen = {}
    for r in rows(folder, "roster_rows"):
        seen[(r["batch"], r["row_no"])] = r
    created, want = set(), {}
    for key in sorted(seen):
        r = seen[key]
        slug = r["slug"].strip(" ").lower()
        if slug == "" or r["login_email"].strip(" ") == "":
            want[key] = (slug, "rejected", None)
            continue
        new_acc = r["login_email"] not in existing_emails and r["login_email"] not in created
        created.add(r["login_email"])
        action = "update" if slug in slugs else "insert"
        slugs.add(slug)
        want[key] = (slug, action, new_acc)
    got = {(r.batch, r.row_no): (r.slug, r.action, r.account_is_new)
           for r in tables.roster_import(spark, data_dir(folder)).collect()}
    assert got == want


def test_roster_import_is_repeatable(spark, tmp_root):
    from scanboard.operators.ingest import import_roster
    from scanboard.sources.readers import TableSet

    t = TableSet(spark, data_dir("sf0.001"))
    _, accounts, profiles = import_roster(t.roster_rows, t.accounts, t.profiles, "2026-02-02 00:00:00")
    accounts, profiles = accounts.checkpoint(), profiles.checkpoint()
    again, accounts2, profiles2 = import_roster(t.roster_rows, accounts, profiles, "2026-02-02 00:00:00")
    assert again.where("action = 'insert' OR account_is_new").count() == 0
    assert accounts2.count() == accounts.count() and profiles2.count() == profiles.count()


BG = {"а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ж": "zh", "з": "z", "и": "i", "й": "y",
      "к": "k", "л": "l", "м": "m", "н": "n", "о": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u",
      "ф": "f", "х": "h", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "sht", "ъ": "a", "ь": "y", "ю": "yu", "я": "ya"}


def translit(s):
    if s is None:
        return None
    out = []
    for ch in s:
        low = ch.lower()
        if low in BG and ch != low:
            out.append(BG[low][0].upper() + BG[low][1:])
        elif ch in BG:
            out.append(BG[ch])
        else:
            out.append(ch)
    return "".join(out)


WS = "\t\n\u000b\f\r   " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　﻿"


def norm(s):
    if s is None:
        return None
    return re.sub(f"[{re.escape(WS)}]+", " ", s).strip(" ")


@pytest.mark.parametrize("folder", folders())
def test_working_status(spark, folder):
    import json

    at = datetime(2026, 2, 2, tzinfo=timezone.utc).astimezone(ZoneInfo("Europe/Sofia"))
    today = at.isoweekday() % 7
    yesterday = (today + 6) % 7
    now = at.hour * 60 + at.minute + at.second / 60
    hhmm = re.compile(r"^([01][0-9]|2[0-3]):[0-5][0-9]$")
    want = {}
    for p in rows(folder, "profiles"):
        status = None
        if p["hours_enabled"] and p["working_hours"] is not None:
            try:
                w = json.loads(p["working_hours"])
            except ValueError:
                w = None
            ok = (isinstance(w, dict) and isinstance(w.get("days"), list)
                  and all(type(d) is int and 0 <= d <= 7 for d in w["days"])
                  and isinstance(w.get("from"), str) and isinstance(w.get("to"), str)
                  and hhmm.match(w["from"]) and hhmm.match(w["to"]))
            if ok:
                days = set(w["days"])

                def listed(d):
                    return d in days or (d == 0 and 7 in days)
                f = int(w["from"][:2]) * 60 + int(w["from"][3:])
                t = int(w["to"][:2]) * 60 + int(w["to"][3:])
                if f < t:
                    is_open = listed(today) and f <= now < t
                else:
                    is_open = (listed(today) and now >= f) or (listed(yesterday) and now < t)
                status = "open" if is_open else "closed"
        want[p["id"]] = status
    got = {r.profile_id: r.status for r in analytics.working_status(spark, data_dir(folder)).collect()}
    assert got == want


def newest(cards):
    return sorted(cards, key=lambda p: (p["created_at"] is not None,
                                        -(p["created_at"].timestamp() if p["created_at"] else 0), p["id"]))


def chains(profiles):
    by_user = {}
    for p in newest(profiles):
        by_user.setdefault(p["user_id"], p)
    want = {}
    for p in profiles:
        cur, depth, seen, end = p, 0, {p["user_id"]}, None
        while end is None:
            link = cur["parent_boss_id"]
            if link is None or link == "":
                end = "root"
            elif link not in by_user:
                end = "dangling"
            elif by_user[link]["user_id"] in seen:
                end = "cycle"
            else:
                cur = by_user[link]
                seen.add(cur["user_id"])
                depth += 1
        want[p["id"]] = (depth, cur["user_id"], end)
    return want


@pytest.mark.parametrize("folder", folders())
def test_manager_chains(spark, folder):
    got = {r.profile_id: (r.depth, r.top_user_id, r.end) for r in analytics.manager_chains(spark, data_dir(folder)).collect()}
    assert got == chains(rows(folder, "profiles"))


@pytest.mark.parametrize("seed", range(3))
def test_manager_chains_of_any_shape(spark, seed):
    """Circles, tails into them, accounts with several cards, and a chain of a thousand managers."""
    rnd = random.Random(seed)
    users = [f"u{i}" for i in range(60)]
    cards = [{"id": f"c{i}", "user_id": rnd.choice(users), "parent_boss_id": rnd.choice([None, "", "gone", *users * (1 + seed)]),
              "created_at": datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=i)} for i in range(130)]
    table = spark.createDataFrame(cards, "id string, user_id string, parent_boss_id string, created_at timestamp, name string")
    if seed == 0:
        chain = {"id": "'l' || id", "user_id": "'v' || id", "parent_boss_id": "'v' || (id + 1)", "created_at": "cast(null as timestamp)", "name": "''"}
        table = table.unionByName(spark.range(1000).selectExpr(*[f"{v} as {c}" for c, v in chain.items()]))
        cards += [{"id": f"l{i}", "user_id": f"v{i}", "parent_boss_id": f"v{i + 1}", "created_at": None} for i in range(1000)]
    got = directory.manager_chains(table)
    assert {r.profile_id: (r.depth, r.top_user_id, r.end) for r in got.collect()} == chains(cards)


@pytest.mark.parametrize("folder", folders())
def test_duplicate_card_groups(spark, folder):
    profiles = rows(folder, "profiles")
    parent = {p["id"]: p["id"] for p in profiles}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    keys = {}
    for p in profiles:
        e = (p["email"] or "").strip(" ").lower()
        ph = re.sub(r"[^0-9]", "", p["phone"] or "")
        for k in ([("e", e)] if e else []) + ([("p", ph)] if len(ph) >= 8 else []):
            if k in keys:
                a, b = find(keys[k]), find(p["id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                keys[k] = p["id"]
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    want = {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}
    got = {r.profile_id: (r.group_id, r.group_size) for r in analytics.duplicate_card_groups(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", folders())
def test_approximate_answers_within_bounds(spark, folder):
    import math

    scans = {}
    for s in rows(folder, "scans"):
        scans[s["scan_id"]] = s
    exact_visitors = {}
    for s in scans.values():
        if s["profile_id"] is not None and s["visitor_hash"] is not None:
            t = s["scanned_at"].astimezone(timezone.utc)
            week = (t - timedelta(days=t.weekday())).date()
            exact_visitors.setdefault((s["profile_id"], week), set()).add(s["visitor_hash"])
    got = {(r.profile_id, r.week_start): r.visitors for r in analytics.approx_unique_visitors(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact_visitors)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact_visitors.items())

    per_card = {}
    for s in scans.values():
        if s["profile_id"] is not None:
            per_card[s["profile_id"]] = per_card.get(s["profile_id"], 0) + 1
    n = sum(per_card.values())
    hitters = {r.profile_id: r for r in analytics.heavy_hitter_cards(spark, data_dir(folder)).collect()}
    assert all(pid in hitters for pid, c in per_card.items() if c >= 0.01 * n)
    assert all(per_card[pid] >= 0.005 * n and abs(r.scans - per_card[pid]) <= 0.001 * n for pid, r in hitters.items())

    companies = {}
    for p in rows(folder, "profiles"):
        if p["company_id"] is not None:
            companies.setdefault(p["company_id"], []).append(per_card.get(p["id"], 0))
    for r in analytics.approx_scan_percentiles(spark, data_dir(folder)).collect():
        vals = sorted(companies[r.company_id])
        assert r.cards == len(vals)
        slack = max(1, math.floor(0.01 * len(vals)))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - rank) for k in ranks) <= slack


def test_roster_import_from_files(spark, tmp_root):
    """Made-up roster files: one new person, one line without a login email, one repeated slug."""
    from scanboard.sources.schemas import ROSTER_CSV

    names = [f.name for f in ROSTER_CSV.fields]
    lines = [{"slug": " New-Card ", "login_email": "new@staff.example"}, {"slug": "other"},
             {"slug": "new-card", "login_email": "new@staff.example", "name": "Ана"}]
    path = os.path.join(tmp_root, "team.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join([",".join(names), *(",".join(line.get(n, "") for n in names) for line in lines)]) + "\n")
    got = tables.roster_import(spark, data_dir("sf0.001"), files=path).orderBy("row_no").collect()
    assert [(r.batch, r.row_no, r.slug, r.action) for r in got] == [
        ("team.csv", 2, "new-card", "insert"), ("team.csv", 3, "other", "rejected"), ("team.csv", 4, "new-card", "update")]

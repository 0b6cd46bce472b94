"""Order-dependent and iterative jobs against plain sequential models."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scanboard.operators import graph
from scanboard.operators.common import row_number_by
from scanboard.operators.graph import connected_components
from scanboard.session import written
from scanboard.sources.readers import read_table
from tests.conftest import data_dir

AS_OF = "2026-02-02 00:00:00"


def sequential_seats(requests, cards, subs_active_seats, caller_company, final=None):
    """A direct transcription of the claim and release rules, one request at a time.
    With ``final`` (a dict), it also receives every card's manager at the end."""
    parent = {c["id"]: c["parent_boss_id"] for c in cards}
    by_lower = {}
    for c in sorted(cards, key=lambda c: c["id"]):
        by_lower.setdefault(c["id"].lower(), []).append(c)
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        caller = r["caller_id"]
        slug = (r["target"] or "").strip(" ").lower() if r["target"] is not None else None
        cands = by_lower.get(slug, []) if slug is not None else []
        if r["action"] == "claim_employee":
            if caller is None:
                out[r["seq"]] = "no_session"
            elif caller not in subs_active_seats:
                out[r["seq"]] = "no_subscription"
            elif sum(1 for v in parent.values() if v == caller) >= subs_active_seats[caller]:
                out[r["seq"]] = "no_seats"
            elif not cands:
                out[r["seq"]] = "not_found"
            else:
                card = cands[0]
                cur = parent[card["id"]]
                company = caller_company.get(caller)
                if card["user_id"] == caller:
                    out[r["seq"]] = "self"
                elif cur == caller:
                    out[r["seq"]] = "already_mine"
                elif cur is not None:
                    out[r["seq"]] = "other_team"
                elif company is None or card["company_id"] is None or company != card["company_id"]:
                    out[r["seq"]] = "other_company"
                else:
                    parent[card["id"]] = caller
                    out[r["seq"]] = "ok"
        else:
            if caller is None:
                out[r["seq"]] = "no_session"
                continue
            mine = [c for c in cands if parent[c["id"]] == caller]
            if mine:
                parent[mine[0]["id"]] = None
                out[r["seq"]] = "ok"
            else:
                out[r["seq"]] = "not_in_team"
    if final is not None:
        final.update(parent)
    return out


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randrange(60)}", f"n{rnd.randrange(60)}") for _ in range(45)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(20)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in list(parent):
        members.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    df = spark.createDataFrame(edges, "src string, dst string")
    found = {r.node: r.component for r in connected_components(df).collect()}
    want = {n: c for n, c in want.items() if any(n in (a, b) for a, b in edges if a != b)}
    assert found == want


def test_components_of_long_chains_keep_a_short_size_estimate(spark):
    # Each round joins the last one with itself; the planner's estimate must not multiply with it.
    found = connected_components(spark.range(300).selectExpr("id AS src", "id + 1 AS dst"))
    assert found.where("component <> 0").isEmpty() and found.count() == 301
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10 ** 9


def test_components_of_unordered_chains_take_few_rounds(spark, monkeypatch):
    order = list(range(200))
    random.Random(3).shuffle(order)
    tables = []
    monkeypatch.setattr(graph, "written", lambda df, name: tables.append(name) or written(df, name))
    found = connected_components(spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long"))
    assert found.where("component = 0").count() == 200
    assert tables.count("labels") <= 12


def test_components_send_no_graph_through_the_driver(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(graph, "written", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or written(df, name))
    found = connected_components(spark.range(50).selectExpr("id AS src", "id + 1 AS dst"))
    joined = spark.range(50).join(found, F.col("id") == F.col("node"))
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    # Only the changed labels, an aggregate of known size, may be broadcast.
    assert len(plans) > 3 and max(plan.count("BroadcastHashJoin") for plan in plans) <= 1


def size_digits(df):
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() // 3


def test_distributed_row_number_matches_sort(spark):
    rnd = random.Random(5)
    # One group holds most rows, as a very large company would.
    rows = [("big" if rnd.random() < 0.7 else f"g{rnd.randrange(5)}", rnd.randrange(50), f"id{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "grp string, v int, id string")
    # Forced onto the distributed path, and through the per-group window.
    got = {r.id: r.position for r in row_number_by(df, ["grp"], [F.desc("v"), F.asc("id")]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({r[2]: i + 1 for i, r in enumerate(ordered)})
    assert got == want


def test_churn_scores_rank_held_out_rows_no_worse_than_chance(spark):
    from scanboard.operators.analytics import churn_holdout_auc, churn_risk

    # sf0.1: enough past subscriptions (about 150) for a held-out share to measure ranking.
    d = data_dir("sf0.1")
    t = {n: read_table(spark, d, n) for n in ("subscriptions", "profiles", "scans", "leads", "card_taps")}
    args = (t["subscriptions"], t["profiles"], t["scans"], t["leads"], t["card_taps"])
    scores, _ = churn_risk(*args, AS_OF)
    values = [r.churn_score for r in scores.collect()]
    assert all(0.0 <= v <= 1.0 for v in values)
    again = sorted((r.id, r.churn_score) for r in churn_risk(*args, AS_OF)[0].collect())
    assert again == sorted((r.id, r.churn_score) for r in scores.collect())
    assert churn_holdout_auc(*args, AS_OF) >= 0.5


def test_gap_sessions_match_sequential_scan(spark):
    from datetime import datetime, timedelta

    from scanboard.operators.common import gap_sessions

    rnd = random.Random(11)
    base = datetime(2026, 1, 1)
    rows, t = [], {}
    for i in range(800):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(6)}"
        # Steps of 0 to 45 minutes, with exact 30-minute gaps mixed in.
        step = rnd.choice([0, 5, 29, 30, 30, 31, 45]) * 60
        t[key] = t.get(key, base) + timedelta(seconds=step)
        rows.append((key, t[key], i))
    df = spark.createDataFrame(rows, "k string, ts timestamp, i int")
    got = {r.i: r.session_no for r in gap_sessions(df, ["k"], "ts", ["i"], 30 * 60 * 1_000_000).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        prev, no = None, 0
        for _, ts, i in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            if prev is None or (ts - prev).total_seconds() > 30 * 60:
                no += 1
            want[i] = no
            prev = ts
    assert got == want

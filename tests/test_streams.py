"""Streams equal their batch definitions, also across a stop and restart."""

import os
import shutil

import pyarrow.parquet as pq
from scanboard.sources.readers import read_table
from scanboard.streaming import billing as SB
from tests.conftest import data_dir


def _split_feed(src_dir, dst_dir, parts):
    """Copy the payment feed into ``parts`` files in seq order (a growing folder)."""
    t = pq.read_table(os.path.join(src_dir, "billing_events.parquet")).sort_by("seq")
    os.makedirs(os.path.join(dst_dir, "billing_events"), exist_ok=True)
    shutil.copy(os.path.join(src_dir, "profiles.parquet"), os.path.join(dst_dir, "profiles.parquet"))
    step = (t.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        f = os.path.join(dst_dir, "billing_events", f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), f)
        files.append(f)
    return files


def test_live_counters_restart_and_compaction(spark, tmp_root):
    from scanboard.streaming import activity, common
    from tests.conftest import duck, norm_rows
    from scanboard.plans.streams import LIVE_COUNTERS_SQL

    src = data_dir("sf0.001")
    feed = os.path.join(tmp_root, "feed")
    for name in ("scans", "card_taps", "leads"):
        os.makedirs(os.path.join(feed, name))
    shutil.copy(os.path.join(src, "profiles.parquet"), os.path.join(feed, "profiles.parquet"))
    tables = {n: pq.read_table(os.path.join(src, f"{n}.parquet")) for n in ("scans", "card_taps", "leads")}
    order = {"scans": "received_at", "card_taps": "tapped_at", "leads": "created_at"}
    parts = 3
    out, ckpt = os.path.join(tmp_root, "out"), os.path.join(tmp_root, "ckpt")
    old = common.COMPACT_EVERY
    common.COMPACT_EVERY = 2
    try:
        for i in range(parts):
            for n, t in tables.items():
                t = t.sort_by(order[n])
                step = (t.num_rows + parts - 1) // parts
                pq.write_table(t.slice(i * step, step), os.path.join(feed, n, f"part-{i}.parquet"))
            # Stop after each part; the next run resumes from the checkpoint.
            got = activity.live_counters(spark, feed, out, ckpt, files_per_batch=1)
        compacted = os.listdir(os.path.join(out, "card_counters"))
    finally:
        common.COMPACT_EVERY = old
    assert compacted
    assert norm_rows(got.collect()) == norm_rows(duck(src).sql(LIVE_COUNTERS_SQL).fetchall())


def test_dedupe_deliveries_across_restart(spark, tmp_root):
    from scanboard.plans.streams import DEDUPE_DELIVERIES_SQL
    from tests.conftest import duck, norm_rows

    src = data_dir("sf0.001")
    staged = os.path.join(tmp_root, "staged")
    files = _split_feed(src, staged, 2)
    feed = os.path.join(tmp_root, "feed")
    os.makedirs(os.path.join(feed, "billing_events"))
    out, ckpt = os.path.join(tmp_root, "first"), os.path.join(tmp_root, "ckpt")
    shutil.copy(files[0], os.path.join(feed, "billing_events"))
    SB.dedupe_deliveries(spark, feed, out, ckpt, files_per_batch=1)
    # After the restart: the rest of the feed, and a redelivery of the first part.
    shutil.copy(files[1], os.path.join(feed, "billing_events"))
    shutil.copy(files[0], os.path.join(feed, "billing_events", "redelivered.parquet"))
    got = SB.dedupe_deliveries(spark, feed, out, ckpt, files_per_batch=1)
    assert norm_rows(got.collect()) == norm_rows(duck(src).sql(DEDUPE_DELIVERIES_SQL).fetchall())


def test_alerts_across_restarts(spark, tmp_root):
    from scanboard.plans.streams import LEAD_ALERTS_SQL
    from scanboard.streaming import activity
    from tests.conftest import duck, norm_rows

    src = data_dir("sf0.001")
    feed = os.path.join(tmp_root, "feed")
    for name in ("scans", "leads"):
        os.makedirs(os.path.join(feed, name))
    shutil.copy(os.path.join(src, "profiles.parquet"), os.path.join(feed, "profiles.parquet"))
    tables = {"scans": pq.read_table(os.path.join(src, "scans.parquet")).sort_by("received_at"),
              "leads": pq.read_table(os.path.join(src, "leads.parquet")).sort_by("created_at")}
    dirs = {k: (os.path.join(tmp_root, k, "out"), os.path.join(tmp_root, k, "ckpt")) for k in ("alerts", "weeks")}
    for i in range(2):
        for n, t in tables.items():
            step = (t.num_rows + 1) // 2
            pq.write_table(t.slice(i * step, step), os.path.join(feed, n, f"part-{i}.parquet"))
        alerts = activity.lead_alerts(spark, feed, dirs["alerts"][0], dirs["alerts"][1], files_per_batch=1)
    assert norm_rows(alerts.collect()) == norm_rows(duck(src).sql(LEAD_ALERTS_SQL).fetchall())


def test_closed_weeks_plus_recovery_equal_batch(spark, tmp_root):
    from scanboard.plans.streams import WEEKLY_WINDOWS_STREAM_SQL
    from scanboard.streaming import activity
    from tests.conftest import duck, norm_rows

    src = data_dir("sf0.001")
    feed = os.path.join(tmp_root, "feed")
    for name in ("scans", "leads"):
        os.makedirs(os.path.join(feed, name))
    shutil.copy(os.path.join(src, "profiles.parquet"), os.path.join(feed, "profiles.parquet"))
    tables = {"scans": pq.read_table(os.path.join(src, "scans.parquet")).sort_by("scanned_at"),
              "leads": pq.read_table(os.path.join(src, "leads.parquet")).sort_by("created_at")}
    out, ckpt = os.path.join(tmp_root, "weeks"), os.path.join(tmp_root, "ckpt")
    for i in range(3):
        for n, t in tables.items():
            step = (t.num_rows + 2) // 3
            pq.write_table(t.slice(i * step, step), os.path.join(feed, n, f"part-{i}.parquet"))
        emitted = activity.closed_weeks_stream(spark, feed, out, ckpt, files_per_batch=1)
    # Each closed week is written once.
    assert emitted.count() == emitted.select("profile_id", "week_start").distinct().count()
    scans = read_table(spark, src, "scans")
    leads = read_table(spark, src, "leads")
    fixes = activity.recover_weeks(emitted, scans, leads)
    final = (emitted.join(fixes.select("profile_id", "week_start"), ["profile_id", "week_start"], "left_anti")
             .unionByName(fixes))
    assert norm_rows(final.collect()) == norm_rows(duck(src).sql(WEEKLY_WINDOWS_STREAM_SQL).fetchall())


def test_closed_weeks_job_equals_batch(spark):
    from scanboard.plans.streams import WEEKLY_WINDOWS_STREAM_SQL, weekly_windows_stream
    from tests.conftest import duck, norm_rows

    src = data_dir("sf0.001")
    got = weekly_windows_stream(spark, src)
    assert norm_rows(got.collect()) == norm_rows(duck(src).sql(WEEKLY_WINDOWS_STREAM_SQL).fetchall())


def test_streams_read_folder_tables(spark, tmp_root):
    """Tables as Spark writes them, folders named like the single files."""
    from scanboard.plans import streams

    src = data_dir("sf0.001")
    for name in ("billing_events", "scans", "card_taps", "leads", "profiles"):
        read_table(spark, src, name).repartition(2).write.parquet(os.path.join(tmp_root, f"{name}.parquet"))
    for job in (streams.subscription_stream, streams.dedupe_deliveries, streams.weekly_windows_stream,
                streams.live_counters, streams.lead_alerts):
        assert sorted(map(str, job(spark, tmp_root).collect())) == sorted(map(str, job(spark, src).collect())), job


def test_late_tap_counts_and_smallest_seq_wins(spark, tmp_root):
    """A tap dated days before the first batch counts; of two files in one batch the smaller seq is first."""
    from datetime import datetime

    from scanboard.sources.schemas import SCHEMAS
    from scanboard.streaming import activity

    def write(name, part, rows):
        rows = [tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(os.path.join(tmp_root, f"{name}.parquet"))

    out, ckpt = os.path.join(tmp_root, "out"), os.path.join(tmp_root, "ckpt")
    write("profiles", 0, [{"id": "a", "user_id": "u"}])
    write("scans", 0, [])
    write("leads", 0, [])
    tap = {"profile_id": "a", "channel": "phone"}
    write("card_taps", 0, [{**tap, "tap_id": 1, "tapped_at": datetime(2026, 1, 10)}])
    activity.live_counters(spark, tmp_root, out, ckpt)
    write("card_taps", 1, [{**tap, "tap_id": 2, "tapped_at": datetime(2026, 1, 5)}, {**tap, "tap_id": 1, "tapped_at": datetime(2026, 1, 10)}])
    assert [r.taps for r in activity.live_counters(spark, tmp_root, out, ckpt).collect()] == [2]

    event = {"event_id": "e", "received_at": datetime(2026, 1, 1), "created": 1, "type": "invoice.paid", "livemode": True}
    write("billing_events", 0, [{**event, "seq": 1000}] + [{**event, "event_id": f"x{k}", "seq": 1001 + k} for k in range(50)])
    write("billing_events", 1, [{**event, "seq": 0}])
    first = SB.dedupe_deliveries(spark, tmp_root, f"{out}2", f"{ckpt}2").where("event_id = 'e'").collect()
    assert [r.seq for r in first] == [0]


def test_repeats_without_a_day_are_recognised(spark, tmp_root):
    from scanboard.operators.ingest import append_new
    from scanboard.streaming.common import commit_batch, not_applied

    rows = spark.sql("select 'a' id, date'2026-01-05' day union all select 'b', null")
    commit_batch(spark, f"{tmp_root}/state", 0, {"counted": rows})
    assert not_applied(rows, f"{tmp_root}/state", "counted", 1, ["id"], "day").count() == 0
    for _ in range(2):
        append_new(spark, rows, f"{tmp_root}/table", "id", "day")
    assert spark.read.parquet(f"{tmp_root}/table").count() == 2

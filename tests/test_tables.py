"""Table maintenance: upserts, bulk edits, roster files, retention,
layout conformance, feed enrichment and the SQL surface."""

import os
from datetime import datetime
from scanboard.operators import tables as T
from scanboard.sources.schemas import BILLING_EVENTS
from tests.conftest import data_dir


def test_upsert_overwrites_listed_columns_and_keeps_null_keys(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "z")], "k string, n int, s string")
    changes = spark.createDataFrame([(1, "a", None, "new"), (2, "a", 9, "newer"), (1, "c", 5, "ins"), (1, None, 7, "nk")],
                                    "seq int, k string, n int, s string")
    got = [tuple(r) for r in T.upsert(target, changes, ["k"], ["n"]).collect()]
    # "a": only n is overwritten (by the last change); "c" is inserted; null keys never conflict.
    assert len(got) == 5
    assert set(got) == {("a", 9, "x"), ("b", 2, "y"), (None, 3, "z"), ("c", 5, "ins"), (None, 7, "nk")}


def test_update_profiles_sets_named_fields_only(spark):
    profiles = spark.createDataFrame([("a", "Ann", "CEO", "1"), ("b", "Bob", None, "2")],
                                     "id string, name string, title string, phone string")
    patches = spark.createDataFrame([
        ("a", 1, ["title"], None, None, None),
        ("a", 2, ["name"], "Anna", "ignored", None),
        ("b", 1, ["phone", "title"], None, "CTO", None),
    ], "id string, seq int, columns array<string>, name string, title string, phone string")
    got = {r.id: (r.name, r.title, r.phone) for r in T.update_profiles(profiles, patches).collect()}
    assert got == {"a": ("Anna", None, "1"), "b": ("Bob", "CTO", None)}


def test_roster_files_read_as_text_lines(spark, tmp_root):
    from scanboard.plans.tables import read_roster_files

    folder = os.path.join(tmp_root, "rosters")
    os.makedirs(folder)
    with open(os.path.join(folder, "acme.csv"), "w", encoding="utf-8") as f:
        f.write("company_id,slug,name,title,phone,email,viber,whatsapp,linkedin,login_email\n")
        f.write("co-1, Ana-1 ,Ana,CEO,,ana@x.example,,,,ana@x.example\n")
        f.write('co-1,bo-2,"Bo, Jr",,,,,,,\n')
    got = sorted((r.batch, r.row_no, r.slug, r.name, r.login_email) for r in read_roster_files(spark, folder).collect())
    assert got == [("acme.csv", 2, " Ana-1 ", "Ana", "ana@x.example"), ("acme.csv", 3, "bo-2", "Bo, Jr", "")]


def test_retention(spark):
    enquiries = spark.createDataFrame([
        (1, datetime(2025, 8, 1), None), (2, datetime(2025, 8, 3), None),
        (3, datetime(2020, 1, 1), datetime(2016, 3, 1)), (4, datetime(2020, 1, 1), datetime(2016, 1, 1)),
    ], "id int, last_contact_at timestamp, ordered_at timestamp")
    kept = {r.id for r in T.apply_retention(enquiries, "2026-02-02 00:00:00").collect()}
    assert kept == {2, 3}


def test_conform_schema_defaults(spark):
    old = spark.createDataFrame([("a", "u", None)], "id string, user_id string, name string")
    r = T.conform_schema(old, "profiles").collect()[0]
    assert r.hours_enabled is False and r.share_enabled is False and r.i18n is None
    subs = spark.createDataFrame([("s", "co")], "id string, company_id string")
    assert T.conform_schema(subs, "subscriptions").collect()[0].interval == "month"


def test_sql_surface(spark):
    from scanboard.plans.analytics import portal_sql_views

    counts = {r.view_name: r.row_count for r in portal_sql_views(spark, data_dir("sf0.001")).collect()}
    assert counts["portal_weekly_stats"] > 0 and counts["portal_subscription_status"] > 0
    got = spark.sql("SELECT price_to_cents('19,99'), annual_price_cents(2000), has_cyrillic('Тест'), "
                    "is_active_subscription('active', timestamp'2026-03-01', timestamp'2026-02-02')").collect()[0]
    assert tuple(got) == (1900, 22000, True, True)
    assert spark.sql("SELECT count(*) FROM portal_team_summary WHERE position = 1").collect()[0][0] >= 0

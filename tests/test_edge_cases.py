"""Hand-built rows for the decisions each job makes, including odd rows."""

from datetime import datetime

from pyspark.sql import functions as F

from scanboard.functions import form_encode, html_escape, leading_int, normalize_text, to_cents, transliterate_bg, \
    uri_component
from scanboard.operators import engagement as E
from scanboard.operators import subscriptions as S
from scanboard.sources.schemas import LEADS, PROFILES, SCANS, SUBSCRIPTIONS

AS_OF = "2024-01-31 00:00:00"


def profile(**kw):
    row = {f.name: None for f in PROFILES.fields}
    row.update({"hours_enabled": False, "share_enabled": False})
    row.update(kw)
    return row


def test_weekly_window_bounds_and_emails(spark):
    profiles = spark.createDataFrame([
        profile(id="a", user_id="u1", email="a@x.example"),
        profile(id="b", user_id="u2", email=None),
        profile(id="c", user_id="u3", email=""),
        profile(id="d", user_id="u4", email=" "),
    ], PROFILES)
    scans = spark.createDataFrame([
        (1, "a", datetime(2024, 1, 24, 0, 0, 0), datetime(2024, 1, 24), None, None, None, None, None),
        (1, "a", datetime(2024, 1, 24, 0, 0, 0), datetime(2024, 1, 24), None, None, None, None, None),
        (2, "a", datetime(2024, 1, 23, 23, 59, 59, 999999), datetime(2024, 1, 24), None, None, None, None, None),
        (3, "a", datetime(2024, 2, 5), datetime(2024, 2, 5), None, None, None, None, None),
        (4, None, datetime(2024, 1, 30), datetime(2024, 1, 30), None, None, None, None, None),
    ], SCANS)
    leads = spark.createDataFrame([], LEADS)
    rows = {r.profile_id: r for r in E.weekly_stats(profiles, scans, leads, AS_OF).collect()}
    assert set(rows) == {"a", "d"}
    assert rows["a"].scans == 2 and rows["a"].leads == 0
    assert rows["d"].scans == 0


def test_counts_never_multiply(spark):
    profiles = spark.createDataFrame([profile(id="a", user_id="u", company_id="co", saves_count=None)], PROFILES)
    scans = spark.createDataFrame([(i, "a", datetime(2024, 1, 2), datetime(2024, 1, 2), None, None, None, None, None)
                                   for i in range(3)], SCANS)
    leads = spark.createDataFrame([(i, "a", datetime(2024, 1, 2), None, None, None, None) for i in range(2)], LEADS)
    r = E.card_totals(profiles, scans, leads).collect()[0]
    assert (r.scans, r.leads, r.saves) == (3, 2, 0)


def test_column_functions(spark):
    df = spark.createDataFrame([
        ("A&B <\"x\">'", "a b!", "19.99", "7x", "Тест Примеров"),
        ("  a   b \t", "Щит", "1.005", " 12", "Щука юг"),
        (None, None, "-5", "x", None),
    ], "t string, u string, p string, s string, n string")
    got = df.select(html_escape("t").alias("h"), uri_component("u").alias("u"), to_cents(F.col("p")).alias("c"),
                    leading_int("s").alias("i"), transliterate_bg("n").alias("n"),
                    normalize_text("t").alias("norm"), form_encode("u").alias("f")).collect()
    assert got[0].h == "A&amp;B &lt;&quot;x&quot;&gt;'"
    assert got[0].u == "a%20b!"
    assert got[0].c == 1999 and got[1].c == 100 and got[2].c is None
    assert got[0].i == 7 and got[1].i == 12 and got[2].i is None
    assert got[0].n == "Test Primerov" and got[1].n == "Shtuka yug"
    assert got[1].norm == "a b"
    assert got[1].u == "%D0%A9%D0%B8%D1%82"
    assert got[0].f == "a+b%21"


def test_expiry_boundary_and_rerun(spark):
    subs = spark.createDataFrame([
        ("s1", "co", "b1", "team5", 5, 600, "active", datetime(2024, 1, 31), "month", None, None, None, None,
         datetime(2024, 1, 1), datetime(2024, 1, 1)),
        ("s2", "co", "b1", "team5", 5, 600, "active", datetime(2024, 1, 31, 0, 0, 1), "month", None, None, None, None,
         datetime(2024, 1, 1), datetime(2024, 1, 1)),
    ], SUBSCRIPTIONS)
    new, expired = S.expire_subscriptions(subs, AS_OF)
    assert [r.id for r in expired.collect()] == ["s1"]
    _, again = S.expire_subscriptions(new, AS_OF)
    assert again.count() == 0


def _event(seq, etype, obj, received=datetime(2024, 1, 10)):
    return (seq, f"ev{seq}", received, 0, etype, False, {"object": obj})


def _obj(**kw):
    base = {"id": None, "object": None, "client_reference_id": None, "customer": None, "subscription": None,
            "status": None, "payment_status": None, "parent": None, "metadata": None, "current_period_end": None,
            "trial_end": None}
    base.update(kw)
    return base


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from scanboard.plans import engagement
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = sorted(tuple(r) for r in engagement.scan_heatmap(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == sorted(tuple(r) for r in engagement.scan_heatmap(spark, d).collect())


def test_working_hours_validation(spark):
    from scanboard.operators.directory import working_status

    rows = [
        ("ok", True, '{"days": [1], "from": "00:00", "to": "23:59"}'),
        ("junk", True, '{"days": [1], "from": "00:00", "to": "23:59"} x'),
        ("bad_day", True, '{"days": [8], "from": "00:00", "to": "23:59"}'),
        ("bad_hour", True, '{"days": [1], "from": "24:00", "to": "23:59"}'),
        ("text_day", True, '{"days": ["1"], "from": "00:00", "to": "23:59"}'),
        ("off", False, '{"days": [1], "from": "00:00", "to": "23:59"}'),
        ("list", True, '[1, 2]'),
        ("overnight", True, '{"days": [7], "from": "22:00", "to": "03:00"}'),
    ]
    cards = spark.createDataFrame([profile(id=i, user_id="u", hours_enabled=on, working_hours=w) for i, on, w in rows],
                                  PROFILES)
    # 2026-02-02 00:00 UTC is Monday 02:00 in Sofia: inside Sunday's overnight range.
    got = {r.profile_id: r.status for r in working_status(cards, "2026-02-02 00:00:00").collect()}
    assert got == {"ok": "open", "junk": None, "bad_day": None, "bad_hour": None, "text_day": None, "off": None,
                   "list": None, "overnight": "open"}


def test_digest_summary_with_receipts(spark):
    stats = spark.createDataFrame([("a", "A", "a@x.example", 1, 0), ("b", "B", "b@x.example", 0, 2),
                                   ("c", "C", "c@x.example", 0, 0), ("d", "D", "", 3, 0)],
                                  "profile_id string, name string, email string, scans bigint, leads bigint")
    receipts = spark.createDataFrame([("a", True), ("b", False), ("c", True)], "profile_id string, delivered boolean")
    r = E.digest_summary(stats, receipts).collect()[0]
    assert (r.profiles, r.queued, r.skipped, r.sent, r.failed) == (4, 2, 2, 1, 1)
    plain = E.digest_summary(stats).collect()[0]
    assert (plain.profiles, plain.queued, plain.skipped) == (4, 2, 2)


def test_outcome_record(spark):
    from scanboard.operators.common import outcome_record

    df = spark.createDataFrame([("ok", "card-1", 3), ("no_seats", None, None)], "code string, pid string, used bigint")
    got = [r.j for r in df.select(outcome_record("code", as_json=True, profile_id=F.col("pid"),
                                                 seats_used=F.col("used")).alias("j")).collect()]
    assert got == ['{"ok":true,"code":"ok","profile_id":"card-1","seats_used":3}', '{"ok":false,"code":"no_seats"}']

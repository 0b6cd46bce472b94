"""Properties: partitioning does not change results, viewers see only their
own company, and repeatable jobs change nothing when rerun."""

from hypothesis import given, settings
from hypothesis import strategies as st

from scanboard.operators import tables as T
from scanboard.plans import access
from tests.conftest import data_dir, norm_rows


def test_viewers_see_only_their_company(spark):
    d = data_dir("odd")
    admins = {r.user_id: r.company_id for r in spark.read.parquet(f"{d}/company_admins.parquet").collect()}
    for job in (access.team_summary, access.employee_leads):
        rows = job(spark, d).collect()
        cards = {r.id: r.company_id for r in spark.read.parquet(f"{d}/profiles.parquet").collect()}
        assert all(cards[r.profile_id] == admins[r.viewer_id] for r in rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)), max_size=8))
def test_upsert_is_repeatable(spark, changes):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    ch = spark.createDataFrame([(i, k, n) for i, (k, n) in enumerate(changes)], "seq int, k string, n int")
    once = T.upsert(target, ch, ["k"], ["n"])
    keyed = ch.where("k IS NOT NULL")
    twice = T.upsert(once.where("k IS NOT NULL"), keyed, ["k"], ["n"])
    assert norm_rows(twice.collect()) == norm_rows(once.where("k IS NOT NULL").collect())


def cents_model(text):
    import re

    if text is None:
        return None
    ws = "\t\n\x0b\f\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
    m = re.match("^[" + ws + "]*" + r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))", text)
    if not m:
        return None
    amount = float(m.group(1))
    return int((amount * 100 + 0.5) // 1) if amount >= 0 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\A[ +\-]?[0-9]{0,4}([.,][0-9]{0,3})?[a-z ]?\Z", fullmatch=True),
                          st.text(alphabet=" 0123456789.,-+ab", max_size=8)), min_size=1, max_size=40))
def test_to_cents_matches_model(spark, texts):
    from pyspark.sql import functions as F

    from scanboard.functions import to_cents

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", to_cents(F.col("t")).alias("c")).collect()}
    assert got == {i: cents_model(t) for i, t in enumerate(texts)}

"""SQL table functions of the portal against its jobs, for single viewers and times."""

from pyspark.sql import functions as F

from scanboard.operators import engagement
from scanboard.plans import access, sql_functions
from scanboard.sources import TableSet
from tests.conftest import data_dir


def test_functions_answer_for_a_viewer_and_a_time(spark):
    d, at = data_dir("sf0.001"), "2026-01-10 00:00:00"
    sql_functions.register_portal_functions(spark, d)
    t = TableSet(spark, d)
    scans, leads = t.scans.where(F.col("scanned_at") < at), t.leads.where(F.col("created_at") < at)
    cards = engagement.team_summary(t.company_admins, t.subscriptions, t.profiles, scans, leads, at).collect()
    shown = engagement.employee_leads(t.company_admins, t.subscriptions, t.profiles, leads, at).collect()
    viewers = sorted({r.viewer_id for r in cards})
    outsider = next(r.id for r in t.accounts.collect() if r.id not in viewers)
    assert viewers
    for viewer in [*viewers[:2], outsider]:
        got = spark.sql(f"SELECT * FROM team_summary('{viewer}', TIMESTAMP '{at}')").collect()
        assert sorted((r.profile_id, r.scans, r.saves, r.leads) for r in got) == sorted(
            (r.profile_id, r.scans, r.saves, r.leads) for r in cards if r.viewer_id == viewer)
    one = shown[0]
    got = spark.sql(f"SELECT lead_id FROM employee_leads('{one.viewer_id}', '{one.profile_id}', TIMESTAMP '{at}')").collect()
    assert len(got) == sum(r.viewer_id == one.viewer_id and r.profile_id == one.profile_id for r in shown)
    for offer in access.offer_for_users(spark, d).take(2):
        assert tuple(spark.sql(f"SELECT * FROM business_offer('{offer.user_id}')").first()) == tuple(offer)[1:]
    weekly = engagement.weekly_stats(t.profiles, t.scans, t.leads, at, bounded=True)
    assert sorted(weekly.collect()) == sorted(sql_functions.portal_sql_functions(spark, d, at).collect())

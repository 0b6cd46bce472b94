"""Written outputs: versioned commits, the digest outbox and CSV exports."""

import csv
import glob
import os

from scanboard.plans import engagement, tables
from scanboard.sources.sinks import commit_tables, committed_versions, read_committed, write_version
from tests.conftest import data_dir


def test_only_committed_versions_are_read(spark, tmp_root):
    root = os.path.join(tmp_root, "store")
    commit_tables(spark, root, "v1", {"t": spark.createDataFrame([(1,)], "x int")})
    commit_tables(spark, root, "v2", {"t": spark.createDataFrame([(2,)], "x int")})
    # A version written without its marker (a job that died) stays invisible.
    write_version(spark.createDataFrame([(3,)], "x int"), root, "t", "v3")
    assert committed_versions(spark, root) == ["v1", "v2"]
    assert [r.x for r in read_committed(spark, root, "t").collect()] == [2]
    assert [r.x for r in read_committed(spark, root, "t", "v1").collect()] == [1]


def test_digest_outbox_replaces_its_run(spark, tmp_root):
    d = data_dir("sf0.001")
    out = os.path.join(tmp_root, "outbox")
    first = sorted(engagement.weekly_digest_outbox(spark, d, outbox_root=out).collect())
    engagement.weekly_digest_outbox(spark, d, outbox_root=out)
    runs = os.listdir(out)
    assert len(runs) == 1
    written = sorted(spark.read.parquet(os.path.join(out, runs[0])).collect())
    assert written == first
    preview = engagement.weekly_digest_outbox(spark, d, preview=True, outbox_root=os.path.join(tmp_root, "none"))
    assert preview.count() == engagement.weekly_stats(spark, d).count()
    assert not os.path.exists(os.path.join(tmp_root, "none"))


def test_lead_export_csv_round_trips(spark, tmp_root):
    d = data_dir("odd")
    out = os.path.join(tmp_root, "leads_csv")
    rows = {r.lead_id: r for r in tables.export_leads(spark, d, out_path=out).collect()}
    seen = {}
    for path in glob.glob(os.path.join(out, "company_id=*", "*.csv")):
        company = os.path.basename(os.path.dirname(path)).split("=", 1)[1]
        with open(path, encoding="utf-8", newline="") as f:
            for rec in csv.DictReader(f):
                seen[int(rec["lead_id"])] = (company, rec["client_message"])
    assert set(seen) == set(rows)
    for lead_id, r in rows.items():
        # Messages with commas, quotes and line breaks come back intact; empty and null both read as empty.
        assert seen[lead_id] == (r.company_id, r.client_message or "")

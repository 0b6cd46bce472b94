"""Text, ingest and reconciliation jobs against Python models."""

import os
import re

import pyarrow.parquet as pq
import pytest

from scanboard.plans import tables
from tests.conftest import data_dir
from tests.test_request_models import norm

WS = "\t\n\u000b\f\r   " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　﻿"


def rows(folder, name):
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


def folders():
    return [f for f in ("odd", "sf0.001") if os.path.isdir(data_dir(f))]


def fill(template, m):
    return re.sub(r"\$(\d)", lambda g: m.group(int(g.group(1))) or "" if int(g.group(1)) <= m.re.groups else "",
                  template)


def strip_ws(s):
    return s.strip(WS) if s is not None else None


@pytest.mark.parametrize("folder", folders())
def test_lead_ingest(spark, folder):
    want = {}
    for ld in rows(folder, "leads"):
        name = strip_ws(ld["client_name"]) or None
        phone = strip_ws(ld["client_phone"]) or None
        email = (strip_ws(ld["client_email"]) or "").lower() or None
        want[ld["id"]] = (name, phone, email, ld["client_message"], f"New enquiry from Card Site ({name or ''})")
    got = {r.id: (r.client_name, r.client_phone, r.client_email, r.client_message, r.subject)
           for r in tables.lead_ingest(spark, data_dir(folder)).collect()}
    assert got == want


def vesc(s):
    s = s.replace("\\", "\\\\").replace(",", "\\,").replace(";", "\\;")
    return re.sub(r"\r\n|\r|\n", "\\\\n", s)


@pytest.mark.parametrize("folder", folders())
def test_scan_quarantine(spark, folder, tmp_root):
    ids = {p["id"] for p in rows(folder, "profiles")}
    want = {}
    for s in rows(folder, "scans"):
        if s["profile_id"] is None:
            want[s["scan_id"]] = "null_card"
        elif s["profile_id"] not in ids:
            want[s["scan_id"]] = "unknown_card"
    out = os.path.join(tmp_root, "ingest")
    clean = tables.scan_ingest(spark, data_dir(folder), out_root=out)
    quarantine = {r.scan_id: r.reason for r in spark.read.parquet(f"{out}/scans_quarantine").collect()}
    assert quarantine == want
    first = spark.read.parquet(f"{out}/scans").count()
    tables.scan_ingest(spark, data_dir(folder), out_root=out)
    again = spark.read.parquet(f"{out}/scans")
    assert again.count() == first == clean.count() == again.select("scan_id").distinct().count()

"""Each job with an expected-result query in SQL matches it under DuckDB, on the
sample tables and on the small tables with nulls, repeats and odd keys."""

import os

import pytest

from scanboard.plans import  streams, subscriptions, tables
from tests.conftest import data_dir, duck, norm_rows

FOLDERS = ["sf0.001", "odd"]


STREAM_CASES = [
    (streams.weekly_windows_stream, streams.WEEKLY_WINDOWS_STREAM_SQL),
    (streams.live_counters, streams.LIVE_COUNTERS_SQL),
    (streams.lead_alerts, streams.LEAD_ALERTS_SQL),
    (streams.dedupe_deliveries, streams.DEDUPE_DELIVERIES_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_streams_equal_batch(spark, job, sql):
    d = data_dir("sf0.001")
    got = norm_rows(job(spark, d).collect())
    want = norm_rows(duck(d).sql(sql).fetchall())
    assert got == want

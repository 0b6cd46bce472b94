import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ["accounts", "profiles", "scans", "card_taps", "leads", "subscriptions", "company_admins",
          "business_offers", "billing_events", "portal_requests", "roster_rows", "phrasebook",
          "page_segments", "enquiries", "delivery_receipts"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from scanboard.session import SESSION_CONF

    b = (SparkSession.builder.master("local[4]").appName("scanboard-tests")
         .config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false"))
    for k, v in SESSION_CONF.items():
        b = b.config(k, v)
    s = b.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scanboard-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture
def tmp_root():
    return tempfile.mkdtemp(prefix="scanboard-test-")


def duck(sf_dir: str):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def norm_rows(rows):
    import collections
    import datetime

    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, datetime.datetime) and v.tzinfo is not None:
                v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            if isinstance(v, float):
                v = round(v, 9)
            vals.append(v)
        out.append(tuple(vals))
    return collections.Counter(out)

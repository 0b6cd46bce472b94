"""Session settings the jobs rely on, and the shared folder for written tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions and splits skewed join partitions (a
# single popular card can hold a tenth of all scans).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "scanboard") -> SparkSession:
    """A local session for development and tests; clusters bring their own."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs compare timestamps with literal instants; those are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder for written tables, checkpoints and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only when none is set (a
    local run) is a fresh local folder created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="scanboard-")
        sc.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique subfolder of the shared folder for one run of one job."""
    import uuid

    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a new folder of the shared folder and read it back.

    For steps that are repeated many times.  Unlike a checkpoint, the table
    read back has its real size; a checkpoint keeps the planner's estimate,
    and where each round joins the last one with itself, that estimate
    doubles its digits every round until planning takes for ever.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so it works on any store."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Grouped-map jobs run library functions on the executors.  The package
    is zipped in memory, written once to the shared folder under a name
    derived from its content, and added to the context from there.
    """
    import hashlib
    import importlib.util
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_scanboard_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(importlib.util.find_spec("scanboard").origin))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for folder, _, files in sorted(os.walk(pkg_dir)):
            for f in sorted(files):
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    info = zipfile.ZipInfo(os.path.relpath(full, root), date_time=(1980, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        z.writestr(info, fh.read())
    data = buf.getvalue()
    path = f"{shared_dir(spark).rstrip('/')}/pyfiles/scanboard-{hashlib.sha256(data).hexdigest()[:16]}.zip"
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        out = fs.create(jpath, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(path)
    sc._scanboard_shipped = True

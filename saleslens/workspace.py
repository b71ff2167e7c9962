"""Where the library keeps intermediate results.

Jobs that must cut lineage (stable range partitions for exact ranks) or that
reuse one cleaned table across many reports write into the shared folder
named by the session's ``spark.checkpoint.dir``, which every executor must see
(HDFS, object store, NFS). Only a local session may leave it unset.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()
_staged: dict[tuple, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), registered
    with the Spark context when only the configuration names it.

    A session on one machine that names none gets a temporary folder; on a
    cluster that is an error, since executors would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^,]*(,\s*\d+)?\])?", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="saleslens-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the library's folder inside the checkpoint folder."""
    return "/".join([checkpoint_dir(spark).rstrip("/"), "saleslens", *parts])


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path for one intermediate result."""
    return work_path(spark, kind, uuid.uuid4().hex)


def lasting_path(spark: SparkSession, kind: str, job: str, source: str) -> str:
    """Where a job keeps its tables and progress for the input at ``source``.
    It stays the same when that input grows and in later sessions (which each
    get a checkpoint folder of their own below the configured one), so the next
    run goes on there."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return "/".join([root.rstrip("/"), "saleslens", kind, job, hashlib.sha256(source.encode()).hexdigest()[:24]])


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Identifies the content behind a path by the listing of its files
    (name, length, modification time), so a changed input is restaged."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    digest = hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()
    return digest[:24]


def stage(spark: SparkSession, key: tuple, build) -> DataFrame:
    """Write ``build()`` once per key as Parquet in the work folder and return
    a scan of it, so later queries get a plain columnar scan with filter and
    column pushdown instead of recomputing the lineage."""
    app = spark.sparkContext.applicationId
    full_key = (app, *key)
    with _lock:
        path = _staged.get(full_key)
    if path is None:
        digest = hashlib.sha256(repr(full_key).encode()).hexdigest()[:24]
        path = work_path(spark, "staged", digest, uuid.uuid4().hex)
        build().write.mode("errorifexists").parquet(path)
        with _lock:
            _staged[full_key] = path
    return spark.read.parquet(path)


def stored(df: DataFrame, kind: str, compression: str | None = None) -> DataFrame:
    """Write an intermediate result once to the work folder and return a scan
    of it: later steps neither recompute it nor depend on the executors that
    made it, and joins see its real size. The copy goes when the session ends."""
    spark = df.sparkSession
    path = fresh_path(spark, kind)
    # Nobody asks for this result's shuffle files again, so they go at once.
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        df.write.mode("errorifexists").parquet(path, compression=compression)
    finally:
        spark.conf.set(setting, before)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)

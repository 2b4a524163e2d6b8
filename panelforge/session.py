"""Session settings and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "panelforge",
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: adaptive execution on, ANSI mode on, UI off.

    On a cluster pass ``master=None`` and let spark-submit decide; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions anyway).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (earliest review per business) lives on disk in RocksDB, not
        # in executor memory, so it can grow with the number of businesses.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


_CHECKPOINT_SET: dict = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint root (``spark.checkpoint.dir``, a static setting the
    cluster names). In local mode without one, a fresh private folder is used for this
    application. On a cluster an unset root is an error: local folders would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    d = spark.conf.get("spark.checkpoint.dir", None) or _CHECKPOINT_SET.get(app)
    if d:
        # DataFrame.checkpoint writes below the context's folder; keep it on this root.
        if _CHECKPOINT_SET.get(app) != d:
            sc.setCheckpointDir(d)
            _CHECKPOINT_SET[app] = d
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    import tempfile
    d = tempfile.mkdtemp(prefix="panelforge-")
    sc.setCheckpointDir(d)
    _CHECKPOINT_SET[app] = d
    return d


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Store a DataFrame as a reliable checkpoint under the session's checkpoint root
    and return the stored copy: its lineage is cut and lost executors recompute nothing
    upstream of it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def files_fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, size, modification time) of every file below the given paths: changes
    whenever any input file is added, removed or rewritten."""
    out = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            out.append((path, None, None))
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            s = it.next()
            out.append((s.getPath().toString(), s.getLen(), s.getModificationTime()))
    return tuple(sorted(out))


_REUSED: dict = {}


def reuse(spark: SparkSession, kind: str, inputs: list[str], build):
    """One object per session, kind and state of the input files.

    Jobs whose stages are stored as checkpoints are built once per session for the
    same unchanged inputs, so several published tables of one run share the stored
    stages instead of recomputing them. Any change to the input files, or a new
    checkpoint folder, builds anew.
    """
    key = (spark.sparkContext.applicationId, ensure_checkpoint_dir(spark), kind,
           files_fingerprint(spark, inputs))
    if key not in _REUSED:
        _REUSED[key] = build()
    return _REUSED[key]

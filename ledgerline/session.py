"""Session helpers: a sensible SparkSession and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins and
# partition counts from runtime statistics; skew-join splitting is kept on as
# a second line of defence behind the explicit hot-key handling in the jobs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = ("org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider")
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_stream_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB, on local
    disk, instead of on the executors' heap.  A state store that the session
    already names stays.

    RocksDB looks up every key before it writes it, only to report how many
    rows the state has (``numRowsTotal``).  That is left out unless the session
    sets ``COUNT_STATE_ROWS``.
    """
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)
    if not spark.conf.get(COUNT_STATE_ROWS, None):
        spark.conf.set(COUNT_STATE_ROWS, "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so on a
    cluster it must be a folder every executor can reach (HDFS, S3, a shared
    mount) and leaving it unset is an error.  The setting is read from the
    session; when it is only in the SQL conf it is also handed to the
    SparkContext so ``DataFrame.checkpoint`` uses it.  Only a ``local``
    master, where driver and executors share one machine, gets a fresh
    temporary folder when nothing is configured.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared "
                "by all executors before running jobs that checkpoint or stream")
        folder = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ledgerline/{purpose}/{uuid.uuid4().hex}"

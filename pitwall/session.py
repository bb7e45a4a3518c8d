"""Session-level settings the jobs rely on.

Jobs that store results (stint tables, landed feeds, CSV snapshots, streaming
sinks and their progress) write under one shared folder.  That folder is
taken from the session: ``pitwall.store.dir`` if it is set, otherwise a
``pitwall`` folder inside ``spark.checkpoint.dir``.  On a cluster both must
name storage every executor can reach (HDFS, S3, ...).
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "pitwall.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if none is set.

    A cluster must configure ``spark.checkpoint.dir`` itself (shared storage).
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="pitwall-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_dir(spark: SparkSession) -> str:
    """Root folder for stored job outputs."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_dir(spark), "pitwall")


def dataset_store(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for outputs derived from the tables in ``data_dir``.

    Outputs of different input folders never mix: the folder name carries the
    input folder's base name and a short hash of its full path.
    """
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm.rstrip("/")) or "data"
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in base)
    return os.path.join(store_dir(spark), f"{safe}-{tag}", *parts)

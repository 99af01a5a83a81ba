"""Storage zones (raw, cleansed, results, quarantine, ...) under a shared folder.

Jobs that publish tables write them below a base folder. On a cluster that is
the shared folder named by ``spark.checkpoint.dir``; it is read from the
session. Only a local-mode session without that setting gets a fresh private
folder, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session lacks one."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        # The context appends a unique child folder; zones live beside it.
        base = current.rsplit("/", 1)[0] if current else None
    if not base:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running publishing jobs")
        base = tempfile.mkdtemp(prefix="caudal-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def workspace(spark: SparkSession, source_dir: str) -> str:
    """Folder for the zones derived from one set of source tables.

    Each source folder gets its own workspace, so jobs over different inputs
    never overwrite each other's tables, while a rerun over the same inputs
    replaces its earlier results.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/caudal/{tag}"


def zone_path(base: str, zone: str, name: str) -> str:
    """Path of dataset ``name`` in ``zone`` below ``base``."""
    return f"{base.rstrip('/')}/{zone}/{name}"


def materialize(df):
    """Write ``df`` to the session's shared checkpoint folder and return it with its
    lineage cut, so later stages (and retries after a lost executor) read the
    written files instead of recomputing the plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

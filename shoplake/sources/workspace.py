"""Where jobs keep the files they write between steps.

On a cluster every job writes under the shared folder that the session names
in ``spark.checkpoint.dir``; a machine-local folder would vanish with the
executor that wrote it. Only a local-mode session without that setting gets a
fresh temporary folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local one only in local mode."""
    found = _configured_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="shoplake-")
    spark.sparkContext.setCheckpointDir(local)
    return (_configured_dir(spark) or local).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shoplake/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, which also cuts its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

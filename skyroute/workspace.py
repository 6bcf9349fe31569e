"""Where jobs put the tables they write.

Jobs that write (copies, ingested tables, exports, stream checkpoints) place their output
in the shared folder the cluster names in ``spark.checkpoint.dir``, so every executor and
a restarted driver see the same files.  Each run gets a fresh sub-folder; nothing here
deletes anything.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of the session.

    On a local master with no folder configured, a fresh temporary folder is created and
    registered as the checkpoint folder; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(_CONF_KEY, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="skyroute-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty location for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/skyroute/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written table.

    Used to cut lineage before a result is both written elsewhere and returned, so the
    plan above it runs once and a lost executor re-reads files instead of recomputing.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session helpers: where jobs keep their tables, checkpoints and stream progress.

Everything a job writes lives below the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage (HDFS, S3, ABFS ...). The setting is
read from the session. Only a local-mode session without the setting gets a
fresh folder of its own, which keeps tests self-contained.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Root folder for written tables and checkpoints, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="partwise-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/partwise/{safe_name(label)}-{uuid.uuid4().hex[:12]}"


def unique_table_name(label: str) -> str:
    """Catalog-safe table name that no other run uses."""
    return f"{safe_name(label)}_{uuid.uuid4().hex[:12]}"


def safe_name(label: str) -> str:
    return re.sub(r"[^0-9a-zA-Z_]", "_", label).lower()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative jobs (graph traversals) so each round starts from stored
    data instead of replaying every earlier round, and survives executor loss.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

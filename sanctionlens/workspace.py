"""Where jobs keep what they write, and how they read it back.

Jobs that store tables, models, checkpoints or stream state put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``DataFrame.checkpoint``.

    A cluster session must name ``spark.checkpoint.dir``; a local session
    without it gets a new private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for "
            "checkpoints, stream state and written tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sanctionlens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/sanctionlens/{label}-{uuid.uuid4().hex[:12]}"


def read_stored(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Any other failure to read is raised: taking it for an empty table would make
    the next write replace what is stored.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Session settings every job relies on, and where jobs may write.

Jobs never read the clock and never write to a machine-local folder on a
cluster: tables a job produces go below ``spark.checkpoint.dir``, the shared
folder the cluster names for checkpoints and intermediate tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators' semantics depend on.

    Publication instants and trading days are UTC; the timestamp parser and
    ``to_date`` follow the session zone, so it is fixed here rather than left
    to the cluster default.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session. Only a local-mode session without the setting gets
    a folder of its own, since a local folder is visible to every task there.
    """
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    try:
        spark_ctx = spark.sparkContext
    except Exception:
        # A Spark Connect client has no context; the server reads the setting.
        spark_ctx = None
    if not base and spark_ctx is not None:
        base = spark_ctx.getCheckpointDir()
    if not base:
        master = (spark_ctx.master if spark_ctx is not None else "") or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set(_CHECKPOINT_KEY, base)
    if spark_ctx is not None and not spark_ctx.getCheckpointDir():
        spark_ctx.setCheckpointDir(base)
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's output, never one that is being read."""
    return f"{shared_dir(spark)}/tidemark/{purpose}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Cuts the lineage (a lost executor recomputes nothing before this point)
    and keeps the plan's partitioning and ordering.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python on executors (the scorer, the trainers) pickle
    functions defined in this package, so workers must be able to import it.
    The package's source is zipped once per application and distributed with
    ``addPyFile``; where it is already installed on the executors this is
    harmless.
    """
    try:
        app = spark.sparkContext.applicationId
    except Exception:
        app = "connect"
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tidemark-code-"), "tidemark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    if app == "connect":
        spark.addArtifacts(archive, pyfile=True)
    else:
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)

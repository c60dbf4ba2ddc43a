"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "bunseki",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library is tested with.

    On a cluster, build the session with the cluster's own settings instead; the
    library only needs adaptive execution on and, for jobs that write tables,
    ``spark.checkpoint.dir`` pointing at a shared folder.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is ``spark.checkpoint.dir`` when the session names one. A local session
    without it gets a fresh temporary folder; a cluster session without it is an
    error, because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return _parent_of_checkpoint(spark)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bunseki-"))
    return _parent_of_checkpoint(spark)


def _parent_of_checkpoint(spark: SparkSession) -> str:
    # setCheckpointDir adds a per-application subfolder; use its parent.
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    return str(path.getParent().toString()).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path, not yet existing, for one run of the job ``name``."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"

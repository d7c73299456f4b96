"""Session settings and the shared work folder.

Jobs that need durable intermediate storage (stream checkpoints, keyed
tables, lineage cuts) write below the folder named by the session setting
``spark.checkpoint.dir``.  On a cluster that must be shared storage; the
library never invents one there.  Only a local-mode session without the
setting gets a private folder, the way a test would set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC instants, adaptive execution with
# partition coalescing and skew-join splitting, Arrow for pandas exchange.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "spendlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the session options the jobs assume (time zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job tables, read from the session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a fresh private folder, which is
    also registered as the context's checkpoint folder.  A cluster session
    without the setting is an error: a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="spendlens-ckpt-")
    sc.setCheckpointDir(root)
    return root


def storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, whichever it is, and the path as that system takes it."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    files, located = storage(spark, path)
    files.mkdirs(located)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder (reliable, not local)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

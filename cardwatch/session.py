"""Session settings and the shared scratch folder that jobs write to.

Streaming checkpoints, sinks, staged tables and saved models of a run go under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock for hour partitions, adaptive
# execution for shuffle sizing and skew, and Arrow for the rare pandas path.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Runtime settings the message and scoring jobs apply to the session they are
# given. Inferring constraints through projections of 30 parsed fields grows
# exponentially with the number of fields and can exhaust the driver's heap
# during planning; the only thing lost is inferred not-null filters.
JOB_SQL_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
}
RECOMMENDED_CONF.update(JOB_SQL_CONF)


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SQL_CONF`` to a running session."""
    for key, value in JOB_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "cardwatch", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this application's intermediate data.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session
    without it gets a new temporary folder, registered as its checkpoint
    folder; a cluster session without it is an error, since a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


class Workspace:
    """A fresh folder under the shared root for one run of one job."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        base = (root or shared_root(spark)).rstrip("/")
        self.root = f"{base}/{job}/{uuid.uuid4().hex[:12]}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps don't compute it again."""
    path = Workspace(df.sparkSession, job).path("rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

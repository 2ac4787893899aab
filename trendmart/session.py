"""Where jobs keep the tables they write, and the settings they expect.

Jobs write into a *run folder* under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so intermediate and published tables sit on storage
every executor can reach and survive the loss of any executor. Each run takes a
fresh folder; nothing outside it is ever replaced or removed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_SETTING = "spark.trendmart.workspace"

# Settings that the jobs are designed around: adaptive execution coalesces small
# shuffles and splits skewed join and rebalance partitions at run time.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for run folders: ``spark.trendmart.workspace`` if set,
    else the session's checkpoint folder."""
    root = spark.conf.get(WORKSPACE_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if checkpoint:
            root = checkpoint.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "no shared folder for job output: set spark.checkpoint.dir (or "
            f"{WORKSPACE_SETTING}) to a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{workspace_root(spark)}/rdd-checkpoints")


@dataclass(frozen=True)
class RunFolder:
    """A fresh folder and catalog database for one run of a job."""

    path: str
    database: str

    def sub(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def new_run(spark: SparkSession, job: str) -> RunFolder:
    """Create a run folder named after the job, with its own catalog database."""
    run_id = uuid.uuid4().hex[:12]
    safe = re.sub(r"[^a-z0-9_]", "_", job.lower())
    path = f"{workspace_root(spark)}/trendmart-runs/{safe}-{run_id}"
    database = f"tm_{safe}_{run_id}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{path}/catalog'")
    return RunFolder(path, database)


def lasting_target(spark: SparkSession, path: str, database: str) -> RunFolder:
    """A folder and catalog database that the same job uses again and again."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{path.rstrip('/')}/catalog'")
    return RunFolder(path.rstrip("/"), database)


def materialize(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a DataFrame as Parquet to ``path`` (a folder of this run) and read it
    back, cutting the lineage so later stages never recompute it.

    ``replace`` lets a retried step rewrite its own folder (for example a
    replayed micro-batch); otherwise an existing folder is an error.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class Markers:
    """Small marker files under one folder on the cluster's file system (via
    Hadoop's FileSystem API), used to record progress that must survive a
    restart of the Spark application."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _fs_path(self, name: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def exists(self, name: str) -> bool:
        fs, path = self._fs_path(name)
        return bool(fs.exists(path))

    def write(self, name: str, text: str = "") -> None:
        fs, path = self._fs_path(name)
        out = fs.create(path, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read(self, name: str) -> str:
        fs, path = self._fs_path(name)
        stream = fs.open(path)
        jvm = self.spark.sparkContext._jvm
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        """Remove something that the caller has made in this run."""
        fs, path = self._fs_path(name)
        fs.delete(path, True)

    def names(self) -> list[str]:
        fs, path = self._fs_path("")
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path))


class Steps:
    """Steps of a job that replaces tables, each of which can be repeated.

    A table can't be replaced while it is read, and a stop in the middle of a
    replacement may leave it half done. Each step therefore writes its new rows to a
    folder of its own first and records that folder. A job repeated with the same
    ``folder`` skips finished steps, replaces from the recorded rows where it had
    come that far, and computes only what was never recorded. Once a table is replaced,
    rows that this run recorded for it are removed again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def record(self, step: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """The rows of a step, worked out and written the first time only."""
        markers = Markers(self.spark, f"{self.folder}/{step}")
        if not markers.exists("_ready"):
            attempt = f"{self.folder}/{step}/attempt-{uuid.uuid4().hex[:8]}"
            materialize(rows(), attempt)
            markers.write("_ready", attempt)
        return self.spark.read.parquet(markers.read("_ready"))

    def replace(self, step: str, rows: Callable[[], DataFrame], write: Callable[[DataFrame], None]) -> None:
        """Record the rows of a step and hand them to ``write``, unless that is done."""
        markers = Markers(self.spark, f"{self.folder}/{step}")
        if markers.exists("_done"):
            return
        own = not markers.exists("_ready")
        write(self.record(step, rows))
        markers.write("_done")
        if own:
            markers.remove(markers.read("_ready").rsplit("/", 1)[1])

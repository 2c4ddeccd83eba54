"""Spark session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the cluster names
in ``spark.checkpoint.dir``: it is shared by every executor, so a lost executor never
takes a written table with it. Only a local session without that setting gets a private
folder of its own (as tests do).
"""

from __future__ import annotations

from collections.abc import Callable
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime sizes
# (broadcasting a side only once its measured size is under the threshold) and splits
# skewed shuffle partitions; UTC keeps timestamps stable across machines.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "sheetsmith",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    A local session without one gets a fresh private folder; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheetsmith-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder that every executor can reach"
    )


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting the lineage.

    Used where one intermediate feeds several branches of a plan, so it is computed once,
    and where a job must survive executor loss without recomputing from the sources.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Folders for the intermediate tables of one run, removed once its outputs are written.

    Only folders handed out by :meth:`path` are ever removed, so nothing a caller passed
    in, and nothing of another run, is touched.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.label = label
        self.paths: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        self.clear()

    def path(self, name: str) -> str:
        """A new folder for one intermediate table of this run."""
        made = run_dir(self.spark, f"{self.label}-{name}")
        self.paths.append(made)
        return made

    def clear(self) -> None:
        """Remove every folder handed out by :meth:`path`."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for made in self.paths:
            target = jvm.org.apache.hadoop.fs.Path(made)
            target.getFileSystem(conf).delete(target, True)
        self.paths.clear()


def written(spark: SparkSession, label: str, make: Callable[[Scratch], DataFrame]) -> DataFrame:
    """Write what ``make`` returns to the shared folder and remove its intermediate tables."""
    with Scratch(spark, label) as scratch:
        return materialize(make(scratch), run_dir(spark, label))

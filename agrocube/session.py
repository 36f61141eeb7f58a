"""Session settings and the shared output folder.

Jobs write their tables below the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors and survives the loss
of any of them, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

TABLES_FOLDER = "spark.agrocube.tables"
# Settings the jobs are designed for. Sessions made elsewhere keep their own
# values; these only apply when a session is built here.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def scaled_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and split settings for an input of ``input_bytes`` on ``cores``.

    The first shuffle of the hourly merge carries about as many bytes as the
    pruned input, so the initial partition count aims at ``target_partition_bytes``
    per partition (at least two waves of tasks); adaptive execution then
    coalesces the later, much smaller exchanges toward the same size.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 << 20),
    }


def build_session(master: str | None = None, app_name: str = "agrocube",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their tables")
    return path.rstrip("/")


def _place(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store Spark reads it from."""
    place, files = _place(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    place, files = _place(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def table_dir(spark: SparkSession, job: str) -> str:
    """Where ``job`` keeps its tables: below the folder in ``spark.agrocube.tables``.

    There later runs replace or resume them and other jobs find them. Without
    that setting every run gets a new folder.
    """
    place = spark.conf.get(TABLES_FOLDER, None)
    return f"{place.rstrip('/')}/{job}" if place else run_dir(spark, job)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/agrocube/{job}/{uuid.uuid4().hex}"

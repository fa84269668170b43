"""Session helpers: recommended settings and shared working folders.

Jobs that write intermediate or final tables take a base folder from the
session's ``spark.checkpoint.dir`` (a folder every executor can reach). Only a
``local`` session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName("factweave")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_library(spark)
    return spark


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; a local session without it gets a new
    temporary folder, which is also registered as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="factweave-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        base = checkpoint_base(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the shared base."""
    return f"{checkpoint_base(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_through(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new shared folder; return the table read back and the folder.

    This cuts the lineage: whatever reads the result again, also after an
    executor is lost, reads files instead of computing ``df`` anew.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that :func:`write_through` made earlier in the same run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once per Spark application.

    Functions that run in Python workers are found there by their module's name,
    so the workers need the package even where only the driver has it installed.
    """
    context = spark.sparkContext
    if getattr(context, "_factweave_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="factweave-"), "factweave.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    context._factweave_shipped = True

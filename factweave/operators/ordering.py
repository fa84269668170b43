"""Numbering rows in a global order, and writing them in that order, without a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factweave.session import write_through


def numbered(rows: DataFrame, group: str, keys: list[str], label: str = "numbered") -> DataFrame:
    """``rows`` with ``position``: the place within ``group``, from 1 without gaps, by ``keys``.

    Rows are dealt by ranges of the order, so a large group spans many partitions. Each partition
    numbers its own rows; one row per partition and group tells how many come before it.
    """
    order = [group, *keys]
    ranged = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().alias("_row")))
    ranged, _ = write_through(ranged, label)
    parts = ranged.groupBy(group, "_part").agg(F.min("_row").alias("_first"),
                                               F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(group, "_part", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return ranged.join(offsets, [group, "_part"]).withColumn(
        "position", F.col("_before") + F.col("_row") - F.col("_first") + 1).drop(
        "_part", "_row", "_first", "_before")


def write_lines(rows: DataFrame, column: str, folder: str, files: int | None = None) -> str:
    """Write ``column`` as text lines, so that files and lines in their order follow ``position``.

    Spark chooses the number of files by the size of the rows unless ``files`` states it.
    """
    ranged = (rows.repartitionByRange(files, "position") if files
              else rows.repartitionByRange("position"))
    (ranged.sortWithinPartitions("position").select(column)
     .write.mode("errorifexists").text(folder))
    return folder

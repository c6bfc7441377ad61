"""Binary files written and read by Spark, and tables staged for one job.

Spark's text writer stores a string's bytes unchanged and ends each row with a
separator of one's choice.  A binary column cast to string therefore becomes a
binary file, written by all executors to any store Spark can write to, and
committed like every other Spark output.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import scratch_path


def write_frames(frames: DataFrame, path: str, separator: str) -> None:
    """Write the rows of the one binary column ``frame``, each followed by ``separator``; a file per partition."""
    frames.select(F.col("frame").cast("string")).write.option("lineSep", separator).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of every file in the folder; a file is read whole by one task."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it from there: what a checkpoint does, but compressed and column by column."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str):
    """Write ``df`` once to shared storage and yield it reread; the files go when the block ends."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

"""Streams of landed objects: arrivals per hour, quarantine, first sightings.

The file listing arrives as a stream of rows (path, modified_at, size_bytes,
body).  None of these jobs depends on the order in which objects arrive or on
how they fall into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.keys import row_md5
from podium.sources import csvtext
from podium.sources.landing import (DROP_PREFIX, ENTRY_FOLDERS, FOLDERS, eligible, folder_of,
                                    name_in_folder)
from podium.streaming.common import BatchLog, reuse_batch, run_to_end


class HourlyArrivals:
    """Objects and bytes per folder in hourly event-time windows.

    Event time is modified_at; windows are whole UTC hours.  There is no
    watermark, so an object however late still lands in its window: the
    aggregate state keeps one row per (folder, hour) - a few thousand per
    year - and each batch emits the windows it changed (update mode) into a
    replay-safe log, whose latest value per window is the result.
    """

    def __init__(self, root: str):
        self.log = BatchLog(f"{root}/windows", "FOLDER string, WINDOW_START timestamp, OBJECTS bigint, "
                                               "BYTES bigint")

    def run(self, landing: DataFrame, checkpoint: str) -> None:
        counts = (landing.select(folder_of().alias("FOLDER"), "modified_at", "size_bytes")
                  .groupBy("FOLDER", F.window("modified_at", "1 hour").alias("w"))
                  .agg(F.count(F.lit(1)).alias("OBJECTS"), F.sum("size_bytes").alias("BYTES"))
                  .select("FOLDER", F.col("w.start").alias("WINDOW_START"), "OBJECTS", "BYTES"))
        run_to_end(counts.writeStream.outputMode("update").foreachBatch(self.log.write), checkpoint)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.log.latest(spark, ["FOLDER", "WINDOW_START"], ["OBJECTS", "BYTES"])


def rejection_reason(prefix: str = DROP_PREFIX) -> Column:
    """The first reason loading refuses an object for, by path and size alone."""
    folder = folder_of(prefix)
    name = name_in_folder(prefix)
    return (F.when(~F.col("path").startswith(prefix) | folder.isNull() | ~folder.isin(*FOLDERS),
                   "outside_folders")
            .when(F.instr(name, "/") > 0, "nested")
            .when(~name.endswith(".csv"), "not_csv")
            .when(name.startswith("_") | name.startswith("."), "hidden")
            .when(F.col("size_bytes") == 0, "empty"))


class LandingQuarantine:
    """Objects loading will not take, with the first applicable reason.

    Reasons that depend on the object alone are written per batch to the
    side table ``rejected``.  For redelivery, each batch logs the body digest
    of every otherwise acceptable object (no bodies are kept); an object is
    redelivered when an object of its folder with the same digest came
    earlier by (modified_at, path), which is decided over the digest log, so
    it holds whatever order the objects arrived in.  Each run ends by writing
    the redelivered objects so far to the side table ``redelivered``.
    """

    def __init__(self, root: str):
        self.rejected = BatchLog(f"{root}/rejected", "PATH string, REASON string, MODIFIED_AT timestamp")
        self.redelivered = BatchLog(f"{root}/redelivered", self.rejected.schema)
        self.digests = BatchLog(f"{root}/digests", "path string, folder string, modified_at timestamp, "
                                                   "size_bytes bigint, digest string")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        reasoned = batch.select("path", "modified_at", "size_bytes", "body", rejection_reason().alias("REASON"))
        self.rejected.write(reasoned.where(F.col("REASON").isNotNull())
                            .select(F.col("path").alias("PATH"), "REASON",
                                    F.col("modified_at").alias("MODIFIED_AT")), batch_id)
        self.digests.write(reasoned.where(F.col("REASON").isNull()).select(
            "path", folder_of().alias("folder"), "modified_at", "size_bytes",
            F.sha2(F.col("body"), 256).alias("digest")), batch_id)

    def run(self, landing: DataFrame, checkpoint: str) -> None:
        run_to_end(landing.writeStream.foreachBatch(reuse_batch(self.process)), checkpoint)
        spark = landing.sparkSession
        last = self.digests.last_batch(spark, before=1 << 62)
        if last is not None:
            self.redelivered.write(self._find_redelivered(spark), last)

    def _find_redelivered(self, spark: SparkSession) -> DataFrame:
        objects = self.digests.read(spark).drop("batch_id").distinct()
        first = objects.groupBy("folder", "digest", "size_bytes").agg(
            F.min(F.struct("modified_at", "path")).alias("first"))
        return (objects.join(first, ["folder", "digest", "size_bytes"])
                .where(F.col("path") != F.col("first.path"))
                .select(F.col("path").alias("PATH"), F.lit("redelivered").alias("REASON"),
                        F.col("modified_at").alias("MODIFIED_AT")))

    def result(self, spark: SparkSession) -> DataFrame:
        """Both side tables; each version of the redelivered objects replaces the one before."""
        redelivered = self.redelivered.read(spark)
        redelivered = redelivered.where(F.col("batch_id") == F.lit(self.redelivered.last_batch(spark, before=1 << 62))).drop("batch_id")
        rejected = self.rejected.read(spark).drop("batch_id").distinct()
        return rejected.unionByName(redelivered)


class FirstSeenAthletes:
    """When each athlete identity first landed, kept as per-identity state.

    Records of eligible entry objects give ATHLETEID = row_md5(Name, Sex,
    NOC, Team); a streaming aggregate keeps, per ATHLETEID, the smallest
    (modified_at, path) seen, so a restart resumes from the checkpointed
    state and a redelivered body (landing later) never changes a row.
    """

    def __init__(self, root: str):
        self.log = BatchLog(f"{root}/first_seen", "ATHLETEID string, FIRST_SEEN_AT timestamp, "
                                                  "FIRST_PATH string")

    @staticmethod
    def _value(name: str) -> Column:
        idx = F.array_position(F.col("columns"), F.lit(name)).cast("int")
        return F.when(idx > 0, csvtext.as_missing(F.get(F.col("fields"), idx)))

    def run(self, landing: DataFrame, checkpoint: str) -> None:
        objects = (landing.where(eligible(DROP_PREFIX, ENTRY_FOLDERS))
                   .select("path", folder_of().alias("folder"), "modified_at", "body"))
        records = csvtext.fail_on_long_records(csvtext.parsed_records(objects))
        ids = records.select(row_md5(*[self._value(c) for c in ("Name", "Sex", "NOC", "Team")]).alias("ATHLETEID"),
                             "modified_at", "path")
        first = ids.groupBy("ATHLETEID").agg(F.min(F.struct("modified_at", "path")).alias("f")).select(
            "ATHLETEID", F.col("f.modified_at").alias("FIRST_SEEN_AT"), F.col("f.path").alias("FIRST_PATH"))
        run_to_end(first.writeStream.outputMode("update").foreachBatch(self.log.write), checkpoint)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.log.latest(spark, ["ATHLETEID"], ["FIRST_SEEN_AT", "FIRST_PATH"])

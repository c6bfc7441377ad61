"""Streams of entry rows: de-duplication and live medal standings.

Both keep the rows they have seen in a table of their own, one part per batch
(see ``run_distinct``), so a repeat arriving in any later batch - also after a
restart - is recognised.  It lies in the shared work folder and takes no memory
per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.keys import encode_fields
from podium.operators.rows import drop_label
from podium.plans.model import IDENTITY, UNION_COLUMNS
from podium.streaming.common import BATCH_COLUMN, BatchLog, run_distinct


def dedup_stream(entries: DataFrame, output: str, checkpoint: str, label: str = "idx") -> None:
    """Append each distinct entry row to ``output`` the first time it is seen.

    ``output`` is a table partitioned by batch id (replay-safe); read it with
    :func:`read_dedup_output`.
    """
    run_distinct(drop_label(entries, label), BatchLog(output), checkpoint)


def read_dedup_output(spark: SparkSession, output: str) -> DataFrame:
    return BatchLog(output).read(spark).drop(BATCH_COLUMN)


def _season_rows(stream: DataFrame, season: str) -> DataFrame:
    rows = drop_label(stream)
    cols = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
            for c, t in zip(UNION_COLUMNS, ["string", "string", "double", "double", "double", "string",
                                           "string", "int", "string", "string", "string", "string",
                                           "string", "bigint"])]
    return rows.select(*cols, F.lit(season).alias("list"))


MEDALS = ("GOLD", "SILVER", "BRONZE", "TOTAL")


class MedalStandings:
    """Live medal table per region over streams of summer and winter entries.

    An entry with a medal counts once for every athlete row of its (Name,
    Sex, NOC), i.e. once per distinct team listed under that identity, and
    its region comes from the identity's code.  So the table is a sum over
    identities of k (number of teams) x m (medal counts).  Each batch of new
    distinct entries appends, bucketed by identity:

    * ``teams``:  its distinct (identity, team) pairs
    * ``medals``: its medal counts per identity

    then computes, for the identities it touched only, the change
    k_new * m_new - k_old * m_old, adds it to the running totals per code
    (one small row per code, kept per batch) and writes the standings per
    region.  A team that appears late multiplies the identity's earlier medals
    too, as in the batch model.  Work per batch follows the touched
    identities, not the history.
    """

    def __init__(self, root: str, regions: DataFrame, buckets: int = 16):
        self.buckets = buckets
        self.teams = BatchLog(f"{root}/teams", "ident string, NOC string, Team string, bucket int",
                              partition_by=["bucket"])
        self.medals = BatchLog(f"{root}/medals", "ident string, NOC string, GOLD bigint, SILVER bigint, "
                                                 "BRONZE bigint, TOTAL bigint, bucket int", partition_by=["bucket"])
        self.totals = BatchLog(f"{root}/totals", "NOC string, GOLD bigint, SILVER bigint, BRONZE bigint, "
                                                 "TOTAL bigint")
        self.rows = BatchLog(f"{root}/rows")
        self.output = f"{root}/standings"
        self.regions = regions

    def _bucket(self):
        return F.pmod(F.xxhash64("ident"), F.lit(self.buckets)).cast("int")

    def _state(self, spark: SparkSession, upto: int, touched: DataFrame | None = None, buckets: list = ()) -> DataFrame:
        """k and m per identity from the logs of batches <= upto, of the touched identities or of all."""
        def scoped(log: BatchLog) -> DataFrame:
            rows = log.read(spark).where(F.col(BATCH_COLUMN) <= upto)
            return rows if touched is None else rows.where(F.col("bucket").isin(buckets)).join(touched, "ident", "left_semi")
        k = scoped(self.teams).select("ident", "Team").distinct().groupBy("ident").agg(
            F.count(F.lit(1)).alias("k"))
        m = scoped(self.medals).groupBy("ident", "NOC").agg(*[F.sum(c).alias(c) for c in MEDALS])
        return m.join(k, "ident", "left").select(
            "ident", "NOC", *[(F.col(c) * F.coalesce(F.col("k"), F.lit(0))).alias(c) for c in MEDALS])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.withColumn("ident", encode_fields(*IDENTITY)).withColumn("bucket", self._bucket())
        self.teams.write(keyed.select("ident", "NOC", "Team", "bucket").distinct(), batch_id)
        medal = F.col("Medal")
        self.medals.write(
            keyed.where(medal.isNotNull()).groupBy("ident", "NOC", "bucket").agg(
                F.count(F.when(medal == "Gold", 1)).alias("GOLD"),
                F.count(F.when(medal == "Silver", 1)).alias("SILVER"),
                F.count(F.when(medal == "Bronze", 1)).alias("BRONZE"),
                F.count(F.lit(1)).alias("TOTAL")), batch_id)
        # Running totals per code = previous totals + new contributions of the
        # touched identities - their old contributions.  Before the first
        # version of the totals there are none, and all identities are touched.
        previous = self.totals.last_batch(spark, before=batch_id)
        if previous is None:
            parts = [self._state(spark, batch_id).select("NOC", *MEDALS)]
        else:
            touched = keyed.select("ident").distinct()
            buckets = [r[0] for r in keyed.select("bucket").distinct().collect()]
            parts = [self._state(spark, batch_id, touched, buckets).select("NOC", *MEDALS)]
            old = self._state(spark, batch_id - 1, touched, buckets)
            parts.append(old.select("NOC", *[(-F.col(c)).alias(c) for c in MEDALS]))
            parts.append(self.totals.read(spark).where(F.col(BATCH_COLUMN) == previous).select("NOC", *MEDALS))
        combined = parts[0]
        for part in parts[1:]:
            combined = combined.unionByName(part)
        totals = combined.groupBy("NOC").agg(*[F.sum(c).cast("bigint").alias(c) for c in MEDALS])
        self.totals.write(totals, batch_id)
        self.standings(spark, batch_id).write.mode("overwrite").parquet(self.output)

    def standings(self, spark: SparkSession, batch_id: int) -> DataFrame:
        totals = self.totals.read(spark).where(F.col(BATCH_COLUMN) == batch_id)
        r = self.regions.select(F.col("NOC").alias("r_noc"), "REGION")
        with_region = totals.join(r, totals["NOC"] == r["r_noc"], "left")
        return (with_region.groupBy("REGION").agg(*[F.sum(c).cast("bigint").alias(c) for c in MEDALS])
                .where(F.col("TOTAL") > 0))

    def run(self, summer: DataFrame, winter: DataFrame, checkpoint: str) -> None:
        rows = _season_rows(summer, "summer").unionByName(_season_rows(winter, "winter"))
        run_distinct(rows, self.rows, checkpoint, self.process)

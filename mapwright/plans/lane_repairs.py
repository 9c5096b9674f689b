"""Match misspelt shipment lanes to the lanes of the rate table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.operators.lookup import LANE, RATE_LANE
from mapwright.session import job_dir, stage
from mapwright.sources.tables import freight_rates, shipments

# Stands between the fields of a lane in one text.
BORDER = "\x1f"


def _plain(c: str) -> Column:
    """A field in lower case without white space around it."""
    return F.lower(F.regexp_replace(c, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", ""))


def _with_keys(lanes: DataFrame, columns) -> DataFrame:
    """Add ``key``: the plain lane itself, and without each of its characters in turn.

    Lanes that differ by one inserted, deleted or replaced character share a key.
    """
    text = F.concat_ws(BORDER, *[_plain(c) for c in columns])
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1))), lambda i: F.concat(
        F.substring("text", F.lit(1), i - 1), F.substring("text", i + 1, F.length("text"))))
    return lanes.withColumn("text", text).withColumn(
        "key", F.explode(F.array_distinct(F.concat(F.array("text"), cut)))).drop("text")


def lane_repairs(ships: DataFrame, rates: DataFrame) -> DataFrame:
    """Shipment lanes without a rate lane of exactly that spelling, and their repair.

    A lane is repaired if exactly one rate lane, as written, is nearest to it: the same
    but for case and white space around fields, or else with one character inserted,
    deleted or replaced.  Returns the lane, ``shipments`` (distinct ids with it),
    ``candidates`` (nearest rate lanes) and ``repaired_carrier``, ``repaired_origin``
    and ``repaired_destination``, NULL without one clear repair.  Lanes with a NULL
    field are left out.
    """
    known = rates.select(*RATE_LANE).dropna().distinct()
    exact = known.select(*[F.col(r).alias(c) for c, r in zip(LANE, RATE_LANE)])
    counted = ships.dropna(subset=LANE).groupBy(*LANE).agg(F.count_distinct("shipment_id").alias("shipments"))
    unknown = counted.join(exact, LANE, "left_anti")
    pairs = _with_keys(unknown.select(*LANE), LANE).join(_with_keys(known, RATE_LANE), "key").drop("key").distinct()
    distance = sum((F.levenshtein(_plain(c), _plain(r)) for c, r in zip(LANE, RATE_LANE)), F.lit(0))
    near = pairs.withColumn("distance", distance).where("distance <= 1")
    # Per lane and distance there are few candidates; only their number and one of them is kept.
    nearest = near.groupBy(*LANE).agg(
        F.min("distance").alias("least"), F.count_if(F.col("distance") == 0).alias("same"), F.count(F.lit(1)).alias("all"),
        F.min_by(F.struct(*RATE_LANE), "distance").alias("lane"))
    found = F.when(F.col("least") == 0, F.col("same")).otherwise(F.col("all"))
    candidates = nearest.select(*LANE, found.alias("found"), "lane")
    repaired = [F.when(F.col("found") == 1, F.col("lane")[r]).alias(f"repaired_{c}") for c, r in zip(LANE, RATE_LANE)]
    return unknown.join(candidates, LANE, "left").select(
        *LANE, "shipments", F.coalesce("found", F.lit(0)).cast("bigint").alias("candidates"), *repaired)


def repair_shipment_lanes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the lanes of shipments so that they find their rates.

    Writes all shipments to ``<out_dir>/shipments`` with repaired lanes in place and
    returns the lanes in question.
    """
    ships = shipments(spark, base_dir)
    repairs = stage(spark, lane_repairs(ships, freight_rates(spark, base_dir)), "lane-repairs")
    clear = repairs.where("candidates = 1").drop("shipments", "candidates")
    fixed = {c: F.coalesce(f"repaired_{c}", c) for c in LANE}
    (ships.join(clear, LANE, "left").withColumns(fixed).select(*ships.columns)
     .write.parquet(os.path.join(out_dir or job_dir(spark, "repair_shipment_lanes"), "shipments")))
    return repairs


REPAIR_SHIPMENT_LANES_SQL = r"""
WITH s AS (SELECT carrier, origin, destination, count(DISTINCT shipment_id) AS shipments FROM shipments
           WHERE carrier IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT DISTINCT rate_carrier AS rc, rate_origin AS ro, rate_destination AS rd FROM freight_rates),
u AS (SELECT * FROM s ANTI JOIN r ON carrier = rc AND origin = ro AND destination = rd),
p AS (SELECT u.*, r.*, levenshtein(lower(trim(carrier, e' \t\n\x0B\f\r')), lower(trim(rc, e' \t\n\x0B\f\r')))
           + levenshtein(lower(trim(origin, e' \t\n\x0B\f\r')), lower(trim(ro, e' \t\n\x0B\f\r')))
           + levenshtein(lower(trim(destination, e' \t\n\x0B\f\r')), lower(trim(rd, e' \t\n\x0B\f\r'))) AS d FROM u, r),
n AS (SELECT *, min(d) OVER (PARTITION BY carrier, origin, destination) AS least FROM p),
c AS (SELECT carrier, origin, destination, count(*) AS k, min(rc) AS rc, min(ro) AS ro, min(rd) AS rd
      FROM n WHERE d = least AND d <= 1 GROUP BY 1, 2, 3)
SELECT u.carrier, u.origin, u.destination, shipments, coalesce(k, 0) AS candidates,
       CASE WHEN k = 1 THEN rc END AS repaired_carrier, CASE WHEN k = 1 THEN ro END AS repaired_origin,
       CASE WHEN k = 1 THEN rd END AS repaired_destination
FROM u LEFT JOIN c USING (carrier, origin, destination)
"""

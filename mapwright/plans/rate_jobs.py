"""Freight-rate jobs: effective-dated lookups, rate-table checks and
shipment reports."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.functions.dates import seconds_to_ntz, strict_timestamp_seconds
from mapwright.operators import aggregates as A
from mapwright.operators import tables as T
from mapwright.operators.intervals import merge_touching, overlap_pairs
from mapwright.operators.lines import latest_per_key
from mapwright.operators.lookup import (
    LANE, RATE_LANE, SHIPMENT_GROUP, match_rates, price_shipments, rate_bounds, rate_lookup, rate_pieces,
)
from mapwright.operators.sweep import running, time_cuts
from mapwright.plans import sql_fragments as Q
from mapwright.plans.sql_fragments import ts_seconds
from mapwright.session import job_dir
from mapwright.sources.csv import inline_table
from mapwright.sources.tables import SHIPMENT_COLUMNS, freight_rates, shipments

# Order that decides the current version of a shipment: the last record by
# arrival, then file, then the corrected fields.
SHIPMENT_VERSION_ORDER = ["received_at", "source_file", "shipped_at", "destination", "carrier",
                          "origin"]


def current_shipments(ships: DataFrame) -> DataFrame:
    """One row per shipment id: its latest record (exact repeats collapse)."""
    return latest_per_key(ships.select(*SHIPMENT_COLUMNS), ["shipment_id"], SHIPMENT_VERSION_ORDER)


def shipment_rate_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct shipment group: distinct valid rates and the picked rate."""
    ships = shipments(spark, base_dir)
    groups = ships.select(*SHIPMENT_GROUP).distinct()
    priced = price_shipments(groups, rate_pieces(freight_rates(spark, base_dir)), table=ships)
    return priced.select(*SHIPMENT_GROUP, "n_rates", "picked_rate")


def _lookup_sql(groups: str) -> str:
    return f"""
WITH r AS ({Q.RATES_WITH_SECONDS_SQL}),
s AS (SELECT DISTINCT carrier, origin, destination, shipped_at, {ts_seconds("shipped_at")} AS t FROM ({groups})),
m AS (SELECT s.*, r.ocean_l1q_ou, r.e FROM s LEFT JOIN r
        ON s.carrier = r.rate_carrier AND s.origin = r.rate_origin
       AND s.destination = r.rate_destination AND s.t BETWEEN r.e AND r.x AND r.e <= r.x)
SELECT carrier, origin, destination, shipped_at, count(DISTINCT ocean_l1q_ou) AS n_rates,
       arg_min(ocean_l1q_ou, (e, ocean_l1q_ou)) FILTER (WHERE ocean_l1q_ou IS NOT NULL) AS picked_rate
FROM m GROUP BY carrier, origin, destination, shipped_at"""


SHIPMENT_RATE_LOOKUP_SQL = _lookup_sql("SELECT * FROM shipments")


# Shipments priced on request: (carrier, origin, destination, shipped_at).
QUOTE_ROWS = [
    ("kestrel line", "quenport", "velhalden bay", "2024-02-06 00:00:00"),
    ("kestrel line", "quenport", "velhalden bay", "2023-01-01 00:00:00"),
]


def quote_rates(spark: SparkSession, rates: DataFrame, rows) -> DataFrame:
    """Look up rates for caller-supplied shipment rows."""
    given = inline_table(spark, rows, "carrier string, origin string, destination string, "
                                      "shipped_at string")
    return rate_lookup(given, rates)


def quote_rates_for_given_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates for a short list of shipments given as literal rows."""
    return quote_rates(spark, freight_rates(spark, base_dir), QUOTE_ROWS)


def carrier_distinct_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-NULL rate amounts per carrier."""
    return A.group_count_distinct(freight_rates(spark, base_dir), ["rate_carrier"], "ocean_l1q_ou")


CARRIER_DISTINCT_RATES_SQL = """
SELECT rate_carrier, count(DISTINCT ocean_l1q_ou) AS n FROM freight_rates GROUP BY 1
"""

QUERY_CARRIER, QUERY_DESTINATION = "kestrel line", "velhalden bay"


def carrier_destination_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rates of one carrier to one destination."""
    return T.filter_equals(freight_rates(spark, base_dir), "rate_carrier", QUERY_CARRIER,
                           "rate_destination", QUERY_DESTINATION)


CARRIER_DESTINATION_RATES_SQL = """
SELECT * FROM freight_rates WHERE rate_carrier = 'kestrel line' AND rate_destination = 'velhalden bay'
"""


def rate_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum and maximum amount (as numbers) and effective date (as text)."""
    return A.column_min_max(freight_rates(spark, base_dir), ["ocean_l1q_ou", "rate_effective_date"])


RATE_MIN_MAX_SQL = """
SELECT min(ocean_l1q_ou) AS min_ocean_l1q_ou, max(ocean_l1q_ou) AS max_ocean_l1q_ou,
       min(rate_effective_date) AS min_rate_effective_date,
       max(rate_effective_date) AS max_rate_effective_date
FROM freight_rates
"""


def _usable_overlaps(rates: DataFrame) -> DataFrame:
    usable = rate_bounds(rates).where("__usable")
    return overlap_pairs(usable, RATE_LANE, "rate_id", "__eff", "__exp", carry=["ocean_l1q_ou"])


def rate_interval_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of usable rates on one lane whose closed periods share a second."""
    pairs = _usable_overlaps(freight_rates(spark, base_dir))
    same = F.coalesce(F.col("ocean_l1q_ou_a") == F.col("ocean_l1q_ou_b"), F.lit(False))
    overlap = (F.least("__exp_a", "__exp_b") - F.greatest("__eff_a", "__eff_b") + 1)
    return pairs.select("rate_id_a", "rate_id_b", *RATE_LANE, same.alias("same_amount"),
                        overlap.cast("bigint").alias("overlap_seconds"))


RATE_INTERVAL_OVERLAPS_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(rate_effective_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN epoch(try_strptime(rate_effective_date, '%Y-%m-%d %H:%M:%S')) END AS e,
            CASE WHEN regexp_full_match(rate_expiry_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN epoch(try_strptime(rate_expiry_date, '%Y-%m-%d %H:%M:%S')) END AS x
  FROM freight_rates),
u AS (SELECT * FROM r WHERE e IS NOT NULL AND x IS NOT NULL AND e <= x)
SELECT a.rate_id AS rate_id_a, b.rate_id AS rate_id_b, a.rate_carrier, a.rate_origin,
       a.rate_destination, coalesce(a.ocean_l1q_ou = b.ocean_l1q_ou, false) AS same_amount,
       CAST(least(a.x, b.x) - greatest(a.e, b.e) + 1 AS BIGINT) AS overlap_seconds
FROM u a JOIN u b ON a.rate_carrier = b.rate_carrier AND a.rate_origin = b.rate_origin
  AND a.rate_destination = b.rate_destination AND a.rate_id < b.rate_id
  AND a.e <= b.x AND b.e <= a.x
"""


def lane_rate_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous stretches of one amount per lane, merging overlapping or
    touching periods (at most one second apart)."""
    usable = (rate_bounds(freight_rates(spark, base_dir))
              .where(F.col("__usable") & F.col("ocean_l1q_ou").isNotNull()))
    merged = merge_touching(usable, [*RATE_LANE, "ocean_l1q_ou"], "__eff", "__exp", gap=1)
    return merged.select(*RATE_LANE, "ocean_l1q_ou",
                         seconds_to_ntz("__eff").alias("valid_from"),
                         seconds_to_ntz("__exp").alias("valid_to"),
                         "rates")


RATE_CHECKS = ("bad_effective", "bad_expiry", "inverted", "no_amount", "ambiguous")


def rate_problems(rates: DataFrame) -> DataFrame:
    """Every rate with ``reasons``: its problems in check order (may be empty).

    A rate is ambiguous if it overlaps more usable rates of its lane than those with
    its own amount; both are counted from running sums, without comparing pairs.
    """
    b = rate_bounds(rates)
    usable = b.where("__usable").dropna(subset=RATE_LANE).select("rate_id", *RATE_LANE, "ocean_l1q_ou", "__eff", "__exp")
    borders = usable.select("rate_id", *RATE_LANE, "ocean_l1q_ou", F.inline(F.array(
        F.struct(F.col("__eff").alias("__t"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.col("__exp").alias("__t"), F.lit(0).alias("begun"), F.lit(1).alias("ended")))))
    cuts = time_cuts(borders, "__t", table=rates)
    # A rate overlaps those begun by its end, but for those that ended before it began.
    overlaps = F.sum(F.when(F.col("ended") == 1, F.col("begun_so_far")).otherwise(-F.col("ended_so_far")))
    sums = {"begun_so_far": ("sum", "begun"), "ended_so_far": ("sum", "ended")}
    met = running(borders, RATE_LANE, ["__t", "ended"], sums, cuts).groupBy("rate_id").agg(overlaps.alias("__all"))
    alike = running(borders.where("ocean_l1q_ou IS NOT NULL"), [*RATE_LANE, "ocean_l1q_ou"], ["__t", "ended"], sums, cuts
                    ).groupBy("rate_id").agg(overlaps.alias("__alike"))
    ambiguous = (met.join(alike, "rate_id", "left").where(F.col("__all") > F.coalesce("__alike", F.lit(1)))
                 .select("rate_id", F.lit(True).alias("__ambiguous")))
    b = b.join(ambiguous, "rate_id", "left")
    checks = [
        F.when(F.col("__eff").isNull(), F.lit("bad_effective")),
        F.when(F.col("__exp").isNull(), F.lit("bad_expiry")),
        F.when(F.col("__exp") < F.col("__eff"), F.lit("inverted")),
        F.when(F.col("ocean_l1q_ou").isNull(), F.lit("no_amount")),
        F.when(F.col("__ambiguous"), F.lit("ambiguous")),
    ]
    return b.withColumn("reasons", F.array_compact(F.array(*checks))).select(*rates.columns, "reasons")


def rate_table_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Check every rate; write clean rates and quarantined rates with reasons.

    Both tables come from one pass, written as one table partitioned by
    outcome (``outcome=clean`` / ``outcome=quarantine``).
    """
    checked = rate_problems(freight_rates(spark, base_dir))
    out_dir = out_dir or job_dir(spark, "rate_table_validation")
    outcome = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.partitionBy("outcome") \
        .parquet(os.path.join(out_dir, "rates"))
    quarantined = spark.read.parquet(os.path.join(out_dir, "rates")).where(
        F.col("outcome") == "quarantine")
    return quarantined.select("rate_id", "reasons")


SNAPSHOT_AT = "2024-06-30 12:00:00"


def rates_effective_at(spark: SparkSession, base_dir: str, at: str = SNAPSHOT_AT) -> DataFrame:
    """Rates in force at one moment (both bounds inclusive)."""
    moment = int(_dt.datetime.strptime(at, "%Y-%m-%d %H:%M:%S")
                 .replace(tzinfo=_dt.timezone.utc).timestamp())
    b = rate_bounds(freight_rates(spark, base_dir))
    return (b.where((F.col("__eff") <= moment) & (F.col("__exp") >= moment))
            .select("rate_id", *RATE_LANE, "ocean_l1q_ou"))


RATES_EFFECTIVE_AT_SQL = r"""
SELECT rate_id, rate_carrier, rate_origin, rate_destination, ocean_l1q_ou FROM freight_rates
WHERE regexp_full_match(rate_effective_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND regexp_full_match(rate_expiry_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(rate_effective_date, '%Y-%m-%d %H:%M:%S') <= TIMESTAMP '2024-06-30 12:00:00'
  AND try_strptime(rate_expiry_date, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-06-30 12:00:00'
"""


def unmatched_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct shipment groups that find no rate, with the reason."""
    rates = freight_rates(spark, base_dir)
    ships = shipments(spark, base_dir)
    groups = ships.groupBy(*SHIPMENT_GROUP).agg(
        F.count(F.lit(1)).alias("shipments"))
    unmatched = price_shipments(groups, rate_pieces(rates), table=ships).where("valid_rates = 0")
    lanes = rates.select(*RATE_LANE).distinct().withColumn("__lane", F.lit(True))
    out = unmatched.join(lanes, [unmatched[a] == lanes[b] for a, b in zip(LANE, RATE_LANE)], "left")
    reason = (F.when(strict_timestamp_seconds("shipped_at").isNull(), F.lit("bad_time"))
              .when(F.col("__lane").isNull(), F.lit("no_lane"))
              .otherwise(F.lit("no_period")))
    return out.select(*SHIPMENT_GROUP, reason.alias("reason"), "shipments")


def monthly_lane_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current shipments per lane and month."""
    cur = current_shipments(shipments(spark, base_dir))
    ok = (F.col("carrier").isNotNull() & F.col("origin").isNotNull()
          & F.col("destination").isNotNull() & strict_timestamp_seconds("shipped_at").isNotNull())
    return (cur.where(ok).groupBy(*LANE, F.substring("shipped_at", 1, 7).alias("month"))
            .agg(F.count("shipment_id").alias("shipments")))


def carrier_monthly_rate_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freight cost per carrier and month: current shipments priced by the lookup.

    Current shipments are first counted per lookup group, so each group is
    priced once however many shipments share it.
    """
    ships = shipments(spark, base_dir)
    cur = current_shipments(ships).where(
        strict_timestamp_seconds("shipped_at").isNotNull())
    groups = cur.groupBy(*SHIPMENT_GROUP).agg(F.count(F.lit(1)).alias("__n"))
    priced = price_shipments(groups, rate_pieces(freight_rates(spark, base_dir)), table=ships)
    n = F.col("__n")
    return (priced.groupBy("carrier", F.substring("shipped_at", 1, 7).alias("month"))
            .agg(F.sum(n).alias("shipments"),
                 F.sum(F.when(F.col("picked_rate").isNotNull(), n).otherwise(0)).alias("priced"),
                 F.sum(F.when(F.col("n_rates") > 1, n).otherwise(0)).alias("ambiguous"),
                 F.sum(F.col("picked_rate") * n).alias("cost")))


def lane_network_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places grouped into connected freight networks by shipment and rate lanes.

    ``network`` is the smallest place (code-point order) of the network and
    ``size`` its number of places.
    """
    from mapwright.operators.graph import connected_components
    ships = shipments(spark, base_dir).select(F.col("origin").alias("src"),
                                              F.col("destination").alias("dst"))
    rates = freight_rates(spark, base_dir).select(F.col("rate_origin").alias("src"),
                                                  F.col("rate_destination").alias("dst"))
    links = ships.unionByName(rates)
    places = (links.select(F.col("src").alias("v")).unionByName(links.select(F.col("dst").alias("v")))
              .where(F.col("v").isNotNull()))
    edges = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    labels = connected_components(places, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("v").alias("place"),
                                              F.col("label").alias("network"), "size")


LANE_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
  SELECT origin AS s, destination AS d FROM shipments WHERE origin IS NOT NULL AND destination IS NOT NULL
  UNION SELECT rate_origin, rate_destination FROM freight_rates
   WHERE rate_origin IS NOT NULL AND rate_destination IS NOT NULL),
e AS (SELECT s, d FROM links UNION SELECT d, s FROM links),
places AS (SELECT origin AS p FROM shipments UNION SELECT destination FROM shipments
           UNION SELECT rate_origin FROM freight_rates UNION SELECT rate_destination FROM freight_rates),
reach(p, q) AS (SELECT p, p FROM places WHERE p IS NOT NULL
                UNION SELECT reach.p, e.d FROM reach JOIN e ON reach.q = e.s),
lab AS (SELECT p, min(q COLLATE "C") AS network FROM reach GROUP BY p)
SELECT p AS place, network, count(*) OVER (PARTITION BY network) AS size FROM lab
"""


QUOTE_RATES_FOR_GIVEN_SHIPMENTS_SQL = _lookup_sql(
    "SELECT * FROM (VALUES " + ", ".join("(" + ", ".join(f"'{v}'" for v in row) + ")"
                                          for row in QUOTE_ROWS)
    + ") t(carrier, origin, destination, shipped_at)")

UNMATCHED_SHIPMENTS_SQL = f"""
WITH r AS ({Q.RATES_WITH_SECONDS_SQL}),
s AS (SELECT carrier, origin, destination, shipped_at, {ts_seconds("shipped_at")} AS t, count(*) AS shipments
      FROM shipments GROUP BY ALL),
hit AS (SELECT DISTINCT s.carrier, s.origin, s.destination, s.shipped_at FROM s JOIN r
          ON s.carrier = r.rate_carrier AND s.origin = r.rate_origin
         AND s.destination = r.rate_destination AND s.t BETWEEN r.e AND r.x),
lanes AS (SELECT DISTINCT rate_carrier, rate_origin, rate_destination FROM freight_rates)
SELECT carrier, origin, destination, shipped_at,
       CASE WHEN t IS NULL THEN 'bad_time'
            WHEN NOT EXISTS (SELECT 1 FROM lanes WHERE rate_carrier = s.carrier AND rate_origin = s.origin
                                                  AND rate_destination = s.destination) THEN 'no_lane'
            ELSE 'no_period' END AS reason, shipments
FROM s WHERE NOT EXISTS (SELECT 1 FROM hit WHERE hit.carrier IS NOT DISTINCT FROM s.carrier
                           AND hit.origin IS NOT DISTINCT FROM s.origin
                           AND hit.destination IS NOT DISTINCT FROM s.destination
                           AND hit.shipped_at IS NOT DISTINCT FROM s.shipped_at)
"""

LANE_RATE_HISTORY_SQL = f"""
WITH u AS (SELECT * FROM ({Q.RATES_WITH_SECONDS_SQL}) WHERE e IS NOT NULL AND x IS NOT NULL AND e <= x
           AND ocean_l1q_ou IS NOT NULL),
o AS (SELECT *, max(x) OVER (PARTITION BY rate_carrier, rate_origin, rate_destination, ocean_l1q_ou
                             ORDER BY e, x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM u),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR e > prev + 1 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY rate_carrier, rate_origin, rate_destination, ocean_l1q_ou
                        ORDER BY e, x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM o)
SELECT rate_carrier, rate_origin, rate_destination, ocean_l1q_ou,
       CAST(make_timestamp(CAST(min(e) * 1000000 AS BIGINT)) AS TIMESTAMP) AS valid_from,
       CAST(make_timestamp(CAST(max(x) * 1000000 AS BIGINT)) AS TIMESTAMP) AS valid_to, count(*) AS rates
FROM g GROUP BY rate_carrier, rate_origin, rate_destination, ocean_l1q_ou, island
"""

RATE_TABLE_VALIDATION_SQL = f"""
WITH r AS ({Q.RATES_WITH_SECONDS_SQL}),
u AS (SELECT * FROM r WHERE e IS NOT NULL AND x IS NOT NULL AND e <= x),
amb AS (SELECT a.rate_id FROM u a JOIN u b ON a.rate_carrier = b.rate_carrier AND a.rate_origin = b.rate_origin
          AND a.rate_destination = b.rate_destination AND a.rate_id <> b.rate_id
          AND a.e <= b.x AND b.e <= a.x
        WHERE NOT coalesce(a.ocean_l1q_ou = b.ocean_l1q_ou, false)),
c AS (SELECT rate_id, list_filter([CASE WHEN e IS NULL THEN 'bad_effective' END,
                                   CASE WHEN x IS NULL THEN 'bad_expiry' END,
                                   CASE WHEN x < e THEN 'inverted' END,
                                   CASE WHEN ocean_l1q_ou IS NULL THEN 'no_amount' END,
                                   CASE WHEN rate_id IN (SELECT rate_id FROM amb) THEN 'ambiguous' END],
                                  lambda v: v IS NOT NULL) AS reasons FROM r)
SELECT * FROM c WHERE len(reasons) > 0
"""

MONTHLY_LANE_VOLUME_SQL = f"""
SELECT carrier, origin, destination, substring(shipped_at, 1, 7) AS month, count(shipment_id) AS shipments
FROM ({Q.CURRENT_SHIPMENTS_SQL})
WHERE carrier IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
  AND {ts_seconds("shipped_at")} IS NOT NULL
GROUP BY ALL
"""

CARRIER_MONTHLY_RATE_COST_SQL = f"""
WITH cur AS (SELECT * FROM ({Q.CURRENT_SHIPMENTS_SQL}) WHERE {ts_seconds("shipped_at")} IS NOT NULL),
lk AS ({_lookup_sql("SELECT * FROM cur")})
SELECT cur.carrier, substring(cur.shipped_at, 1, 7) AS month, count(*) AS shipments,
       count(lk.picked_rate) AS priced, count(*) FILTER (WHERE lk.n_rates > 1) AS ambiguous,
       sum(lk.picked_rate) AS cost
FROM cur JOIN lk ON cur.carrier IS NOT DISTINCT FROM lk.carrier AND cur.origin IS NOT DISTINCT FROM lk.origin
  AND cur.destination IS NOT DISTINCT FROM lk.destination AND cur.shipped_at = lk.shipped_at
GROUP BY 1, 2
"""


def shipment_rate_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (distinct shipment group, valid rate) pair of the lookup before it
    is collapsed; groups without a rate keep one row with NULL rate fields."""
    ships = shipments(spark, base_dir)
    matched = match_rates(ships.select(*SHIPMENT_GROUP).distinct(), freight_rates(spark, base_dir), ships)
    return matched.select(*SHIPMENT_GROUP, "rate_id", "ocean_l1q_ou",
                          seconds_to_ntz("__eff").alias("valid_from"),
                          seconds_to_ntz("__exp").alias("valid_to"))


SHIPMENT_RATE_MATCHES_SQL = f"""
WITH r AS ({Q.RATES_WITH_SECONDS_SQL}),
s AS (SELECT DISTINCT carrier, origin, destination, shipped_at, {ts_seconds("shipped_at")} AS t FROM shipments)
SELECT s.carrier, s.origin, s.destination, s.shipped_at, r.rate_id, r.ocean_l1q_ou,
       CAST(make_timestamp(CAST(r.e * 1000000 AS BIGINT)) AS TIMESTAMP) AS valid_from,
       CAST(make_timestamp(CAST(r.x * 1000000 AS BIGINT)) AS TIMESTAMP) AS valid_to
FROM s LEFT JOIN r ON s.carrier = r.rate_carrier AND s.origin = r.rate_origin
  AND s.destination = r.rate_destination AND s.t BETWEEN r.e AND r.x AND r.e <= r.x
"""


def lane_rate_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of time inside a lane's rate history with no usable, priced rate.

    Usable rates with an amount are merged per lane (overlapping or touching
    periods join); each gap runs from one second after a merged stretch ends
    to one second before the next begins.  Shipments in a gap cannot be
    priced, so this is the list of rate periods to fill.
    """
    from pyspark.sql import Window
    usable = (rate_bounds(freight_rates(spark, base_dir))
              .where(F.col("__usable") & F.col("ocean_l1q_ou").isNotNull()))
    stretches = merge_touching(usable, RATE_LANE, "__eff", "__exp", gap=1)
    nxt = F.lead("__eff").over(Window.partitionBy(*RATE_LANE).orderBy("__eff"))
    gaps = stretches.withColumn("__next", nxt).where(F.col("__next").isNotNull())
    return gaps.select(*RATE_LANE,
                       seconds_to_ntz(F.col("__exp") + 1).alias("gap_from"),
                       seconds_to_ntz(F.col("__next") - 1).alias("gap_to"),
                       (F.col("__next") - F.col("__exp") - 1).cast("bigint").alias("gap_seconds"))


LANE_RATE_GAPS_SQL = f"""
WITH u AS (SELECT * FROM ({Q.RATES_WITH_SECONDS_SQL}) WHERE e IS NOT NULL AND x IS NOT NULL AND e <= x
           AND ocean_l1q_ou IS NOT NULL),
o AS (SELECT *, max(x) OVER (PARTITION BY rate_carrier, rate_origin, rate_destination
                             ORDER BY e, x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM u),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR e > prev + 1 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY rate_carrier, rate_origin, rate_destination
                        ORDER BY e, x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM o),
s AS (SELECT rate_carrier, rate_origin, rate_destination, min(e) AS lo, max(x) AS hi FROM g
      GROUP BY rate_carrier, rate_origin, rate_destination, island),
n AS (SELECT *, lead(lo) OVER (PARTITION BY rate_carrier, rate_origin, rate_destination ORDER BY lo) AS nxt FROM s)
SELECT rate_carrier, rate_origin, rate_destination,
       CAST(make_timestamp(CAST((hi + 1) * 1000000 AS BIGINT)) AS TIMESTAMP) AS gap_from,
       CAST(make_timestamp(CAST((nxt - 1) * 1000000 AS BIGINT)) AS TIMESTAMP) AS gap_to,
       CAST(nxt - hi - 1 AS BIGINT) AS gap_seconds
FROM n WHERE nxt IS NOT NULL
"""

SHIPMENT_CONTENT = ["carrier", "origin", "destination", "shipped_at"]


def shipment_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments delivered in more than one version, with what changed.

    A version is a distinct (carrier, origin, destination, shipped_at) of a
    shipment id, NULL equal to NULL.  Repeats are removed first, on each map task;
    a field changed if the versions left differ in it or only some have it.
    """
    versions = shipments(spark, base_dir).groupBy("shipment_id", *SHIPMENT_CONTENT).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    changed = [(F.coalesce(F.min(c) != F.max(c), F.lit(False))
                | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))).alias(f"{c}_changed") for c in SHIPMENT_CONTENT]
    return (versions.groupBy("shipment_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("first").alias("first_received"),
                 F.max("last").alias("last_received"), *changed)
            .where(F.col("versions") > 1))


SHIPMENT_CORRECTIONS_SQL = """
SELECT shipment_id, count(DISTINCT (carrier, origin, destination, shipped_at)) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (carrier,)) > 1 AS carrier_changed, count(DISTINCT (origin,)) > 1 AS origin_changed,
       count(DISTINCT (destination,)) > 1 AS destination_changed,
       count(DISTINCT (shipped_at,)) > 1 AS shipped_at_changed
FROM shipments GROUP BY 1
HAVING count(DISTINCT (carrier, origin, destination, shipped_at)) > 1
"""

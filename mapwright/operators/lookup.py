"""Effective-dated rate lookup: usable rates, matching and resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwright.functions.dates import strict_timestamp_seconds
from mapwright.operators.intervals import range_lookup
from mapwright.operators.sweep import crowded_keys, running, stretch, time_cuts

LANE = ["carrier", "origin", "destination"]
RATE_LANE = ["rate_carrier", "rate_origin", "rate_destination"]
SHIPMENT_GROUP = ["carrier", "origin", "destination", "shipped_at"]


def rate_bounds(rates: DataFrame) -> DataFrame:
    """Rates with ``__eff`` and ``__exp``: their bounds in epoch seconds (NULL
    when unreadable) and ``__usable``: both read and effective <= expiry."""
    return (rates.withColumn("__eff", strict_timestamp_seconds("rate_effective_date"))
            .withColumn("__exp", strict_timestamp_seconds("rate_expiry_date"))
            .withColumn("__usable", F.coalesce(F.col("__eff") <= F.col("__exp"), F.lit(False))))


def match_rates(groups: DataFrame, rates: DataFrame, ships: DataFrame, rows_per_cut: int | None = None) -> DataFrame:
    """Left-join shipment groups to every rate valid on their lane at their time.

    ``groups`` has the lane columns and ``shipped_at``.  Both sides
    join on lane and month, so a hot lane is spread over its months.  ``ships`` is
    the table that the groups come from; its ``shipped_at`` alone is read first, to
    find the months that matter.
    """
    usable = (rate_bounds(rates).where("__usable")
              .select(*RATE_LANE, "rate_id", "__eff", "__exp", "ocean_l1q_ou"))
    at = strict_timestamp_seconds("shipped_at")
    within = ships.agg(F.min(at), F.max(at)).first()
    g = groups.withColumn("__t", at)
    return range_lookup(g, usable, list(zip(LANE, RATE_LANE)), "__t", "__eff", "__exp", within,
                        cuts=time_cuts(g, "__t", rows_per_cut, ships))


def resolve_lookup(joined: DataFrame, keys, value: str = "ocean_l1q_ou", lo: str = "__eff"
                   ) -> DataFrame:
    """Collapse matches to one row per key.

    ``n_rates``: distinct non-NULL values (0 means no rate, above 1 means
    ambiguous); ``picked_rate``: the value with the earliest ``lo``, ties to
    the smallest value, among non-NULL values.
    """
    v = F.col(value)
    order = F.when(v.isNotNull(), F.struct(F.col(lo), v))
    return joined.groupBy(*keys).agg(F.count_distinct(v).alias("n_rates"),
                                     F.min_by(v, order).alias("picked_rate"))


def rate_pieces(rates: DataFrame, rows_per_cut: int | None = None) -> DataFrame:
    """Cut each lane's time at every border of a rate and say what holds from there.

    Returns the lane columns, ``since`` (epoch seconds), ``valid_rates`` (usable rates
    in force), ``n_rates`` (their distinct amounts, NULL aside) and ``picked_rate``
    (the amount of the one that began first, the smallest on ties).  A piece holds
    until the lane's next one.  Rates that overlap are never compared in pairs: the
    counts are running sums, and a rate is picked from when all that began before it
    have ended.
    """
    amount, lane = "ocean_l1q_ou", RATE_LANE
    usable = rate_bounds(rates).where("__usable").dropna(subset=lane).select(*lane, amount, "__eff", "__exp")
    cuts = time_cuts(usable, "__eff", rows_per_cut, rates)
    if not cuts:
        # One shuffle serves all steps below, as each of them groups by lane.
        usable = usable.repartition(*lane)
    borders = usable.select(*lane, amount, F.inline(F.array(
        F.struct(F.col("__eff").alias("since"), F.lit(1).alias("change")),
        F.struct((F.col("__exp") + 1).alias("since"), F.lit(-1).alias("change")))))
    # An amount begins or ends to be in force where the number of its rates leaves or reaches 0.
    priced = (borders.where(F.col(amount).isNotNull()).groupBy(*lane, amount, "since")
              .agg(F.sum("change").alias("change")).where("change != 0"))
    priced = running(priced, [*lane, amount], ["since"], {"held": ("sum", "change")}, cuts)
    amounts = priced.select(*lane, "since", F.when(F.col("held") == 0, -1).when(
        F.col("held") == F.col("change"), 1).otherwise(0).alias("amounts"))
    first = usable.where(F.col(amount).isNotNull()).groupBy(*lane, "__eff", amount).agg(F.max("__exp").alias("__exp"))
    first = running(first, lane, ["__eff", amount], {"ended": ("max", "__exp")}, cuts, current=False)
    begins = F.greatest(F.col("ended") + 1, F.col("__eff"))

    def pick(since, begun: int, rate):
        return F.struct(since.alias("since"), F.struct(F.lit(begun).alias("begun"), rate.alias("rate")).alias("pick"))

    picks = first.where(F.col("ended").isNull() | (F.col("__exp") > F.col("ended"))).select(*lane, F.inline(F.array(
        pick(begins, 1, F.col(amount)), pick(F.col("__exp") + 1, 0, F.lit(None).cast("double")))))
    events = (borders.select(*lane, "since", "change")
              .unionByName(amounts, allowMissingColumns=True).unionByName(picks, allowMissingColumns=True)
              .groupBy(*lane, "since").agg(F.sum("change").alias("change"), F.sum("amounts").alias("amounts"),
                                           F.max("pick").alias("pick")))
    return running(events, lane, ["since"], {"valid_rates": ("sum", "change"), "n_rates": ("sum", "amounts"),
                                             "picked": ("last", "pick")}, cuts).select(
        *lane, "since", "valid_rates", "n_rates", F.col("picked.rate").alias("picked_rate"))


def price_shipments(groups: DataFrame, pieces: DataFrame, rows_per_cut: int | None = None,
                    table: DataFrame | None = None) -> DataFrame:
    """Add what the ``pieces`` of :func:`rate_pieces` say at ``shipped_at``.

    ``groups`` has the lane columns and ``shipped_at``, each row once.  Pieces and
    shipments of a lane are put in one order, and a shipment takes the last piece
    before it, so it meets one row however many rates overlap.  Only lanes with too
    many shipments for one task are cut in time.  Without a readable time, a full lane
    or a rate the counts are 0.  ``table`` is one that ``groups`` come from and that is
    cheaper to count.
    """
    at, values = strict_timestamp_seconds("shipped_at"), ["valid_rates", "n_rates", "picked_rate"]
    complete = at.isNotNull()
    for c in LANE:
        complete = complete & F.col(c).isNotNull()
    known = pieces.select(*[F.col(r).alias(c) for c, r in zip(LANE, RATE_LANE)], F.col("since").alias("__t"),
                          F.lit(0).alias("__kind"), F.lit(0).alias("__part"), F.struct(*values).alias("__piece"))
    part, table = F.lit(0), groups if table is None else table
    crowded = crowded_keys(table, LANE, rows_per_cut)
    if crowded is not None:
        cuts = time_cuts(table.where(crowded).select(at.alias("__t")), "__t", rows_per_cut)
        part = F.when(crowded, stretch(at, cuts)).otherwise(0)
        known = known.withColumn("__part", F.when(crowded, stretch("__t", cuts)).otherwise(0))
        # The last piece of a stretch may hold in any later one.
        last = (known.where(crowded & (F.col("__part") < len(cuts))).groupBy(*LANE, "__part")
                .agg(F.max("__t").alias("__t"), F.max_by("__piece", "__t").alias("__piece")))
        known = known.unionByName(last.select(*LANE, "__t", F.lit(0).alias("__kind"), F.explode(
            F.sequence(F.col("__part") + 1, F.lit(len(cuts)))).alias("__part"), "__piece"))
    # Rows that can find nothing are spread over parts of their own.
    apart = F.when(complete, part).otherwise(-1 - F.pmod(F.xxhash64(*SHIPMENT_GROUP), F.lit(1000)))
    ships = groups.withColumns({"__t": at, "__kind": F.lit(1), "__part": apart})
    both = ships.unionByName(known, allowMissingColumns=True)
    priced = running(both, [*LANE, "__part"], ["__t", "__kind"], {"__found": ("last", "__piece")}).where("__kind = 1")
    counts = [F.coalesce(f"__found.{c}", F.lit(0)).cast("bigint").alias(c) for c in values[:2]]
    return priced.select(*groups.columns, *counts, F.col("__found.picked_rate").alias("picked_rate"))


def rate_lookup(groups: DataFrame, rates: DataFrame) -> DataFrame:
    """``n_rates`` and ``picked_rate`` per distinct shipment group."""
    groups = groups.select(*SHIPMENT_GROUP).distinct()
    lanes = groups.select(*[F.col(c).alias(r) for c, r in zip(LANE, RATE_LANE)]).distinct()
    pieces = rate_pieces(rates.join(lanes, RATE_LANE, "left_semi"))
    return price_shipments(groups, pieces).select(*SHIPMENT_GROUP, "n_rates", "picked_rate")

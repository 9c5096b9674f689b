"""Running values and rate pieces, with and without cuts in time."""

import random

import pytest

from mapwright.operators import lookup
from mapwright.operators.sweep import crowded_keys, running, time_cuts
from tests.test_lookup import RATE_SCHEMA, SHIP_SCHEMA, brute_lookup


@pytest.mark.parametrize("current", [True, False])
def test_running_values_do_not_depend_on_the_cuts(spark, current):
    draw = random.Random(1)
    rows = [("hot" if i % 3 else draw.choice(["a", None]), t, draw.choice([None, 1, 5, -2]))
            for i, t in enumerate(draw.sample(range(1000), 300))]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    values = {"total": ("sum", "v"), "most": ("max", "v"), "latest": ("last", "v")}
    expected = []
    for k, t, v in rows:
        seen = [x for x in sorted(rows, key=lambda r: r[1]) if x[0] == k and (x[1] <= t if current else x[1] < t)]
        seen = [x[2] for x in seen if x[2] is not None]
        expected.append((k, t, v, sum(seen), max(seen, default=None), seen[-1] if seen else None))
    cuts = time_cuts(df, "t", rows_per_cut=20)
    assert len(cuts) > 8 and time_cuts(df, "t") == []
    for found in (running(df, ["k"], ["t"], values, current=current), running(df, ["k"], ["t"], values, cuts, current)):
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def moment(day, end):
    return f"2024-{1 + day // 28:02d}-{1 + day % 28:02d} " + ("23:59:59" if end else "00:00:00")


@pytest.mark.parametrize("rows_per_cut", [None, 15])
def test_each_shipment_takes_one_piece_of_many_overlapping_rates(spark, rows_per_cut):
    draw = random.Random(4)
    rates = []
    for i in range(250):
        a = draw.randrange(300)
        b = a + draw.choice([-1, 0, 0, 5, 30])
        rates.append((i, draw.choice(["hot", "hot", "b"]), "x", "y", moment(a, False), moment(max(b, 0), draw.random() < .5),
                      draw.choice([1.0, 2.0, 3.0, None])))
    ships = {(draw.choice(["hot", "b", "none", None]), "x", "y", draw.choice([moment(draw.randrange(330), draw.random() < .5), None]))
             for _ in range(300)}
    groups = spark.createDataFrame(sorted(ships, key=str), SHIP_SCHEMA)
    table = spark.createDataFrame(rates, RATE_SCHEMA)
    found = lookup.price_shipments(groups, lookup.rate_pieces(table, rows_per_cut), rows_per_cut).collect()
    assert len(found) == len(ships)
    assert {tuple(r[:4]): (r.n_rates, r.picked_rate) for r in found} == brute_lookup(list(ships), rates)
    joined = lookup.match_rates(groups, table, groups, rows_per_cut).groupBy(*lookup.SHIPMENT_GROUP).agg({"rate_id": "count"}).collect()
    assert {tuple(r[:4]): r.valid_rates for r in found} == {tuple(r[:4]): r[4] for r in joined}
    resolved = lookup.resolve_lookup(lookup.match_rates(groups, table, groups), lookup.SHIPMENT_GROUP).collect()
    assert {tuple(r[:4]): r.n_rates for r in found} == {tuple(r[:4]): r.n_rates for r in resolved}


def test_only_lanes_with_too_many_shipments_are_cut_in_time(spark):
    ships = [("hot" if i < 40 else f"c{i % 9}", "x", "y", moment(i, False)) for i in range(100)]
    rates = [(i, c, "x", "y", moment(a, False), moment(a + 20, True), float(a)) for i, (c, a) in enumerate(
        [("hot", 1), ("hot", 30), ("c3", 45), (None, 1)])]
    groups, table = spark.createDataFrame(ships, SHIP_SCHEMA), spark.createDataFrame(rates, RATE_SCHEMA)
    assert crowded_keys(groups, lookup.LANE, 50) is None
    assert {r.carrier for r in groups.where(crowded_keys(groups, lookup.LANE, 15)).collect()} == {"hot"}
    for rows_per_cut in (50, 15):
        found = lookup.price_shipments(groups, lookup.rate_pieces(table), rows_per_cut)
        # The shipments are neither read twice nor joined.
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and plan.count("1 AS __kind") == 1
        assert {tuple(r[:4]): (r.n_rates, r.picked_rate) for r in found.collect()} == brute_lookup(ships, rates)

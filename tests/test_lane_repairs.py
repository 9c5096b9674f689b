"""Repair of misspelt lanes."""

import pytest
from pyspark.sql import functions as F

from mapwright.operators.lookup import LANE, RATE_LANE
from mapwright.plans import lane_repairs
from mapwright.sources.tables import shipments
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lanes_match_the_reference_query(spark, tmp_path, scale):
    base = data_dir(scale)
    found = lane_repairs.repair_shipment_lanes(spark, base, str(tmp_path / "out"))
    assert_same(found, base, lane_repairs.REPAIR_SHIPMENT_LANES_SQL)
    written, ships = spark.read.parquet(str(tmp_path / "out" / "shipments")), shipments(spark, base)
    others = [c for c in ships.columns if c not in LANE]
    assert written.count() == ships.count() and written.select(others).exceptAll(ships.select(others)).count() == 0
    fixed = found.where("candidates = 1").count()
    assert fixed and written.select(*LANE).distinct().count() < ships.select(*LANE).distinct().count()


def test_one_edit_over_all_fields_and_ties(spark):
    # Made-up lanes for the test.
    rates = [("über", "ab", "x"), ("abc", "d", ""), ("abd", "d", ""), ("Same", "s", "s"), ("same", "s", "s"), ("one", "s", "s")]
    lanes = {("uber", "ab", "x"): ("über", "ab", "x"), (" ÜBER\t", "ab", "x"): ("über", "ab", "x"), ("uber", "a", "x"): 0,
             ("abe", "d", ""): 2, ("ABC", "d", ""): ("abc", "d", ""), ("abc", "d", "z"): ("abc", "d", ""), ("bc", "d", ""): ("abc", "d", ""),
             ("SAME", "s", "s"): 2, ("one", "s", "s"): None, ("", "", ""): 0, ("übera", "b", "x"): 0, (None, "ab", "x"): None}
    ships = spark.createDataFrame([(i % 3, *lane) for lane in lanes for i in range(5)], "shipment_id long, " + ", ".join(f"{c} string" for c in LANE))
    table = spark.createDataFrame(rates * 2, ", ".join(f"{c} string" for c in RATE_LANE))
    found = {tuple(r[:3]): tuple(r[5:]) if r.candidates == 1 else r.candidates for r in lane_repairs.lane_repairs(ships, table).collect()}
    assert found == {k: v for k, v in lanes.items() if v is not None}
    assert lane_repairs.lane_repairs(ships, table).agg(F.max("shipments")).first()[0] == 3

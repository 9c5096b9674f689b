"""Effective-dated lookup, interval overlaps and merging against brute force."""

import itertools
import random

from pyspark.sql import functions as F

from mapwright.operators import intervals, lookup
from mapwright.operators.joins import effective_date_join

RATE_SCHEMA = ("rate_id long, rate_carrier string, rate_origin string, rate_destination string, "
               "rate_effective_date string, rate_expiry_date string, ocean_l1q_ou double")
SHIP_SCHEMA = "carrier string, origin string, destination string, shipped_at string"

# made-up lanes and rates for the test
RATES = [
    (1, "corvane", "harrowmere", "tolvik", "2020-01-01 00:00:00", "2020-01-31 23:59:59", 10.0),
    (2, "corvane", "harrowmere", "tolvik", "2020-01-31 23:59:59", "2020-03-01 00:00:00", 12.0),
    (3, "corvane", "harrowmere", "tolvik", "2020-02-01 00:00:00", "2020-02-10 00:00:00", 12.0),
    (4, "corvane", "harrowmere", "tolvik", "2020-02-05 00:00:00", "2020-02-06 00:00:00", None),
    (5, "corvane", "harrowmere", "tolvik", "2020/02/01", "2020-02-10 00:00:00", 99.0),
    (6, "corvane", "harrowmere", "tolvik", "2020-05-01 00:00:00", "2020-04-01 00:00:00", 50.0),
    (7, "brightline", "harrowmere", "tolvik", "2019-12-01 00:00:00", "2021-01-01 00:00:00", 7.0),
]
SHIPS = [
    ("corvane", "harrowmere", "tolvik", "2020-01-31 23:59:59"),   # on both bounds
    ("corvane", "harrowmere", "tolvik", "2020-01-01 00:00:00"),   # on a lower bound
    ("corvane", "harrowmere", "tolvik", "2019-12-31 23:59:59"),   # one second before
    ("corvane", "harrowmere", "tolvik", "2020-03-01 00:00:01"),   # one second after
    ("corvane", "harrowmere", "tolvik", "2020-02-05 12:00:00"),   # overlapping, equal and NULL amounts
    ("corvane", "harrowmere", "tolvik", "2020-02-05 12:00:00"),   # duplicate row
    (None, "harrowmere", "tolvik", "2020-02-05 12:00:00"),    # NULL key
    ("corvane", "harrowmere", "tolvik", None),                    # NULL time
    ("corvane", "harrowmere", "tolvik", "2020-02-05"),            # unreadable time
    ("brightline", "harrowmere", "tolvik", "2020-06-15 10:00:00"),   # long period across months
]


def brute_lookup(ships, rates):
    from datetime import datetime, timezone

    def sec(t):
        try:
            if t is None or len(t) != 19:
                return None
            return int(datetime.strptime(t, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp())
        except ValueError:
            return None
    out = {}
    for s in set(ships):
        t = sec(s[3])
        hits = [r for r in rates if t is not None and s[0] == r[1] and s[1] == r[2] and s[2] == r[3]
                and sec(r[4]) is not None and sec(r[5]) is not None and sec(r[4]) <= t <= sec(r[5])]
        amounts = [r for r in hits if r[6] is not None]
        picked = min(amounts, key=lambda r: (sec(r[4]), r[6]))[6] if amounts else None
        out[s] = (len({r[6] for r in amounts}), picked)
    return out


def test_an_open_ended_rate_costs_only_the_months_of_the_shipments(spark):
    ships = spark.createDataFrame(SHIPS, SHIP_SCHEMA)
    rates = [(8, "brightline", "harrowmere", "tolvik", "0001-01-01 00:00:00", "9999-12-31 23:59:59", 5.0)]
    left = spark.createDataFrame([(0,), (86400 * 40,)], "t long")
    right = spark.createDataFrame([(0, 253402300799)], "lo long, hi long").withColumn("k", F.lit(1))
    joined = intervals.range_lookup(left.withColumn("j", F.lit(1)), right, [("j", "k")], "t", "lo", "hi", (0, 86400 * 40))
    assert joined.where("lo IS NOT NULL").count() == 2
    found = lookup.rate_lookup(ships, spark.createDataFrame(rates, RATE_SCHEMA)).where("n_rates = 1").collect()
    assert [(r["carrier"], r["picked_rate"]) for r in found] == [("brightline", 5.0)]


def test_lookup_matches_brute_force(spark):
    got = lookup.rate_lookup(spark.createDataFrame(SHIPS, SHIP_SCHEMA),
                             spark.createDataFrame(RATES, RATE_SCHEMA)).collect()
    got = {tuple(r[:4]): (r["n_rates"], r["picked_rate"]) for r in got}
    assert got == brute_lookup(SHIPS, RATES)
    assert got[("corvane", "harrowmere", "tolvik", "2020-01-31 23:59:59")] == (2, 10.0)
    assert got[("corvane", "harrowmere", "tolvik", "2020-02-05 12:00:00")] == (1, 12.0)


def test_lookup_random_against_brute_force(spark):
    rng = random.Random(7)
    rates, ships = [], []
    for i in range(300):
        d0 = rng.randint(0, 700)
        d1 = d0 + rng.randint(-5, 120)
        def ts(d, end):
            import datetime as dt
            day = dt.date(2022, 1, 1) + dt.timedelta(days=d)
            return f"{day.isoformat()} {'23:59:59' if end else '00:00:00'}"
        rates.append((i, rng.choice("ab"), rng.choice("xy"), "z", ts(d0, False), ts(d1, True),
                      rng.choice([1.0, 2.0, 3.0, None])))
    for _ in range(400):
        import datetime as dt
        day = dt.date(2022, 1, 1) + dt.timedelta(days=rng.randint(-10, 800))
        ships.append((rng.choice("ab"), rng.choice("xy"), "z",
                      f"{day.isoformat()} {rng.choice(['00:00:00', '12:30:00', '23:59:59'])}"))
    got = lookup.rate_lookup(spark.createDataFrame(ships, SHIP_SCHEMA),
                             spark.createDataFrame(rates, RATE_SCHEMA)).collect()
    assert {tuple(r[:4]): (r["n_rates"], r["picked_rate"]) for r in got} == brute_lookup(ships, rates)


def test_effective_date_join_is_inclusive_and_multiplies(spark):
    left = spark.createDataFrame([("a", 5), ("a", 10), ("a", 11), ("b", 5)], "k string, t int")
    right = spark.createDataFrame([("a", 0, 10, 1.0), ("a", 5, 20, 2.0)], "rk string, lo int, hi int, v double")
    rows = effective_date_join(left, right, [("k", "rk")], "t", "lo", "hi").select("k", "t", "v").collect()
    assert sorted(rows, key=lambda r: (r[0], r[1], r[2] or 0)) == [
        ("a", 5, 1.0), ("a", 5, 2.0), ("a", 10, 1.0), ("a", 10, 2.0), ("a", 11, 2.0), ("b", 5, None)]


def test_overlap_pairs_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(200):
        lo = rng.randint(0, 10**8)
        rows.append((i, rng.choice("pq"), lo, lo + rng.randint(0, 10**7)))
    df = spark.createDataFrame(rows, "id long, k string, lo long, hi long")
    got = {(r["id_a"], r["id_b"]) for r in intervals.overlap_pairs(df, ["k"], "id", "lo", "hi").collect()}
    want = {(a[0], b[0]) for a, b in itertools.combinations(rows, 2)
            if a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3]}
    want = {(min(p), max(p)) for p in want}
    assert got == want


def test_merge_touching_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(150):
        lo = rng.randint(0, 2000)
        rows.append((rng.choice("kl"), lo, lo + rng.randint(0, 60)))
    df = spark.createDataFrame(rows, "k string, lo long, hi long")
    got = sorted(tuple(r) for r in intervals.merge_touching(df, ["k"], "lo", "hi", gap=1)
                 .select("k", "lo", "hi", "rates").collect())
    want = []
    for k in "kl":
        spans = sorted((lo, hi) for kk, lo, hi in rows if kk == k)
        cur = None
        for lo, hi in spans:
            if cur and lo <= cur[1] + 1:
                cur = [cur[0], max(cur[1], hi), cur[2] + 1]
            else:
                if cur:
                    want.append((k, *cur))
                cur = [lo, hi, 1]
        if cur:
            want.append((k, *cur))
    assert got == sorted(want)


def test_month_index(spark):
    df = spark.createDataFrame([(0,), (2678399,), (2678400,), (-1,)], "s long")
    assert [r[0] for r in df.select(intervals.month_index("s")).collect()] == [0, 0, 1, -1]

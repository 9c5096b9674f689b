import random


from mapwright.operators.graph import connected_components


def test_components_match_union_find(spark):
    rng = random.Random(11)
    names = [f"p{i:03d}" for i in range(120)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(90)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(30)]  # a long chain
    verts = spark.createDataFrame([(n,) for n in names + [f"c{i}" for i in range(31)]], "v string")
    got = {r["v"]: r["label"] for r in
           connected_components(verts, spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {n: n for n in got}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for n in got:
        want.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in want.values() for n in members}
    assert got == expected
    assert got["c30"] == "c0"

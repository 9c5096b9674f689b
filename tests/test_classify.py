"""Naive Bayes against the same sums written out in Python."""

import math

from pyspark.sql import functions as F

from mapwright.operators import classify


def test_rows_are_scored_in_place(spark):
    labels = ["x", "y"]
    rows = [(i, "xxy"[i % 3], "abc"[i % 3] if i % 4 else None, "pq"[i % 2]) for i in range(24)]
    df = spark.createDataFrame(rows, "id int, label string, a string, b string")
    features = {"a": F.col("a"), "b": F.col("b")}
    model = classify.fit(df, "label", features, labels)
    new = [(1, "a", "p"), (2, "c", "q"), (3, None, "p"), (4, "new", None), (5, None, None), (6, "c", "new")]
    found = classify.predict(model, spark.createDataFrame(new, "id int, a string, b string"), ["id"], features)

    def score(label, values):
        own = [r for r in rows if r[1] == label]
        total = math.log((len(own) + 1) / (len(rows) + 2))
        for place, value in zip((2, 3), values):
            known = {r[place] for r in rows} - {None}
            if value in known:
                total += math.log((sum(r[place] == value for r in own) + 1) / (len(own) + len(known)))
        return total

    expected = {i: max(labels, key=lambda label: score(label, values)) for i, *values in new}
    assert {r["id"]: r["prediction"] for r in found.collect()} == expected
    assert set(expected.values()) == {"x", "y"}
    # No row per feature or label.
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()

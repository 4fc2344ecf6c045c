"""Column profiles of values that text or numbers could confuse."""

from citeline.operators.quality import column_profile


def test_profile_of_odd_values(spark):
    rows = spark.createDataFrame(
        [(0.0, "", None), (-0.0, " ", None), (float("nan"), "", None), (float("nan"), "a", None), (None, "A", None)],
        "x double, `te.xt` string, nothing int")
    assert {tuple(r) for r in column_profile(rows).collect()} == {
        ("x", 5, 1, 2, 2), ("te.xt", 5, 0, 4, 2), ("nothing", 5, 5, 0, 0)}
    assert {tuple(r) for r in column_profile(rows.limit(0)).collect()} == {
        ("x", 0, 0, 0, 0), ("te.xt", 0, 0, 0, 0), ("nothing", 0, 0, 0, 0)}

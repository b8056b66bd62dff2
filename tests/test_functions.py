import math
from sluice.functions.names import normalize_name, normalize_name_col
from sluice.functions.units import (
    decimal_text_to_double,
    double_to_plain_text,
    inches_to_meters,
    pounds_to_kilograms,
)

NAMES = [" Height In ", "A  B", "x.y", "Weight-LB", "HEIGHT_IN", "home\tcity", "Home City"]


def test_normalize_name_python():
    assert [normalize_name(n) for n in NAMES] == [
        "height_in", "a__b", "x.y", "weight-lb", "height_in", "home\tcity", "home_city"
    ]


def test_normalize_name_column_matches_python(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "n string")
    got = [r[0] for r in df.select(normalize_name_col("n")).collect()]
    assert got == [normalize_name(n) for n in NAMES]
    again = df.select(normalize_name_col(normalize_name_col("n"))).collect()
    assert [r[0] for r in again] == got


def test_decimal_text(spark):
    texts = ["70", " 70.5 ", "70.", ".5", "-1", "+2.25", "5ft 9in", "?", "-", "NaN", "1e5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decimal_text_to_double("t")).collect()]
    assert got == [70.0, 70.5, 70.0, 0.5, -1.0, 2.25, None, None, None, None, None, None, None]


def test_conversions_keep_factors_and_null_nan(spark):
    df = spark.createDataFrame([(70.0, 150.0), (float("nan"), None), (0.0, -1.0)], "h double, w double")
    got = df.select(inches_to_meters("h"), pounds_to_kilograms("w")).collect()
    assert got[0][0] == 70.0 * 0.0254 and got[0][1] == 150.0 * 0.453592
    assert got[1][0] is None and got[1][1] is None
    assert got[2][0] == 0.0 and got[2][1] == -0.453592


def test_plain_text(spark):
    vals = [70.0, 65.25, 1.0e7, 0.0001, -1.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(double_to_plain_text("v")).collect()]
    assert got == ["70.0", "65.25", "10000000.0", "0.0001", "-1.0", None]


def test_plain_text_of_very_large_and_small_doubles(spark):
    values = {1e21: "1000000000000000000000.0", 1e-20: "0.00000000000000000001", -2.5e-5: "-0.000025", 12345678.5: "12345678.5", 1e7: "10000000.0"}
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r[0]: r[1] for r in df.select("v", double_to_plain_text("v")).collect()} == values

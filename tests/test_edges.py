"""Edge cases of the column rules: weather thresholds are strict and ordered,
all-null weather is moderate, and ratios round half up on the exact value."""

from pyspark.sql import functions as F

from citylake.functions.columns import lenient_int, ratio_half_up, timestamp_from_parts
from citylake.functions.weather import classify_weather


def test_weather_thresholds(spark):
    rows = [  # (temp, rhum, prcp, wspd, expected), made up for the test
        (None, None, None, None, "moderate"),
        (30.0, 50, 3.5, 1.0, "rain"),
        (20.0, 50, 3.0, 1.0, "moderate"),
        (25.0, 50, 0.0, 1.0, "moderate"),
        (25.1, 50, 0.0, 1.0, "heatwave"),
        (0.0, 50, 0.0, 1.0, "moderate"),
        (-0.1, 50, 0.0, 1.0, "cold"),
        (10.0, 65, 0.0, 1.0, "moderate"),
        (10.0, 66, 0.0, 1.0, "humid"),
        (10.0, 25, 0.0, 1.0, "moderate"),
        (10.0, 24, 0.0, 1.0, "dry"),
        (10.0, 50, 0.0, 8.0, "moderate"),
        (10.0, 50, 0.0, 8.5, "stormy"),
    ]
    df = spark.createDataFrame(rows, "temp double, rhum int, prcp double, wspd double, expected string")
    got = df.select(classify_weather().alias("got"), "expected").collect()
    assert all(r.got == r.expected for r in got), got


def test_ratio_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (5, 0), (1005, 1000)], "a long, b long")
    got = [r[0] for r in df.select(ratio_half_up("a", "b")).collect()]
    assert got == [1.01, 0.33, 0.67, None, 1.01]


def test_lenient_parsing(spark):
    df = spark.createDataFrame([("78.0", "2024", "2", "30", "4"), ("78.5", "2024", "3", "7", "9"),
                                ("x", "2024", "12", "31", "23")], "v string, y string, m string, d string, h string")
    rows = df.select(lenient_int("v").alias("i"), timestamp_from_parts("y", "m", "d", "h").alias("t")).collect()
    assert [r.i for r in rows] == [78, None, None]
    assert rows[0].t is None and rows[1].t.hour == 9 and rows[2].t.day == 31

"""Source readers: text with a header reads every column as a string; the
inferred reader types them; a contract conforms either to the same rows."""

from citylake.contracts import WEATHER
from citylake.operators.conform import conform
from citylake.sources.readers import RawTables, read_csv_inferred, read_source
from citylake.sources.sinks import export_csv


def test_text_round_trip_conforms_like_parquet(spark, small_dir, scratch_dir):
    raw = RawTables(spark, small_dir).weather()
    path = f"{scratch_dir}/weather_text"
    export_csv(raw, path, num_files=2)
    text = read_source(spark, path)
    assert all(t == "string" for _, t in text.dtypes)
    assert text.count() == raw.count()
    a = sorted(map(repr, conform(text, WEATHER).collect()))
    b = sorted(map(repr, conform(raw, WEATHER).collect()))
    assert a == b


def test_inferred_reader_types_numbers(spark, scratch_dir):
    path = f"{scratch_dir}/small"
    spark.createDataFrame([("1", "2.5", "x"), ("3", "4.0", None)], "a string, b string, c string").write.option(
        "header", True).csv(path)
    types = dict(read_csv_inferred(spark, path).dtypes)
    assert types == {"a": "int", "b": "double", "c": "string"}

"""Tables loaded as JSON documents describe them."""

import json

from citylake.plans.documents import load_documents
from citylake.sources.sinks import export_csv
from citylake.store import TableStore


def test_text_and_parquet_sources_give_the_same_table(spark, scratch_dir):
    raw = spark.createDataFrame(
        [("1", " a ", "2024-01-01", "10:00", "5"), ("1", "b", "2024-01-01", "10:00", "5"), ("2", 'two\n"lines"', "2024-01-02", "11:30", "7"),
         ("3", "", "2024-01-02", "11:30", "-1"), ("4", "", "2024-01-02", "11:30", None), (None, "x", None, None, "1"), ("9", "x", None, None, "20")],
        "id string, note string, day string, time string, amount string",
    )
    export_csv(raw.repartition(3), f"{scratch_dir}/text")
    raw.write.parquet(f"{scratch_dir}/typed.parquet")
    conf = {
        "primary_keys": ["id"], "foreign_keys": ["id"], "row_expr": ["amount < 10", "id < 9 or amount < 3"],
        "columns": [
            {"source": None, "name": "number", "type": "int", "nullable": False},
            {"source": "id", "name": "id", "type": "int", "nullable": False},
            {"source": "note", "name": "note", "type": "string", "nullable": True},
            {"source": ["day", "time"], "name": "at", "type": "timestamp", "nullable": True},
            {"source": "amount", "name": "amount", "type": "float", "nullable": True, "expr": "amount >= 0"},
        ],
    }
    for name, source in (("from_text", "text/*.csv"), ("from_parquet", "typed.parquet")):
        described = json.dumps({**conf, "name": name, "source": f"{scratch_dir}/{source}"}, indent=1)
        spark.createDataFrame([(described,)], "value string").coalesce(1).write.text(f"{scratch_dir}/documents/{name}")
    store = TableStore(spark, f"{scratch_dir}/store")
    counts = sorted(map(tuple, load_documents(store, f"{scratch_dir}/documents/*/*.txt").collect()))
    assert counts == [("from_parquet", 7, 3, 1, 3), ("from_text", 7, 3, 1, 3)]
    tables = [sorted(map(tuple, store.read(name).select("id", "note", "amount").collect())) for name in ("from_text", "from_parquet")]
    assert tables[0] == tables[1] == [(1, " a ", 5.0), (2, 'two\n"lines"', 7.0), (4, "", None)]

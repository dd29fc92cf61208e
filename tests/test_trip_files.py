"""Trip files whose columns changed over time are read as one source."""

from pyspark.sql import functions as F

from citylake.plans.ingest import load_trip_files
from citylake.sources.readers import RawTables
from citylake.store import TableStore


def test_types_case_and_order_may_differ_by_file(spark, small_dir, scratch_dir):
    trips = RawTables(spark, small_dir).trips()
    early = F.coalesce(F.dayofmonth("tpep_pickup_datetime") < 15, F.lit(True))
    trips.where(early).write.parquet(f"{scratch_dir}/in/a")
    wide = [F.col(c).cast("bigint" if t == "int" else t).alias(c.lower()) for c, t in reversed(trips.dtypes)]
    trips.where(~early).select(*wide).write.parquet(f"{scratch_dir}/in/b/c")
    store = TableStore(spark, f"{scratch_dir}/store")
    months = load_trip_files(store, f"{scratch_dir}/in")
    whole = TableStore(spark, f"{scratch_dir}/whole")
    trips.write.parquet(f"{scratch_dir}/one")
    load_trip_files(whole, f"{scratch_dir}/one")
    assert store.read("taxi_trips").exceptAll(whole.read("taxi_trips")).isEmpty()
    total = months.agg(*(F.sum(c) for c in months.columns[1:])).first()
    assert total[0] == trips.count() == total[1] + total[2] + total[3] and total[3] == whole.read("taxi_trips").count()

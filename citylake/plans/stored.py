"""Jobs over a store that is kept between runs: the headline demand questions
on both trip layouts, the scheduled run that keeps all tables current, and the
history of the data products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.contracts import TAXI_TRIPS
from citylake.operators import analytics as A
from citylake.operators import enrich
from citylake.operators.products import PRODUCTS
from citylake.plans.ingest import INTEGRATED, SOURCES, complete_platform, joined_versions, load_tables, store_integrated
from citylake.plans.layouts import BY_DATE, trips_by_date_layout
from citylake.plans.platform import StoredPlatform
from citylake.plans.products import refresh_products
from citylake.plans.updates import merged_integrated, run_all_updates
from citylake.store import TableStore


def demand_answers(p: StoredPlatform) -> dict[str, DataFrame]:
    """The six headline questions by name, each with its own columns."""
    known = p.trips_with_county(how="inner")
    return {
        "monthly_demand": A.monthly_demand(p.trips).withColumnRenamed("month", "group_1"),
        "weekday_hour_demand": A.weekday_hour_demand(p.trips).withColumnsRenamed({"day": "group_1", "hour": "group_2"}),
        "zone_month_demand_base": A.zone_month_demand(p.trips_with_county(how="left")).withColumnsRenamed(
            {"pu_zone": "group_1", "month": "group_2", "row_count": "trips"}),
        "distance_by_rain_base": A.distance_by_rain(
            enrich.join_weather(p.trips, p.weather, p.weather_bound, columns=("prcp",))
        ).withColumnsRenamed({"column_group": "group_1", "cnt": "trips", "avg_trip_distance": "average"}),
        "trips_by_air_quality_base": A.trips_per_measurement(
            enrich.join_air_quality(known, p.air_hourly(latest=True), p.air_bound)),
        "weather_demand_base": A.weather_totals(known, A.classify_weather_hours(p.weather)).select(
            F.col("county").alias("group_1"), F.col("weather_cond").alias("group_2"), F.col("total").alias("trips"),
            A.ratio_half_up("total", "weather_hours").alias("average")),
    }


ANSWER_COLUMNS = {"group_1": "string", "group_2": "string", "measurement": "float", "trips": "bigint", "average": "double"}


def stored_monthly_demand(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The headline demand questions from stored clean trips, once on the plain
    table and once on the layout partitioned by date.  Tables that ``store`` (a
    new one unless given) holds already are used as they are."""
    store = load_tables(spark, data_dir, store or TableStore.fresh(spark, "stored-demand"), *(key for key, _ in SOURCES))
    if not store.exists(BY_DATE):
        trips_by_date_layout(store)
    parts = []
    for layout in (TAXI_TRIPS.name, BY_DATE):
        for question, answer in demand_answers(StoredPlatform(store, layout)).items():
            values = [(F.col(c) if c in answer.columns else F.lit(None)).cast(t).alias(c) for c, t in ANSWER_COLUMNS.items()]
            parts.append(answer.select(F.lit(layout).alias("layout"), F.lit(question).alias("question"), *values))
    return reduce(DataFrame.unionByName, parts)


def bring_up_to_date(spark: SparkSession, data_dir: str, store: TableStore, with_updates: bool = True) -> list[tuple]:
    """Build missing tables, merge update batches, rebuild the integrated table
    if a table that it joins has changed, and refresh stale products.  Returns
    (table, action, rows) for each, the action being 'built', 'updated' or
    'skipped'.  A merged batch adds nothing when met again, and each later step
    compares stored versions, so a run that stopped is finished by the next."""
    names = [contract.name for _, contract in SOURCES] + [INTEGRATED, *PRODUCTS]
    before = {name: store.version(name) for name in names}
    complete_platform(spark, data_dir, store)
    if with_updates:
        run_all_updates(spark, data_dir, store)
    if store.last_write(INTEGRATED).tag != joined_versions(store):
        store_integrated(store, merged_integrated(store))
    refresh_products(store)

    def action(name: str) -> str:
        if before[name] is None:
            return "built"
        return "skipped" if store.version(name) == before[name] else "updated"

    return [(name, action(name), store.row_count(name)) for name in names]


def scheduled_platform_run(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Three scheduled runs on one store: the first finds the base sources, the
    second also the update batches, the third nothing new."""
    store = store or TableStore.fresh(spark, "scheduled")
    rows = [(run, *row) for run in (1, 2, 3) for row in bring_up_to_date(spark, data_dir, store, with_updates=run > 1)]
    return spark.createDataFrame(rows, "run int, table_name string, action string, row_count bigint")


def product_versions(store: TableStore) -> DataFrame:
    """Every version of every data product, numbered from 0, with how often its
    source had been written by then and the source's schema version."""
    written = store.history().where(F.col("table_name").isin(*PRODUCTS) & (F.col("operation") == "overwrite"))
    return written.select(
        F.col("table_name").alias("product_name"), F.col("table_version").alias("product_version"),
        (F.col("source_version") + 1).alias("source_load_version"), "source_schema_version",
        F.col("rows_written").alias("row_count"), F.col("loaded_at").alias("published_at"),
    )


def product_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Versions of the data products after a first build, after the update
    batches, and after one more run that changes nothing."""
    store = store or TableStore.fresh(spark, "product-history")
    for with_updates in (False, True):
        bring_up_to_date(spark, data_dir, store, with_updates)
    refresh_products(store)
    return product_versions(store)

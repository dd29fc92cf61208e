"""citylake: a Spark-native platform for city trip and sensor data.

Loads raw taxi trips, zones, hourly weather and hourly air quality under
declarative contracts, cleans and joins them into an integrated trip table,
answers demand questions over it, publishes data products, applies
incremental updates with schema evolution and monitoring, generates update
batches from table profiles and trains a demand model -- all as Spark jobs.
"""

__version__ = "0.1.0"

"""Spark-native preparation and reporting of travel-booking data.

The package cleans raw customer, destination and booking files, validates them
against a constrained star schema, appends what passes to a warehouse of
Parquet tables, exports dated snapshots as 50-row gzip CSV objects into an
object store, and reports bookings, value and passengers per destination.

Layout:

* ``wayfare.functions`` – column expressions (null tokens, dates, money, keys).
* ``wayfare.sources`` – readers for raw files, warehouse tables, object stores.
* ``wayfare.sinks`` – append-only writers for tables and snapshot objects.
* ``wayfare.operators`` – DataFrame to DataFrame building blocks.
* ``wayfare.plans`` – the load, export and report pipelines.
* ``wayfare.streaming`` – the report kept current over an object stream.
* ``wayfare.jobs`` – every pipeline and operator as a job over a folder of tables.
"""

__version__ = "0.1.0"

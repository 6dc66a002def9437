"""Every pipeline and operator as a job over a folder of tables.

A tables folder holds one Parquet table per name: the raw input files
``customer_file``, ``destination_file`` and ``booking_file`` (all text), the
stored warehouse tables ``customer_db``, ``destination_db`` and
``booking_db``, and the object store listing ``bucket_object``.  Each job
takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that write do so
below a fresh run folder under ``spark.checkpoint.dir`` and never touch the
tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import cleanse as C
from wayfare.operators import constraints as K
from wayfare.operators import report as R
from wayfare.operators import snapshot as S
from wayfare.operators.identities import customer_identities as _customer_identities
from wayfare.operators.numbering import assign_batches as _assign_batches
from wayfare.operators.numbering import assign_serial_ids as _assign_serial_ids
from wayfare.operators.numbering import batch_count
from wayfare.operators.stats import approx_median
from wayfare.functions.text import exact_decimal
from wayfare.plans import changes as H
from wayfare.plans import daily as D
from wayfare.plans import export as E
from wayfare.plans import load as L
from wayfare.plans import update as U
from wayfare.plans.recover import load_and_recover
from wayfare.plans.report import report_from_cleansed, report_from_snapshot, report_from_store
from wayfare.plans.restore import restore_from_snapshot as restore
from wayfare.session import new_run_folder
from wayfare.sources.object_store import ObjectStore
from wayfare.sources.raw_files import read_raw_file
from wayfare.sources.tables import TableFolder
from wayfare.sources.warehouse import Warehouse

# The snapshot dates the jobs over a tables folder work on: the last stored
# snapshot, the last full one, and the date of the next export.
SNAPSHOT_DATE = "2026-12-30"
FULL_DATE = "2026-12-29"
EXPORT_DATE = "2026-12-31"


class Inputs:
    """Readers for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.folder = TableFolder(spark, tables_dir)

    def raw(self, table: str) -> DataFrame:
        return read_raw_file(self.spark, self.folder.location(f"{table}_file"), table, fmt="parquet")

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, None, self.stored_paths())

    def stored_paths(self) -> dict[str, str]:
        return {t: self.folder.location(f"{t}_db") for t in ("customer", "destination", "booking")}

    def stored(self, table: str) -> DataFrame:
        return self.warehouse().read(table)

    def store(self) -> ObjectStore:
        return ObjectStore(self.spark, None, self.folder.location("bucket_object"))

    def objects(self) -> DataFrame:
        return self.store().objects()

    def mapping(self) -> DataFrame:
        incoming = C.cleanse_destinations(self.raw("destination"))
        return C.destination_mapping(self.stored("destination"), incoming)

    def prepared(self) -> C.PreparedBookings:
        return C.prepare_bookings(self.raw("booking"), self.mapping())


# ---------------------------------------------------------------- raw scans


def scan_customer_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw customer file: text columns by name, null tokens as nulls."""
    return Inputs(spark, tables_dir).raw("customer")


def scan_destination_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw destination file: text columns by name, null tokens as nulls."""
    return Inputs(spark, tables_dir).raw("destination")


def scan_booking_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw booking file with its row label, text columns, null tokens as nulls."""
    return Inputs(spark, tables_dir).raw("booking")


# ---------------------------------------------------------------- cleanse


def cleanse_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming customers with every non-id field present, id typed."""
    return C.cleanse_customers(Inputs(spark, tables_dir).raw("customer"))


def normalize_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incoming destination's season, capitalized."""
    return C.normalize_season(Inputs(spark, tables_dir).raw("destination"))


def cleanse_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming destinations with a name, country and season, season capitalized."""
    return C.cleanse_destinations(Inputs(spark, tables_dir).raw("destination"))


def read_destination_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored plus incoming destination (id, name) rows, as the lookup uses them."""
    return Inputs(spark, tables_dir).mapping()


def parse_booking_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw booking's date text parsed, with status ok / missing / bad."""
    return C.parse_booking_dates(Inputs(spark, tables_dir).raw("booking"))


def resolve_destination_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bookings with destination ids looked up by exact name."""
    inputs = Inputs(spark, tables_dir)
    resolved = C.resolve_destination_ids(inputs.raw("booking"), inputs.mapping())
    return resolved.select("line_no", "destination", "destination_id")


def median_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact median cost that fills missing costs, and how many costs it spans."""
    inputs = Inputs(spark, tables_dir)
    resolved = C.resolve_destination_ids(inputs.raw("booking"), inputs.mapping())
    m = C.median_cost(resolved)
    return spark.range(1).select(
        F.lit(m.count).cast("bigint").alias("cost_count"),
        F.lit(m.value).cast("decimal(18,6)").alias("median_cost"),
    )


def median_cost_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An approximate median cost (rank error under 1%) from mergeable sketches."""
    inputs = Inputs(spark, tables_dir)
    resolved = C.resolve_destination_ids(inputs.raw("booking"), inputs.mapping())
    return approx_median(resolved.select(exact_decimal(F.col("cost_per_passenger")).alias("c")), "c")


def fill_booking_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Looked-up bookings with missing passengers set to 1 and missing costs to the median."""
    return C.fill_booking_defaults(Inputs(spark, tables_dir).prepared())


def drop_incomplete_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Looked-up bookings that have every key and a readable date."""
    return C.drop_incomplete_bookings(Inputs(spark, tables_dir).prepared())


def cleanse_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bookings turned into the stored booking shape."""
    return C.cleanse_bookings(Inputs(spark, tables_dir).prepared())


def imputation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many looked-up bookings had cost or passengers filled, and the median used."""
    return C.imputation_audit(Inputs(spark, tables_dir).prepared())


def dropped_rows_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the cleanse drops, per table and reason."""
    inputs = Inputs(spark, tables_dir)
    return C.dropped_rows_by_reason(inputs.raw("customer"), inputs.raw("destination"), inputs.prepared())


def late_booking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bookings dated before the first stored booking."""
    inputs = Inputs(spark, tables_dir)
    return C.late_booking_rows(inputs.raw("booking"), inputs.stored("booking"))


def duplicate_destination_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names held by several destination rows, which multiply bookings."""
    return R.duplicate_destination_names(Inputs(spark, tables_dir).mapping())


def booking_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bookings whose name matches several destination rows."""
    inputs = Inputs(spark, tables_dir)
    return R.booking_fanout(inputs.raw("booking"), inputs.mapping())


def assign_serial_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial ids for incoming destinations that arrive without one."""
    inputs = Inputs(spark, tables_dir)
    incoming = C.cleanse_destinations(inputs.raw("destination"))
    used = inputs.stored("destination").select("destination_id").unionByName(incoming.select("destination_id"))
    rows = incoming.filter(F.col("destination_id").isNull())
    numbered = _assign_serial_ids(rows, "destination_id", ["destination", "country", "popular_season"], used)
    return numbered.select("destination_id", "destination", "country", "popular_season")


# ---------------------------------------------------------------- stored tables


def denormalize_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bookings with destination names, in export column and id order."""
    inputs = Inputs(spark, tables_dir)
    return R.denormalize_bookings(inputs.stored("booking"), inputs.stored("destination")).orderBy("booking_id")


def bookings_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bookings per exact destination name."""
    inputs = Inputs(spark, tables_dir)
    return R.bookings_per_destination(R.denormalize_bookings(inputs.stored("booking"), inputs.stored("destination")))


def value_passengers_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact booking value and passengers per destination name."""
    inputs = Inputs(spark, tables_dir)
    return R.value_passengers_per_destination(
        R.denormalize_bookings(inputs.stored("booking"), inputs.stored("destination"))
    )


def unbooked_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored destinations whose name no stored booking carries."""
    inputs = Inputs(spark, tables_dir)
    dest = inputs.stored("destination")
    return R.unbooked_destinations(dest, R.denormalize_bookings(inputs.stored("booking"), dest))


def destination_report_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The destination report computed straight from the stored tables."""
    inputs = Inputs(spark, tables_dir)
    return report_from_store(inputs.stored("destination"), inputs.stored("booking"))


def customer_booking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored customer: bookings, value, passengers, first and last booking date."""
    inputs = Inputs(spark, tables_dir)
    return R.customer_booking_history(inputs.stored("customer"), inputs.stored("booking"))


def monthly_bookings_per_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bookings, value and passengers per destination name and month."""
    inputs = Inputs(spark, tables_dir)
    return R.monthly_bookings_per_destination(
        R.denormalize_bookings(inputs.stored("booking"), inputs.stored("destination"))
    )


def total_value_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bookings whose total is not exactly cost times passengers."""
    return R.total_value_mismatch(Inputs(spark, tables_dir).stored("booking"))


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and 50-row batches each stored table would export."""
    inputs = Inputs(spark, tables_dir)
    dest = inputs.stored("destination")
    exported = {
        "customer": inputs.stored("customer"),
        "destination": dest,
        "booking": inputs.stored("booking").join(dest.select("destination_id"), "destination_id", "left_semi"),
    }
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in exported.items()
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("batches", batch_count(F.col("row_count")))


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denormalized bookings numbered into consecutive 50-row export batches."""
    inputs = Inputs(spark, tables_dir)
    denorm = R.denormalize_bookings(inputs.stored("booking"), inputs.stored("destination"))
    return _assign_batches(denorm.select("booking_id"), "booking_id").select("booking_id", "position", "batch")


# ---------------------------------------------------------------- snapshots


def list_snapshot_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The objects of the last snapshot, selected and routed as the report reads them."""
    return S.list_snapshot_objects(Inputs(spark, tables_dir).objects(), SNAPSHOT_DATE)


def decode_snapshot_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking object of the last snapshot decoded into typed rows."""
    return S.snapshot_bookings(Inputs(spark, tables_dir).objects(), SNAPSHOT_DATE)


def decode_snapshot_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every destination object of the last snapshot decoded into typed rows."""
    return S.snapshot_destinations(Inputs(spark, tables_dir).objects(), SNAPSHOT_DATE)


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot date and table: batch objects, data rows, gaps and late objects."""
    return S.snapshot_inventory(Inputs(spark, tables_dir).objects())


def snapshot_object_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot date and table: bytes stored, the smallest and the largest object."""
    return S.snapshot_object_sizes(Inputs(spark, tables_dir).objects())


def snapshot_duplicate_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking ids the last snapshot delivers more than once."""
    return S.snapshot_duplicate_bookings(S.snapshot_bookings(Inputs(spark, tables_dir).objects(), SNAPSHOT_DATE))


def destination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, value and passengers for every destination of the last snapshot."""
    return report_from_snapshot(Inputs(spark, tables_dir).objects(), SNAPSHOT_DATE)


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored destination: bookings in the last snapshot against the stored tables."""
    inputs = Inputs(spark, tables_dir)
    dest = inputs.stored("destination")
    snap = report_from_snapshot(inputs.objects(), SNAPSHOT_DATE)
    store = report_from_store(dest, inputs.stored("booking"))
    return R.report_reconciliation(dest, snap, store)


def report_from_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report straight from the raw files, cleansed but neither validated nor written."""
    inputs = Inputs(spark, tables_dir)
    incoming = C.cleanse_destinations(inputs.raw("destination"))
    stored = inputs.stored("destination")
    rows = stored.select("destination_id", "destination").unionByName(incoming.select("destination_id", "destination"))
    prepared = C.prepare_bookings(inputs.raw("booking"), C.destination_mapping(stored, incoming))
    return report_from_cleansed(rows, C.cleanse_bookings(prepared))


# ---------------------------------------------------------------- rules and load


def _cleansed(spark: SparkSession, tables_dir: str, keys_only: bool = False) -> L.CleansedInputs:
    """The folder's raw files cleansed against its stored tables."""
    inputs = Inputs(spark, tables_dir)
    raw = {t: inputs.raw(t) for t in ("customer", "destination", "booking")}
    return L.cleanse_inputs(raw, inputs.warehouse(), keys_only=keys_only)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls left in required columns of the cleansed incoming rows."""
    return K.check_not_null(_cleansed(spark, tables_dir).cleansed)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and emails that would occur more than once once incoming rows join stored ones."""
    c = _cleansed(spark, tables_dir, keys_only=True)
    return K.check_unique(c.cleansed, c.stored)


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming bookings whose customer or destination exists nowhere."""
    c = _cleansed(spark, tables_dir, keys_only=True)
    return K.check_foreign_key(c.cleansed["booking"], L.incoming_parents(c))


def check_enum_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming seasons, once capitalized, outside Spring, Summer, Autumn, Winter."""
    return K.check_enum_season(C.cleanse_destinations(Inputs(spark, tables_dir).raw("destination")))


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming text values longer than their column allows."""
    inputs = Inputs(spark, tables_dir)
    return K.check_length(
        {
            "customer": C.cleanse_customers(inputs.raw("customer")),
            "destination": C.cleanse_destinations(inputs.raw("destination")),
        }
    )


def check_numeric_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming numbers that do not fit the stored money and integer types."""
    return K.check_numeric_range(_cleansed(spark, tables_dir).cleansed)


def validate_load_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict mode of the load: every violation of the cleansed incoming rows.

    Returns the violations without writing anything; :func:`wayfare.plans.load.load_star_schema`
    with ``strict=True`` raises on a non-empty result before any write.
    """
    return L.validate(_cleansed(spark, tables_dir))


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the load would set aside, with every rule each breaks."""
    plan = L.plan_load(_cleansed(spark, tables_dir))
    return L.quarantined_rows(plan).select("table_name", "row_id", "line_no", "reasons")


def _run_load(spark: SparkSession, tables_dir: str, name: str, resume: bool) -> DataFrame:
    """Load into a warehouse layered over the folder's stored tables, below a fresh run folder."""
    inputs = Inputs(spark, tables_dir)
    run = new_run_folder(spark, name)
    warehouse = Warehouse.create(spark, f"{run}/warehouse", inputs.stored_paths())
    raw = {t: inputs.raw(t) for t in ("customer", "destination", "booking")}
    return L.load_star_schema(raw, warehouse, f"{run}/quarantine", resume=resume)


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw files into a copy-on-append warehouse over the stored tables.

    Passing rows are appended below a fresh run folder; the stored tables of
    the folder are read, never changed.
    """
    summary = _run_load(spark, tables_dir, "load", resume=False)
    return summary.select("table_name", "rows_read", "rows_cleansed", "rows_quarantined", "rows_appended")


def resume_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load rerun after a stop: rows already stored verbatim are skipped."""
    return _run_load(spark, tables_dir, "resume-load", resume=True)


def recover_rejected_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings that a second load appends once repeated lines and differently written names are repaired."""
    inputs = Inputs(spark, tables_dir)
    run = new_run_folder(spark, "recover")
    warehouse = Warehouse.create(spark, f"{run}/warehouse", inputs.stored_paths())
    rows = load_and_recover({t: inputs.raw(t) for t in ("customer", "destination", "booking")}, warehouse, f"{run}/quarantine")
    return rows.withColumn("line_no", F.col("line_no").cast("bigint"))


# ---------------------------------------------------------------- identities and updates


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which customer ids, stored or incoming, share emails and so belong to one customer."""
    inputs = Inputs(spark, tables_dir)
    stored, incoming = inputs.stored("customer"), C.cleanse_customers(inputs.raw("customer"))
    return _customer_identities(stored.select("customer_id", "email").unionByName(incoming.select("customer_id", "email")))


def update_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored customers brought up to date from the raw file, in a warehouse layered over the stored tables."""
    inputs = Inputs(spark, tables_dir)
    run = new_run_folder(spark, "update-customers")
    warehouse = Warehouse.create(spark, f"{run}/warehouse", inputs.stored_paths())
    return U.update_customers(inputs.raw("customer"), warehouse, f"{run}/rejected")


# ---------------------------------------------------------------- export and daily run


def _run_store(spark: SparkSession, inputs: Inputs, name: str) -> ObjectStore:
    """A store layered over the folder's objects, writing below a fresh run folder."""
    return ObjectStore.create(spark, f"{new_run_folder(spark, name)}/bucket", inputs.folder.location("bucket_object"))


def export_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored tables as the next dated snapshot; returns the manifest.

    Objects are added to a store layered over the folder's objects, below a
    fresh run folder.
    """

    inputs = Inputs(spark, tables_dir)
    store = _run_store(spark, inputs, "export")
    return E.export_snapshot(store, inputs.stored("customer"), inputs.stored("destination"), inputs.stored("booking"), EXPORT_DATE)


def resume_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the export of the last snapshot: only missing batches are written."""
    inputs = Inputs(spark, tables_dir)
    store = _run_store(spark, inputs, "resume-export")
    return E.export_snapshot(store, inputs.stored("customer"), inputs.stored("destination"), inputs.stored("booking"), SNAPSHOT_DATE)


def stale_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored batches of the last snapshot whose row count an export would now change."""
    inputs = Inputs(spark, tables_dir)
    return E.stale_batches(inputs.store(), inputs.stored("customer"), inputs.stored("destination"), inputs.stored("booking"), SNAPSHOT_DATE)


def export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the rows that differ from the full snapshot; returns their ids and kinds of change."""
    inputs = Inputs(spark, tables_dir)
    store = _run_store(spark, inputs, "export-changes")
    return H.export_changes(store, inputs.stored("customer"), inputs.stored("destination"), inputs.stored("booking"), FULL_DATE, EXPORT_DATE)


def restore_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored tables from the full snapshot, below a fresh run folder; returns the bookings."""
    run = new_run_folder(spark, "restore")
    warehouse = Warehouse.create(spark, f"{run}/warehouse")
    return restore(Inputs(spark, tables_dir).objects(), FULL_DATE, warehouse, f"{run}/set-aside").bookings


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw files, export the next snapshot, report from that snapshot."""
    inputs = Inputs(spark, tables_dir)
    folder = new_run_folder(spark, "daily")
    warehouse = Warehouse.create(spark, f"{folder}/warehouse", inputs.stored_paths())
    store = ObjectStore.create(spark, f"{folder}/bucket", inputs.folder.location("bucket_object"))
    raw = {t: inputs.raw(t) for t in ("customer", "destination", "booking")}
    return D.daily_run(raw, warehouse, store, f"{folder}/quarantine", EXPORT_DATE)

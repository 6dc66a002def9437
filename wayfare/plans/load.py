"""Cleanse, validate and load the three raw files into the warehouse.

The plan is built in full before anything is written: all three raw inputs
are opened first (a missing one fails the run), all three tables are
cleansed and checked against the stored rows, and only then are passing rows
appended, customers first, then destinations, then bookings.  Rows that
break a rule are written to a quarantine table with every rule they break.
In strict mode any violation stops the load before a single write.

Annotated rows are written once below the shared checkpoint folder, so the rows
written, the rows quarantined and the counts reported are the same rows even
if a task is rerun after an executor is lost.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import cleanse as C
from wayfare.operators.constraints import annotate, parent_keys, validation_report
from wayfare.operators.stats import Median
from wayfare.schema import PRIMARY_KEYS, STORED_SCHEMAS, TABLES
from wayfare.session import materialize, read_if_written
from wayfare.sources.warehouse import Warehouse

QUARANTINE_COLUMNS = ("table_name", "row_id", "line_no", "reasons", "record")


class LoadRejected(RuntimeError):
    """Strict load found violations; nothing was written."""

    def __init__(self, violations: DataFrame, count: int):
        super().__init__(f"load rejected: {count} distinct violations")
        self.violations = violations


@dataclass(frozen=True)
class CleansedInputs:
    raw: dict[str, DataFrame]
    cleansed: dict[str, DataFrame]
    stored: dict[str, DataFrame]
    prepared: C.PreparedBookings

    @property
    def median(self) -> Median:
        return self.prepared.median


def cleanse_inputs(
    raw: dict[str, DataFrame], warehouse: Warehouse, resume: bool = False, keys_only: bool = False, median: Median | None = None
) -> CleansedInputs:
    """Cleanse the raw frames against the warehouse's stored destinations.

    Bookings look names up in the stored destinations plus the incoming ones.
    With ``resume``, incoming destinations an interrupted run already stored
    verbatim are those stored rows, so they are not looked up a second time.
    With ``keys_only``, bookings carry their keys alone, for which no median is
    computed and nothing is written.  A ``median`` that is given fills missing costs.
    """
    stored = {t: warehouse.read(t) for t in TABLES}
    customers = C.cleanse_customers(raw["customer"])
    destinations = C.cleanse_destinations(raw["destination"])
    lookup = destinations
    if resume:
        cols = [f.name for f in STORED_SCHEMAS["destination"].fields]
        lookup = destinations.join(stored["destination"].select(*cols), cols, "left_anti")
    prepared = C.prepare_bookings(raw["booking"], C.destination_mapping(stored["destination"], lookup), write_once=not keys_only)
    prepared = replace(prepared, given_median=median)
    bookings = C.drop_incomplete_bookings(prepared) if keys_only else C.cleanse_bookings_wide(prepared)
    return CleansedInputs(raw, {"customer": customers, "destination": destinations, "booking": bookings}, stored, prepared)


def incoming_parents(inputs: CleansedInputs) -> dict[str, DataFrame]:
    """Keys a booking may reference: stored plus every incoming cleansed row."""
    return {
        "customer_id": parent_keys(inputs.stored["customer"], inputs.cleansed["customer"], "customer_id"),
        "destination_id": parent_keys(inputs.stored["destination"], inputs.cleansed["destination"], "destination_id"),
    }


def validate(inputs: CleansedInputs) -> DataFrame:
    """Every rule violation of the cleansed incoming rows against the stored tables."""
    return validation_report(inputs.cleansed, inputs.stored, incoming_parents(inputs))


@dataclass(frozen=True)
class LoadPlan:
    inputs: CleansedInputs
    annotated: dict[str, DataFrame]


def passing_rows(df: DataFrame) -> DataFrame:
    """Annotated rows that break no rule and are not stored yet."""
    return df.filter(~F.col("_loaded") & (F.size("reasons") == 0))


def plan_load(inputs: CleansedInputs, resume: bool = False) -> LoadPlan:
    """Attach to every cleansed row the rules it breaks.

    With ``resume``, rows already stored verbatim by an interrupted run are
    marked loaded: they are neither appended again nor quarantined.
    """
    stored, cleansed = inputs.stored, inputs.cleansed
    customers = materialize(annotate("customer", cleansed["customer"], stored["customer"], resume=resume), "customer-rules")
    destinations = materialize(
        annotate("destination", cleansed["destination"], stored["destination"], resume=resume), "destination-rules"
    )
    # A booking may only reference parents that are stored or appended by this run.
    parents = {
        "customer_id": parent_keys(stored["customer"], passing_rows(customers), "customer_id"),
        "destination_id": parent_keys(stored["destination"], passing_rows(destinations), "destination_id"),
    }
    bookings = materialize(
        annotate("booking", cleansed["booking"], stored["booking"], parents=parents, resume=resume), "booking-rules"
    )
    return LoadPlan(inputs, {"customer": customers, "destination": destinations, "booking": bookings})


def quarantined_rows(plan: LoadPlan) -> DataFrame:
    """Every quarantined row: ``table_name, row_id, line_no, reasons, record``."""
    parts = []
    for table, df in plan.annotated.items():
        cols = [f.name for f in STORED_SCHEMAS[table].fields]
        line = F.col("line_no") if "line_no" in df.columns else F.lit(None)
        parts.append(
            df.filter(F.size("reasons") > 0).select(
                F.lit(table).alias("table_name"),
                F.col(PRIMARY_KEYS[table]).cast("bigint").alias("row_id"),
                line.cast("bigint").alias("line_no"),
                "reasons",
                F.to_json(F.struct(*cols)).alias("record"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_summary(plan: LoadPlan) -> DataFrame:
    """Per table: rows read, cleansed, already loaded, quarantined and appended."""
    parts = []
    for table in TABLES:
        read = plan.inputs.raw[table].agg(F.count(F.lit(1)).alias("rows_read"))
        counts = plan.annotated[table].agg(
            F.count(F.lit(1)).alias("rows_cleansed"),
            F.count(F.when(F.col("_loaded"), 1)).alias("rows_already_loaded"),
            F.count(F.when(F.size("reasons") > 0, 1)).alias("rows_quarantined"),
        )
        name = F.lit(table).alias("table_name")
        parts.append(read.select(name, "*").join(counts.select(name, "*"), "table_name"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    cols = ["rows_read", "rows_cleansed", "rows_already_loaded", "rows_quarantined"]
    out = out.select("table_name", *[F.col(c).cast("bigint").alias(c) for c in cols])
    return out.withColumn(
        "rows_appended", F.col("rows_cleansed") - F.col("rows_already_loaded") - F.col("rows_quarantined")
    )


def execute_load(
    plan: LoadPlan, warehouse: Warehouse, quarantine_path: str, resume: bool = False, summarize: bool = True
) -> DataFrame | None:
    """Append passing rows (customers, destinations, bookings) and write the quarantine.

    With ``resume``, rows that an earlier run already set aside are not added to
    the quarantine again.  Returns the load summary, computed from the
    written rows, which reads all raw and checked rows once more; without
    ``summarize``, None.
    """
    spark: SparkSession = plan.annotated["customer"].sparkSession
    for table in TABLES:
        warehouse.append(passing_rows(plan.annotated[table]), table)
    aside = quarantined_rows(plan)
    earlier = read_if_written(lambda: spark.read.parquet(quarantine_path)) if resume else None
    if earlier is not None:
        aside = aside.exceptAll(earlier.select(aside.columns))
    aside.write.mode("append").parquet(quarantine_path)
    if not summarize:
        return None
    summary = load_summary(plan)
    # Three rows of counts, fixed now so later reads of the grown tables cannot change them.
    return spark.createDataFrame(summary.collect(), summary.schema)


def load_star_schema(
    raw: dict[str, DataFrame],
    warehouse: Warehouse,
    quarantine_path: str,
    strict: bool = False,
    resume: bool = False,
    summarize: bool = True,
) -> DataFrame | None:
    """Cleanse, validate and append; returns the per-table summary, or None without ``summarize``.

    ``strict`` raises :class:`LoadRejected` when any violation exists, before
    any write.  Otherwise violating rows are quarantined and the rest appended.
    """
    inputs = cleanse_inputs(raw, warehouse, resume=resume)
    if strict:
        violations = materialize(validate(inputs), "violations")
        n = violations.count()
        if n:
            raise LoadRejected(violations, n)
    plan = plan_load(inputs, resume=resume)
    return execute_load(plan, warehouse, quarantine_path, resume=resume, summarize=summarize)

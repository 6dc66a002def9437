"""An object store held as a table of objects.

Each row is one object: ``object_key``, ``size_bytes``, ``last_modified``
(an instant) and ``body`` (bytes).  Snapshot exports are objects named
``<date>/<table>/<table>_<date>_batch_<n>.csv`` whose body is a gzip-compressed
UTF-8 CSV with a header, whatever the name says.

The store may start from objects held elsewhere (``seed``); objects it writes
go below ``root``.  Objects are only ever added, never overwritten.

Decoding runs as an Arrow-batched Python step on the executors: gzip and CSV
quoting are the only work that the JVM functions do not cover.  Bodies are
unpacked as streams and rows handed on in small batches, so memory does not
grow with the size of an object.
"""

from __future__ import annotations

import csv
import gzip
import io
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.session import read_if_written, spread

OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)

_GZIP_MAGIC = b"\x1f\x8b"
#: Decoded rows handed on together.
ROWS_AT_ONCE = 8192


def _opened(body: bytes | None) -> io.TextIOWrapper:
    """An object body as a stream of UTF-8 text, gunzipped when it is gzip."""
    raw = io.BytesIO(body or b"")
    packed = raw.getbuffer()[:2] == _GZIP_MAGIC
    return io.TextIOWrapper(gzip.GzipFile(fileobj=raw) if packed else raw, "utf-8", newline="")


def body_text(body: bytes | None) -> str:
    """The UTF-8 text of an object body, gunzipped when it is gzip."""
    return _opened(body).read()


def csv_records(body: bytes | None):
    """Records of a CSV body (comma, double-quote quoting); blank lines skipped."""
    return (record for record in csv.reader(_opened(body)) if record)


def _decode_fn(columns: tuple[str, ...]):
    out_schema = pa.schema(
        [("object_key", pa.string()), ("row_no", pa.int32())] + [(c, pa.string()) for c in columns]
    )

    def decode(batches):
        for rb in batches:
            out = {name: [] for name in out_schema.names}
            for key, body in zip(rb.column("object_key").to_pylist(), rb.column("body")):
                records = csv_records(body.as_py())
                header = next(records, None)
                if header is None:
                    continue
                where = [header.index(c) if c in header else None for c in columns]
                for row_no, rec in enumerate(records, 1):
                    out["object_key"].append(key)
                    out["row_no"].append(row_no)
                    for c, i in zip(columns, where):
                        out[c].append(rec[i] if i is not None and i < len(rec) else None)
                    if len(out["row_no"]) == ROWS_AT_ONCE:
                        yield pa.RecordBatch.from_pydict(out, schema=out_schema)
                        out = {name: [] for name in out_schema.names}
            yield pa.RecordBatch.from_pydict(out, schema=out_schema)

    return decode


def decode_csv_objects(objects: DataFrame, columns) -> DataFrame:
    """One row per data line of every object: ``object_key``, ``row_no`` (from 1)
    and the named ``columns`` as text, bound by the header of each object.
    An empty field is empty text; a column the header lacks gives null."""
    columns = tuple(columns)
    schema = T.StructType(
        [T.StructField("object_key", T.StringType()), T.StructField("row_no", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    return objects.select("object_key", "body").mapInArrow(_decode_fn(columns), schema)


def _count_fn(batches):
    for rb in batches:
        counts = [max(0, sum(1 for _ in csv_records(body.as_py())) - 1) for body in rb.column("body")]
        kept = [name for name in rb.schema.names if name != "body"]
        columns = [rb.column(name) for name in kept] + [pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=[*kept, "data_rows"])


def count_data_rows(objects: DataFrame) -> DataFrame:
    """``objects`` with ``data_rows``, the records after the header of each body, in place of ``body``."""
    schema = T.StructType([*objects.drop("body").schema.fields, T.StructField("data_rows", T.LongType())])
    return objects.mapInArrow(_count_fn, schema)


def read_object_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """The files below ``root`` as objects ``object_key, size_bytes, last_modified, body``.

    An object's key is its path below ``root``.  Spark leaves out empty files.  With ``prefix``, only the files
    of that subfolder are listed.
    """
    root = root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{root}/{prefix}")
    # Spark writes local paths with a scheme, whether or not the caller does.
    start = F.lit(f"{root.removeprefix('file:').replace('///', '/')}/")
    key = F.expr("substring(path, _at)")
    return files.withColumn("_at", F.instr("path", start) + F.length(start)).select(
        key.alias("object_key"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("last_modified"), F.col("content").alias("body")
    )


@dataclass(frozen=True)
class ObjectStore:
    spark: SparkSession
    root: str | None = None
    seed: str | None = None

    @classmethod
    def create(cls, spark: SparkSession, root: str, seed: str | None = None) -> "ObjectStore":
        """Open a writable store at ``root`` on top of the objects at ``seed``."""
        return cls(spark, root.rstrip("/"), seed)

    @property
    def location(self) -> str:
        if self.root is None:
            raise ValueError("this object store is read-only")
        return f"{self.root}/objects"

    def objects(self) -> DataFrame:
        """Every object: ``object_key, size_bytes, last_modified, body``."""
        if not self.seed and not self.root:
            raise FileNotFoundError("object store has no location")
        found = [self.spark.read.parquet(self.seed)] if self.seed else []
        if self.root:
            written = read_if_written(lambda: self.spark.read.parquet(self.location))
            found += [] if written is None else [written]
        if not found:
            return self.spark.createDataFrame([], OBJECT_SCHEMA)
        frames = [spread(f).select(*[F.col(x.name).cast(x.dataType) for x in OBJECT_SCHEMA.fields]) for f in found]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def with_prefix(self, prefix: str) -> DataFrame:
        """Objects whose key starts with ``prefix`` (pushed down to the scan)."""
        return self.objects().filter(F.col("object_key").startswith(prefix))

    def put(self, objects: DataFrame) -> None:
        """Add objects (``object_key``, ``body``), whose keys the store must not hold yet.

        ``size_bytes`` is the body length and ``last_modified`` the time of the
        write.  Callers leave out existing keys before they make the bodies, which
        are the heaviest rows to compare.
        """
        (
            objects.select(
                "object_key",
                F.length("body").cast("bigint").alias("size_bytes"),
                F.current_timestamp().alias("last_modified"),
                "body",
            )
            .write.mode("append")
            .parquet(self.location)
        )

"""Encode rows as gzip CSV objects, one object per key.

Rows are clustered by object key and sorted by position inside each task, so
every object is built from consecutive rows of one task; an object whose rows
span two Arrow batches is carried over from one batch to the next.  Each
object is a UTF-8 CSV with a header (comma separated, fields quoted only when
needed, quotes doubled), compressed with gzip.
"""

from __future__ import annotations

import csv
import gzip
import io

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OUT = pa.schema([("object_key", pa.string()), ("body", pa.binary())])


def csv_gzip(header, rows) -> bytes:
    """One gzip CSV body from a header and text rows (None is written empty)."""
    buf = io.StringIO(newline="")
    writer = csv.writer(buf, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
    writer.writerow(header)
    writer.writerows(rows)
    return gzip.compress(buf.getvalue().encode("utf-8"), mtime=0)


def _encoder(columns: tuple[str, ...]):
    def encode(batches):
        key, rows = None, []
        for rb in batches:
            keys = rb.column("object_key").to_pylist()
            values = [rb.column(c).to_pylist() for c in columns]
            out_keys, out_bodies = [], []
            for i, k in enumerate(keys):
                if k != key and key is not None:
                    out_keys.append(key)
                    out_bodies.append(csv_gzip(columns, rows))
                    rows = []
                key = k
                rows.append([v[i] for v in values])
            if out_keys:
                yield pa.RecordBatch.from_pydict({"object_key": out_keys, "body": out_bodies}, schema=_OUT)
        if key is not None:
            yield pa.RecordBatch.from_pydict({"object_key": [key], "body": [csv_gzip(columns, rows)]}, schema=_OUT)

    return encode


def encode_csv_objects(rows: DataFrame, columns, order: str = "position") -> DataFrame:
    """``object_key, body`` per distinct ``object_key`` of ``rows``.

    ``rows`` holds ``object_key``, the ``order`` column and the text
    ``columns`` in file order.
    """
    columns = tuple(columns)
    clustered = rows.select("object_key", order, *[F.col(c).cast("string") for c in columns]).repartition(
        "object_key"
    ).sortWithinPartitions("object_key", order)
    return clustered.select("object_key", *columns).mapInArrow(_encoder(columns), "object_key string, body binary")

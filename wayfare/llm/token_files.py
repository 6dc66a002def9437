"""Documents as token ids in binary files, with succinct document boundaries.

A file holds blocks.  A block concatenates the ids of consecutive documents in
as few bytes per id as the vocabulary needs, and keeps the documents' ends as
an Elias-Fano code: the low bits of each end packed, the high bits in unary.
That takes about two bits more than the low bits per document, and any
document's ids are found by selecting two ends, without a table of offsets:
one end in ``EVERY`` has its place noted, and the others are counted from there.
Blocks are rows of a Parquet table, so they are written and retried by Spark
and readable from any store Spark reads.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm.pieces import IdMemo, text_slices
from wayfare.llm.word_cuts import character_kinds, cut_words


#: Values from one noted place in the unary part to the next.
EVERY = 256


@dataclass
class EliasFano:
    """A rising sequence of whole numbers in nearly as few bits as possible."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    marks: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Code ``values`` (not falling, none negative)."""
        count = len(values)
        bits = max(0, int(values[-1] // count).bit_length() - 1) if count else 0
        values = values.astype(np.int64)
        low = (values[:, None] >> np.arange(bits)) & 1
        places = (values >> bits) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        return cls(count, bits, np.packbits(low.astype(np.uint8).ravel()).tobytes(), np.packbits(high).tobytes(), places[::EVERY].astype("<u4").tobytes())

    def _ones(self, stretch: int) -> np.ndarray:
        """Places of the ones from a noted one up to the next."""
        marks = np.frombuffer(self.marks, "<u4").astype(np.int64)
        first, end = marks[stretch], marks[stretch + 1] if stretch + 1 < len(marks) else 8 * len(self.high)
        held = np.frombuffer(self.high, np.uint8, (end + 7 >> 3) - (first >> 3), first >> 3)
        ones = np.flatnonzero(np.unpackbits(held)) + (first >> 3 << 3)
        return ones[(ones >= first) & (ones < end)]

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``; only the stretches of the unary part that hold them are read."""
        index = np.asarray(index, np.int64)
        if not len(index):
            return index
        stretches, own = np.unique(index // EVERY, return_inverse=True)
        # All stretches but the sequence's last hold the same number of values.
        place = np.concatenate([self._ones(int(s)) for s in stretches])[own * EVERY + index % EVERY]
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = np.frombuffer(self.low, np.uint8)[at >> 3] >> (7 - (at & 7)) & 1
        return (place - index << self.low_bits) + (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)


class LibraryTokenizer:
    """A vocabulary of the ``tokenizers`` library whose tokens end words with a suffix.

    The library encodes every distinct word once.  Texts in which a word's
    tokens might depend on its surroundings (added tokens, characters that
    normalization composes or splits) are handed to it whole.
    """

    def __init__(self, vocabulary_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        held = json.loads(vocabulary_json)
        self.library = Tokenizer.from_str(vocabulary_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.added = [t["content"].lower() for t in held["added_tokens"]]
        self.size = self.library.get_vocab_size()
        suffix = held["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[[i for token, i in held["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self.kinds, self.memo = character_kinds(), IdMemo()

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.library.encode_batch(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)

    def _encode_words(self, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single words one after the other, and how many each has."""
        ids = np.array(self.library.encode(" ".join(names), add_special_tokens=False).ids, np.int32)
        ends = np.flatnonzero(self.ends_word[ids])
        if len(ends) != len(names):
            return self._encode(names)
        return ids, np.diff(ends, prepend=-1)

    def _depends(self, text: str) -> bool:
        lower = text.lower()
        return not unicodedata.is_normalized("NFC", text) or "İ" in text or any(s in lower for s in self.added)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin (one more at the end)."""
        texts = pc.fill_null(texts, "")
        whole = np.array([self._depends(t) for t in texts.to_pylist()], bool)
        plain = pc.if_else(pa.array(whole), "", pc.ascii_lower(texts)) if whole.any() else pc.ascii_lower(texts)
        found, _ = cut_words(plain, self.kinds, {}, spaces=False)
        codes, kinds = pd.factorize(found.hashes())
        new = self.memo.missing(kinds)
        example = np.zeros(len(kinds), np.int64)
        example[codes] = np.arange(len(codes))
        if len(new):
            self.memo.add(kinds[new], *self._encode_words([found.text(i) for i in example[new]]))
        ids, at = self.memo.expand(kinds, codes)
        bounds = at[found.bounds]
        for i in np.flatnonzero(whole):
            own, _ = self._encode([texts[int(i)].as_py()])
            ids = np.insert(ids, bounds[i], own)
            bounds[i + 1 :] += len(own)
        return ids, bounds


BLOCK_SCHEMA = (
    "part int, block int, doc_ids array<bigint>, n_tokens bigint, id_bytes int, ids binary, "
    "ends struct<low_bits:int,low:binary,high:binary,marks:binary>"
)


def write_token_files(documents: DataFrame, vocabulary_json: str, end_id: int, path: str) -> None:
    """Write the ids of every ``text`` of ``documents(doc_id, text)`` below ``path``, by rising ``doc_id``.

    ``end_id`` follows each document.  Null texts count as empty.  Rows with
    equal ids lie next to each other in any order; null ids come first.
    ``path`` must not exist yet.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = LibraryTokenizer(vocabulary_json)
        width = 2 if max(tokenizer.size, end_id + 1) <= 1 << 16 else 4
        for block, rows in enumerate(text_slices(batches, "text")):
            ids, bounds = tokenizer.encode_texts(rows.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype(f"<u{width}")
            ends = EliasFano.encode(bounds[1:] + np.arange(1, len(bounds)))
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": TaskContext.get().partitionId(),
                        "block": block,
                        "doc_ids": rows.column("doc_id"),
                        "n_tokens": len(ids),
                        "id_bytes": width,
                        "ids": ids.tobytes(),
                        "ends": {"low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "marks": ends.marks},
                    }
                ],
                schema=pa.schema(
                    [
                        ("part", pa.int32()),
                        ("block", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.int64()),
                        ("id_bytes", pa.int32()),
                        ("ids", pa.binary()),
                        ("ends", pa.struct([("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("marks", pa.binary())])),
                    ]
                ),
            )

    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """One row per document of the files below ``path``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    (with the end id), and ``ids_crc32`` is the CRC-32 of its ids as
    little-endian 32-bit numbers.  ``keep_ids`` adds them as ``token_ids``.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # Offsets: parts follow each other, and so do the blocks of a part.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("within"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("within")).alias("block_start"))
    columns = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["token_ids"] * keep_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                doc_ids = row.column("doc_ids").flatten()
                ids = np.frombuffer(row.column("ids")[0].as_buffer(), f"<u{row.column('id_bytes')[0].as_py()}")
                code = row.column("ends")[0].as_py()
                ends = EliasFano(len(doc_ids), **code).select(np.arange(len(doc_ids)))
                starts = np.concatenate(([0], ends[:-1]))
                own = [ids[a:b].astype("<u4") for a, b in zip(starts.tolist(), ends.tolist())]
                first = row.column("block_start")[0].as_py()
                found = [doc_ids, pa.array(first + starts), pa.array(ends - starts), pa.array([zlib.crc32(x) for x in own], pa.int64())]
                if keep_ids:
                    found.append(pa.array([x.astype(np.int64) for x in own], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(found, names=columns)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", token_ids array<bigint>" * keep_ids
    return blocks.join(starts, ["part", "block"]).mapInArrow(run, schema)


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """``doc_id`` and ``token_ids`` (with the end id) of a few documents of the files below ``path``.

    Of a block that holds one, only that document's ids are cut out.  Ids that
    no file holds give no row, and repeated ones a row each time they are stored.
    """
    wanted = set(doc_ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), **row["ends"])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                places = np.array([i for i, doc_id in enumerate(row["doc_ids"]) if doc_id in wanted], np.int64)
                starts = np.where(places > 0, ends.select(np.maximum(places - 1, 0)), 0)
                own = [ids[a:b].astype(np.int64) for a, b in zip(starts, ends.select(places))]
                found = [pa.array([row["doc_ids"][i] for i in places], pa.int64()), pa.array(own, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(found, names=["doc_id", "token_ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    holding = blocks.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast("array<bigint>")))
    return holding.mapInArrow(run, "doc_id bigint, token_ids array<bigint>")

"""Arrow helpers shared by the operators that read whole texts inside tasks.

A task gets its rows as Arrow batches.  Words are found and hashed by numpy in
the texts' UTF-8 bytes, so that no Python code runs for single words and costly
work is done once per distinct word.  Memory stays bounded: a batch is worked
on in slices of a few megabytes of text, and memos hold a fixed number of
words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; one longer text forms a slice of its own.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in zero-copy slices of about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        starts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]))
        for a, b in zip(starts[:-1], starts[1:]):
            yield batch.slice(int(a), int(b - a))
    # Workers outlive their tasks; what a task has freed goes back to the system.
    pa.default_memory_pool().release_unused()


_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def byte_table(separators: bytes) -> np.ndarray:
    """Kinds of the 256 byte values: 0 for separators, 1 for all others."""
    table = np.ones(256, np.uint8)
    table[list(separators)] = 0
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text begins (one more at the end).

    Null texts count as empty.  Eight zero bytes follow the last text.
    """
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    held = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return np.concatenate((held, np.zeros(8, np.uint8))), offsets - offsets[0]


class Spans:
    """Stretches of the bytes of several texts: ``starts`` and ``ends`` are places in ``raw``.

    ``starts[bounds[i]:bounds[i + 1]]`` are those of text i.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.raw, self.offsets, self.starts, self.ends = raw, offsets, starts, ends
        self.bounds = np.searchsorted(starts, offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans cut into windows of up to ``width`` (at most 8) bytes.

        Returns the bytes of each window packed into a number, its length,
        and the place of each span's first window (one more at the end).
        """
        counts = (self.ends - self.starts + width - 1) // width
        first = np.concatenate(([0], np.cumsum(counts)))
        ordinal = np.arange(first[-1]) - np.repeat(first[:-1], counts)
        at = np.repeat(self.starts, counts) + ordinal * width
        length = np.minimum(np.repeat(self.ends, counts) - at, width)
        packed = np.ndarray((len(self.raw) - 7,), "<u8", self.raw, strides=(1,))[at]
        masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
        return packed & masks[length], length, first

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        packed, length, first = self.windows(8)
        ordinal = (np.arange(len(packed)) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64)
        return mixed(np.add.reduceat(mixed(packed + mixed(ordinal * np.uint64(16) + length.astype(np.uint64))), first[:-1]))

    def text(self, i: int) -> str:
        """The text of span ``i``."""
        return self.raw[self.starts[i] : self.ends[i]].tobytes().decode()


class ByteWords(Spans):
    """The words of several texts: runs of bytes of one kind.

    ``kinds`` gives the kind of each of the 256 byte values; kind 0 separates
    words.
    """

    def __init__(self, texts: pa.Array, kinds: np.ndarray):
        raw, offsets = text_bytes(texts)
        kind = np.zeros(len(raw) - 6, np.uint8)
        kind[1:-1] = kinds[raw[:-8]]
        edge = kind[1:] != kind[:-1]
        edge[offsets] = True  # a word ends with its text
        places = np.flatnonzero(edge)
        filled = kind[places[:-1] + 1] > 0
        super().__init__(raw, offsets, places[:-1][filled], places[1:][filled])


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row per piece) over each text; zero for a text without pieces."""
    total = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=np.float64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        total[filled] = np.add.reduceat(values, bounds[filled], axis=0, dtype=np.float64)
    return total


class IdMemo:
    """Token ids of pieces by the pieces' hashes, kept between slices for at most ``limit`` pieces."""

    def __init__(self, limit: int = 500_000):
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.keys, self.at, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Places in ``keys`` (distinct) that are not known yet; makes room if the memo is full."""
        if len(self.keys) > self.limit:
            self.clear()
        if not len(self.keys):
            return np.arange(len(keys))
        return np.flatnonzero(self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys)

    def add(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Take in new pieces; ``ids`` holds their ids one after the other."""
        order = np.argsort(keys)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        place = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, place, keys[order])
        self.at = np.insert(self.at, place, starts[order])
        self.size = np.insert(self.size, place, sizes[order])
        self.ids = np.concatenate((self.ids, ids.astype(np.int32)))

    def expand(self, kinds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces ``kinds[codes]`` one after the other, and where each begins (one more at the end)."""
        place = np.searchsorted(self.keys, kinds)
        size = self.size[place][codes]
        ends = np.cumsum(size)
        shift = self.at[place][codes] - (ends - size)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, size)], np.concatenate(([0], ends))

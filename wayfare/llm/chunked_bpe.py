"""Byte-level BPE over overlapping chunks of text.

A vocabulary of ranks merges bytes within words, so a text must first be cut
into words.  A long text is cut in chunks that overlap, each from its own
beginning, many at once.  A chunk may begin in the middle of a word and see its
first words wrongly; but where a word begins depends only on the word that ends
there and on what follows.  So from the first place at which a chunk and the one
before both begin a word, they agree, and their words are stitched together
there.  Each distinct word is then encoded once.  Decoding concatenates the
bytes that the ids stand for.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.pieces import IdMemo, Spans, text_bytes, text_slices
from wayfare.llm.word_cuts import character_kinds, cut_words

#: Bytes of a chunk, and bytes that it shares with the next one.
CHUNK_BYTES = 1 << 18
OVERLAP_BYTES = 1 << 10
#: Chunks cut at once.
CHUNKS_AT_ONCE = 8


def read_ranks(text: str) -> dict[bytes, int]:
    """Ranks from the text of a vocabulary file: a token in base64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines()) if token}


class ChunkedTokenizer:
    """Encodes texts by ranks; a word is what byte-level vocabularies split at:
    contractions, runs of letters, numbers or signs with a leading space, and white space."""

    def __init__(self, ranks: dict[bytes, int], chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES):
        self.chunk, self.overlap = chunk, overlap
        # The words are already cut: a word is one match, whatever it holds.
        self.words = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        tokens = {i: token for token, i in ranks.items()}
        self.bytes = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())
        self.memo = IdMemo()

    def _starts(self, raw: np.ndarray, stretches: list[tuple[int, int]], size: int) -> list[np.ndarray]:
        """Where words begin in each stretch of a text of ``size`` bytes, read from the stretch's own beginning.

        More text could still move the last beginning of a stretch that ends
        before the text does, so it is left out, unless it is the only one.
        """
        offsets = np.concatenate(([0], np.cumsum([b - a for a, b in stretches]))).astype(np.int32)
        joined = np.concatenate([raw[a:b] for a, b in stretches])
        texts = pa.StringArray.from_buffers(len(stretches), pa.py_buffer(offsets), pa.py_buffer(joined))
        found, _ = cut_words(texts, character_kinds(), {})
        out = []
        for i, (a, b) in enumerate(stretches):
            starts = found.starts[found.bounds[i] : found.bounds[i + 1]] - offsets[i] + a
            out.append(starts if b == size or len(starts) == 1 else starts[:-1])
        return out

    def stitched_words(self, raw: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Edges of the words in the first ``size`` bytes of ``raw``, in portions.

        A portion lists where its words begin and, last, where the final one ends.
        """
        edges = []
        for at in range(0, size, self.chunk):
            while at and raw[at] & 0xC0 == 0x80:
                at -= 1
            edges.append(at)
        ends = [min(size, at + self.chunk + self.overlap) for at in edges]
        for i, end in enumerate(ends):
            while end < size and raw[end] & 0xC0 == 0x80:
                end += 1
            ends[i] = end
        current, unbroken = None, 0
        for group in range(0, len(edges), CHUNKS_AT_ONCE):
            stretches = list(zip(edges, ends))[group : group + CHUNKS_AT_ONCE]
            for (_, end), starts in zip(stretches, self._starts(raw, stretches, size)):
                if current is None:
                    current = starts
                    continue
                common = np.intersect1d(current, starts, assume_unique=True)
                if len(common):
                    yield current[: np.searchsorted(current, common[0]) + 1]
                    current, unbroken = starts[np.searchsorted(starts, common[0]) :], 0
                elif end == size or end - current[-1] >= 2 * unbroken:
                    # A word longer than the overlap: it is read again from its beginning, each time twice as far.
                    (again,) = self._starts(raw, [(int(current[-1]), end)], size)
                    yield current
                    current, unbroken = again, end - current[-1] if len(again) == 1 else 0
        if current is not None:
            yield np.append(current, size)

    def encode_words(self, found: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and where each word's begin (one more at the end)."""
        codes, kinds = pd.factorize(found.hashes())
        new = self.memo.missing(kinds)
        if not len(self.memo.keys):
            new = np.arange(len(kinds))
        example = np.zeros(len(kinds), np.int64)
        example[codes] = np.arange(len(codes))
        ids = [self.words.encode_ordinary(found.text(i)) for i in example[new]]
        sizes = np.array([len(x) for x in ids], np.int64)
        self.memo.add(kinds[new], np.array([i for x in ids for i in x], np.int64), sizes)
        return self.memo.expand(kinds, codes)

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts, in portions of ``(ids, bounds)``.

        ``bounds`` says where the ids of each text begin in a portion (one more
        at the end).  Short texts come in one portion; a text longer than a
        chunk must stand alone, and each of its portions carries it on.
        """
        raw, offsets = text_bytes(texts)
        if len(texts) > 1 or offsets[-1] <= self.chunk:
            found, _ = cut_words(texts, character_kinds(), {})
            ids, at = self.encode_words(found)
            yield ids, at[found.bounds]
            return
        for edges in self.stitched_words(raw, int(offsets[-1])):
            if len(edges) > 1:
                ids, _ = self.encode_words(Spans(raw, offsets, edges[:-1], edges[1:]))
                yield ids, np.array([0, len(ids)])

    def encode(self, text: str) -> list[int]:
        return [i for ids, _ in self.encode_texts(pa.array([text])) for i in ids.tolist()]


def _apart(rows: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """``rows`` in slices, so that a text of more than ``size`` bytes stands alone."""
    lengths = pc.fill_null(pc.binary_length(rows.column(column)), 0).to_numpy(zero_copy_only=False)
    long = np.flatnonzero(lengths > size)
    edges = np.unique(np.concatenate(([0], long, long + 1, [rows.num_rows])))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield rows.slice(a, b - a)


def encode_in_chunks(documents: DataFrame, ranks_text: str, keep_ids: bool = True) -> DataFrame:
    """Encode ``text`` of every row by ranks and decode the ids again.

    ``ranks_text`` is the text of a rank file.  Returns the other columns of
    ``documents`` and ``n_tokens``, ``ids_sha256`` (hex digest of the decimal
    ids joined by spaces), ``decoded_sha256`` (hex digest of the decoded bytes)
    and, with ``keep_ids``, ``token_ids``.  No string counts as a special token.
    Null and empty texts have no ids; columns of the input with the names of
    results are replaced; repeated rows are encoded alike.  Without
    ``keep_ids``, memory does not grow with the number of a text's ids.
    """
    added = {"token_ids": "array<int>"} if keep_ids else {}
    added |= {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    kept = [f for f in documents.schema.fields if f.name != "text" and f.name not in added]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkedTokenizer(read_ranks(ranks_text))
        decimal = pa.array([f"{i} " for i in range(len(tokenizer.bytes))])
        for part in text_slices(batches, "text"):
            for rows in _apart(part, "text", tokenizer.chunk):
                listed = [[] for _ in range(rows.num_rows)]
                counts = np.zeros(rows.num_rows, np.int64)
                digests = [(hashlib.sha256(), hashlib.sha256()) for _ in range(rows.num_rows)]
                pending = [b""] * rows.num_rows
                for ids, bounds in tokenizer.encode_texts(rows.column("text")):
                    lists, flat = pa.array(bounds.astype(np.int32)), pa.array(ids)
                    words, raw = (
                        pc.binary_join(pa.ListArray.from_arrays(lists, table.take(flat)), empty)
                        for table, empty in ((decimal, ""), (tokenizer.bytes, b""))
                    )
                    counts += np.diff(bounds)
                    for i, (numbers, decoded) in enumerate(zip(words, raw)):
                        # The space after the last id waits until another id follows.
                        numbers = numbers.as_buffer().to_pybytes()
                        if numbers:
                            digests[i][0].update(pending[i] + numbers[:-1])
                            pending[i] = b" "
                        digests[i][1].update(decoded.as_buffer())
                        if keep_ids:
                            listed[i].append(ids[bounds[i] : bounds[i + 1]])
                columns = [rows.column(f.name) for f in kept]
                if keep_ids:
                    columns.append(pa.array([np.concatenate(x).astype(np.int32) if x else [] for x in listed], pa.list_(pa.int32())))
                columns += [pa.array(counts), *(pa.array([d[k].hexdigest() for d in digests], pa.string()) for k in (0, 1))]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + list(added))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{k} {v}" for k, v in added.items()])
    return documents.select(*[F.col(f"`{f.name}`") for f in kept], "text").mapInArrow(run, schema)

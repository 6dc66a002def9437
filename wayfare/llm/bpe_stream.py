"""Byte-pair encoding and decoding as streams.

Encoding merges neighbouring byte strings in the order of a merge list.  Text
that follows can only change the last few tokens; how far back it reaches is
bounded by the merge list itself.  So the encoder works through a long run of
bytes in blocks, emits every token that no continuation can change any more,
and keeps a constant number of bytes.  Decoding is a state machine from bytes
to text that holds at most one unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.pieces import IdMemo, mixed, text_slices
from wayfare.llm.word_cuts import character_kinds, cut_words

def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes at the end of a text whose tokens following text may still change.

    New text first changes a merge (u, v) that would cross the old end, which
    moves the doubtful part left by the length of u.  It can move on only by a
    later merge whose right side begins where that u began, so with u as a
    prefix.  The longest such chain, found in merge order, bounds the reach.
    """
    reach: dict[bytes, int] = {}
    longest = 0
    for u, v in merges:
        own = len(u) + max((reach.get(v[:n], 0) for n in range(1, len(v) + 1)), default=0)
        reach[u] = max(reach.get(u, 0), own)
        longest = max(longest, own)
    return longest


class BytePairTokenizer:
    """A byte-level BPE vocabulary, read from the text of its JSON file.

    Texts are cut into words as byte-level vocabularies do: contractions, runs
    of letters, of numbers or of signs, each with a leading space, and white
    space.  The strings of added tokens are cut out of the text first and
    become single ids.
    """

    NONE = 1 << 40

    def __init__(self, vocabulary_json: str):
        held = json.loads(vocabulary_json)
        plain = byte_characters()

        def raw(token: str) -> bytes:
            return bytes(plain[c] for c in token)

        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in held["model"]["merges"]]
        merges = [(raw(a), raw(b)) for a, b in pairs]
        ids = {raw(token): i for token, i in held["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.bytes = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.block = 4 * self.lookahead
        self.kinds = character_kinds()
        self.single = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.length = np.zeros(max(self.bytes) + 1, np.int64)
        for i, token in self.bytes.items():
            self.length[i] = len(token)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], self.NONE)

    def _merge(self, tokens: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge list to many runs at once; ``run`` numbers each token's run.

        In every pass, each run applies the first merge of the list that fits
        anywhere in it, from left to right.
        """
        done_tokens, done_runs = [], []
        rank = np.full(len(tokens), self.NONE)
        inner = np.flatnonzero(run[1:] == run[:-1])
        rank[inner] = self._rank(tokens[inner], tokens[inner + 1])
        while len(tokens):
            starts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
            sizes = np.diff(np.append(starts, len(run)))
            least = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            ready = least == self.NONE
            if ready.any():
                done_tokens.append(tokens[ready])
                done_runs.append(run[ready])
                tokens, run, rank, least = tokens[~ready], run[~ready], rank[~ready], least[~ready]
            at = np.flatnonzero(rank == least)
            if not len(at):
                break
            # In a row of equal tokens every other pair merges.
            fresh = np.concatenate(([True], np.diff(at) != 1))
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))) % 2 == 0]
            tokens[at] = self.merged[rank[at]]
            left = np.ones(len(tokens), bool)
            left[at + 1] = False
            tokens, run, rank = tokens[left], run[left], rank[np.flatnonzero(left)]
            at -= np.arange(len(at))
            changed = np.concatenate((at, at[at > 0] - 1))
            rank[changed] = self.NONE
            changed = changed[changed < len(tokens) - 1]
            changed = changed[run[changed] == run[changed + 1]]
            rank[changed] = self._rank(tokens[changed], tokens[changed + 1])
        tokens, run = np.concatenate([*done_tokens, tokens]), np.concatenate([*done_runs, run])
        order = np.argsort(run, kind="stable")
        return tokens[order], run[order]

    def encode_runs(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of unbroken runs of bytes, one after the other, and how many each has.

        Every run advances by one block at a time.  Of a block that does not
        reach the run's end, only tokens beyond the lookahead are emitted; the
        next block begins after them.
        """
        tokens, owners = [], []
        active, position = np.arange(len(starts)), starts.copy()
        while len(active):
            size = np.minimum(ends[active] - position, self.block)
            run = np.repeat(np.arange(len(active)), size)
            at = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(position, size)
            found, run = self._merge(self.single[raw[at]], run)
            reach = np.cumsum(self.length[found])
            first = np.concatenate(([0], np.cumsum(size)))[:-1]
            last = position + size >= ends[active]
            stable = last[run] | (reach - first[run] <= (size - self.lookahead)[run])
            tokens.append(found[stable])
            owners.append(active[run[stable]])
            position = position + np.bincount(run[stable], self.length[found[stable]], len(active)).astype(np.int64)
            active, position = active[~last], position[~last]
        flat, owner = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (tokens, owners))
        order = np.argsort(owner, kind="stable")
        return flat[order], np.bincount(owner, minlength=len(starts))

    def encode_texts(self, texts: pa.Array, memo: IdMemo) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin (one more at the end)."""
        found, added = cut_words(texts, self.kinds, self.special)
        codes, kinds = pd.factorize(np.where(added < 0, found.hashes(), mixed(added.astype(np.uint64))))
        new = memo.missing(kinds)
        if len(new) < len(kinds) and not len(memo.keys):
            new = np.arange(len(kinds))
        example = np.zeros(len(kinds), np.int64)
        example[codes] = np.arange(len(codes))
        example = example[new]
        own = added[example] >= 0
        ids, sizes = self.encode_runs(found.raw, found.starts[example[~own]], found.ends[example[~own]])
        memo.add(kinds[new[~own]], ids, sizes)
        memo.add(kinds[new[own]], added[example[own]], np.ones(own.sum(), np.int64))
        flat, at = memo.expand(kinds, codes)
        return flat, at[found.bounds]

    def encode(self, text: str) -> list[int]:
        return self.encode_texts(pa.array([text]), IdMemo())[0].tolist()


class TextDecoder:
    """Bytes of tokens to text, holding back the start of an unfinished character.

    Bytes that form no character become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.feed_bytes(b"".join(map(self.tokens.__getitem__, ids)))

    def feed_bytes(self, raw: bytes) -> str:
        return self.state.decode(raw)

    def finish(self) -> str:
        return self.state.decode(b"", final=True)


def encode_and_decode(documents: DataFrame, vocabulary_json: str, keep_ids: bool = True) -> DataFrame:
    """Encode ``text`` of every row and decode the ids again.

    Returns the other columns of ``documents`` and ``n_tokens``,
    ``ids_sha256`` (hex digest of the decimal ids joined by commas),
    ``decoded_sha256`` (hex digest of the decoded text in UTF-8) and, with
    ``keep_ids``, ``token_ids``.  Null texts count as empty; columns of the
    input with those names are replaced.
    """
    added = {"token_ids": "array<int>"} if keep_ids else {}
    added |= {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    kept = [f for f in documents.schema.fields if f.name != "text" and f.name not in added]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, memo = BytePairTokenizer(vocabulary_json), IdMemo()
        size = max(tokenizer.bytes) + 1
        decimal = pa.array([str(i) for i in range(size)])
        token_bytes = pa.array([tokenizer.bytes.get(i, b"") for i in range(size)], pa.binary())
        for rows in text_slices(batches, "text"):
            ids, bounds = tokenizer.encode_texts(rows.column("text"), memo)
            lists = pa.array(bounds.astype(np.int32))

            def joined(table: pa.Array, separator: str | bytes) -> pa.Array:
                return pc.binary_join(pa.ListArray.from_arrays(lists, table.take(pa.array(ids))), separator)

            digests = [hashlib.sha256(x.as_buffer()).hexdigest() for x in joined(decimal, ",")]
            decoded = []
            for raw in joined(token_bytes, b""):
                decoder = TextDecoder(tokenizer.bytes)
                text = decoder.feed_bytes(raw.as_buffer()) + decoder.finish()
                decoded.append(hashlib.sha256(text.encode()).hexdigest())
            columns = [rows.column(f.name) for f in kept]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(lists, pa.array(ids)))
            columns += [pa.array(np.diff(bounds), pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + list(added))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{k} {v}" for k, v in added.items()])
    return documents.select(*[F.col(f"`{f.name}`") for f in kept], "text").mapInArrow(run, schema)

"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of words in both directions and gives every
byte position a probability for each language.  A document's probabilities
pool those of all its positions.  A word is read whole, with the bytes around
it that mark its ends; a task runs the network once per distinct word.  Words of
more than ``WHOLE`` bytes, as scripts without spaces have, are read in windows
that overlap and never cut a character.

The network is trained with numpy by backpropagation through time on a bounded
sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.pieces import ByteWords, byte_table, sums_by_text, text_slices

#: Labelled documents of each language that are drawn for training, on average.
SAMPLE_PER_LANGUAGE = 400
#: Bytes of the longest word that is read in one run.  Of a longer one, each run
#: judges about ``CORE`` bytes and reads ``CONTEXT`` more on both sides.
WHOLE, CORE, CONTEXT = 24, 16, 8
#: The byte that marks a word's ends.
END = 0x20
UNDETERMINED = "und"
#: Distinct words whose scores a task keeps.
KNOWN_WORDS = 300_000
#: ASCII letters and all bytes of other characters belong to words.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WordWindows:
    """What the network reads of the words ``at`` (their places in ``found``).

    Window i belongs to word ``owner[i]`` and spans ``start[i]:end[i]`` of the
    bytes; its positions from ``core_start[i]`` to ``core_end[i]`` are judged.
    Every byte of a word is judged once.
    """

    def __init__(self, found: ByteWords, at: np.ndarray):
        self.raw = found.raw
        size = found.ends[at] - found.starts[at]
        parts = np.where(size <= WHOLE, 1, -(-size // CORE))
        self.owner = np.repeat(np.arange(len(at)), parts)
        nth = np.arange(len(self.owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        self.word_start, self.word_end = found.starts[at][self.owner], found.ends[at][self.owner]
        last = nth == parts[self.owner] - 1
        self.core_start = self._character(self.word_start + nth * CORE)
        self.core_end = np.where(last, self.word_end, self._character(self.word_start + (nth + 1) * CORE))
        start, end = self._character(self.core_start - CONTEXT), np.where(last, self.word_end, self._character(self.core_end + CONTEXT))
        # The marks stand beside the first and the last byte of the word.
        self.start, self.end = start - (start == self.word_start), end + (end == self.word_end)

    def _character(self, place: np.ndarray) -> np.ndarray:
        """The beginning of the character at ``place``, within the word."""
        place = np.clip(place, self.word_start, self.word_end)
        for _ in range(3):
            place = place - ((self.raw[place] & 0xC0 == 0x80) & (place > self.word_start) & (place < self.word_end))
        return place

    def by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows of equal length together: their places, their bytes, and which of those are judged."""
        length = self.end - self.start
        for n in np.unique(length):
            at = np.flatnonzero(length == n)
            place = self.start[at, None] + np.arange(n)
            inside = (place >= self.word_start[at, None]) & (place < self.word_end[at, None])
            judged = (place >= self.core_start[at, None]) & (place < self.core_end[at, None])
            yield at, np.where(inside, self.raw[np.maximum(place, 0)], END), judged


@dataclass
class Direction:
    """One reading direction: gate inputs by byte, and recurrent weights.

    The columns hold the update gate, the reset gate and the candidate state.
    """

    inputs: np.ndarray
    recurrent: np.ndarray

    def states(self, bytes_: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte of equally long rows, and what training needs."""
        count, length = bytes_.shape
        size = self.recurrent.shape[0]
        h = np.zeros((count, size), np.float32)
        states, steps = np.empty((length, count, size), np.float32), []
        for t in range(length):
            given, fed = self.inputs[bytes_[:, t]], h @ self.recurrent
            gates = _sigmoid(given[:, : 2 * size] + fed[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size :] + reset * fed[:, 2 * size :])
            steps.append((h, update, reset, new, fed[:, 2 * size :]))
            h = new + update * (h - new)
            states[t] = h
        return states, steps

    def gradients(self, bytes_: np.ndarray, steps: list, upstream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of inputs and recurrent weights, given those of the states."""
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        carry = np.zeros_like(upstream[0])
        for t in range(len(steps) - 1, -1, -1):
            h, update, reset, new, fed = steps[t]
            d_h = upstream[t] + carry
            d_new = d_h * (1 - update) * (1 - new * new)
            d_update = d_h * (h - new) * update * (1 - update)
            d_reset = d_new * fed * reset * (1 - reset)
            d_given = np.concatenate((d_update, d_reset, d_new), axis=1)
            d_fed = np.concatenate((d_update, d_reset, d_new * reset), axis=1)
            np.add.at(d_inputs, bytes_[:, t], d_given)
            d_recurrent += h.T @ d_fed
            carry = d_h * update + d_fed @ self.recurrent.T
        return d_inputs, d_recurrent


@dataclass
class ByteNetwork:
    """The trained network and the languages it tells apart."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    def positions(self, bytes_: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Log-probabilities of each language at each position of equally long rows."""
        ahead, steps_a = self.forward.states(bytes_)
        back, steps_b = self.backward.states(bytes_[:, ::-1])
        both = np.concatenate((ahead, back[::-1]), axis=2)
        logits = both @ self.output + self.bias
        logits -= logits.max(axis=2, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=2, keepdims=True)), both, (steps_a, steps_b)

    def word_scores(self, found: ByteWords, at: np.ndarray) -> np.ndarray:
        """Log-probabilities of each language, summed over the bytes of each of the words ``at``."""
        windows, scores = WordWindows(found, at), np.zeros((len(at), len(self.languages)), np.float32)
        for places, rows, judged in windows.by_length():
            for i in range(0, len(places), 1024):
                part = slice(i, i + 1024)
                logs = self.positions(rows[part])[0]
                np.add.at(scores, windows.owner[places[part]], np.einsum("tnk,nt->nk", logs, judged[part].astype(np.float32)))
        return scores


def train(texts: Iterable[str], labels: Iterable[str], size: int = 16, steps: int = 500, batch: int = 384, seed: int = 7) -> ByteNetwork:
    """Train the network: every position of a word learns the language of its document.

    Words are drawn by how often they occur in each language, each language
    equally often, in batches of equal length.
    """
    rows = pd.DataFrame({"text": list(texts), "label": list(labels)}).dropna()
    languages, draws = [], {}
    for label, held in rows.groupby("label", sort=True)["text"]:
        found = ByteWords(pc.utf8_lower(pa.array(held, pa.string())), LETTERS)
        if len(found.starts):
            _, first, count = np.unique(found.hashes(), return_index=True, return_counts=True)
            windows, share = WordWindows(found, first), count / count.sum()
            for at, read, _ in windows.by_length():
                draws.setdefault(read.shape[1], []).append((read, np.full(len(at), len(languages)), share[windows.owner[at]]))
            languages.append(label)
    joined = {n: [np.concatenate(x) for x in zip(*parts)] for n, parts in draws.items()}
    draws = {n: (read, classes, np.cumsum(share)) for n, (read, classes, share) in joined.items()}
    rng = np.random.default_rng(seed)
    lengths = list(draws)
    # A longer word counts more: it has more positions.
    share = np.array([draws[n][2][-1] * n for n in lengths])

    def weights(rows: int, columns: int) -> np.ndarray:
        return (rng.standard_normal((rows, columns)) / np.sqrt(size)).astype(np.float32)

    net = ByteNetwork(
        languages,
        Direction(weights(256, 3 * size), weights(size, 3 * size)),
        Direction(weights(256, 3 * size), weights(size, 3 * size)),
        weights(2 * size, len(languages)),
        np.zeros(len(languages), np.float32),
    )
    parameters = [net.forward.inputs, net.forward.recurrent, net.backward.inputs, net.backward.recurrent, net.output, net.bias]
    means = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, steps + 1 if lengths and len(languages) > 1 else 1):
        rows, classes, chance = draws[lengths[rng.choice(len(lengths), p=share / share.sum())]]
        drawn = np.minimum(np.searchsorted(chance, rng.random(batch) * chance[-1]), len(rows) - 1)
        x, y = rows[drawn], classes[drawn]
        logs, both, (steps_a, steps_b) = net.positions(x)
        d_logits = np.exp(logs)
        d_logits[:, np.arange(len(y)), y] -= 1
        d_logits /= d_logits.shape[0] * d_logits.shape[1]
        d_both = d_logits @ net.output.T
        gradients = [
            *net.forward.gradients(x, steps_a, d_both[:, :, :size]),
            *net.backward.gradients(x[:, ::-1], steps_b, d_both[::-1, :, size:]),
            np.einsum("tnh,tnk->hk", both, d_logits),
            d_logits.sum(axis=(0, 1)),
        ]
        rate = 0.02 * (1 - step / (steps + 1))
        for p, g, (m, v) in zip(parameters, gradients, means):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def train_from(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork:
    """Train on a sample of ``labelled(doc_id, text, lang)``.

    About ``per_language`` documents of each language are drawn by a hash of
    their id; that sample is all the training sees.  Rows without a text or
    a language are left out.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chance = F.lit(0.0)
    for lang, count in counts.items():
        chance = F.when(F.col("lang") == lang, F.lit(per_language / count)).otherwise(chance)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < chance * (1 << 30)
    sample = labelled.filter(drawn).toPandas().sort_values("doc_id")
    return train(sample["text"], sample["lang"])


def _has_ascii_letter(found: ByteWords) -> np.ndarray:
    small = found.raw[np.minimum(found.starts, len(found.raw) - 1)] < 128
    return sums_by_text(small, found.bounds) > 0


def identify_language(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``documents``, from ``text`` alone.

    ``score`` is the predicted language's share of the pooled probabilities
    (0 to 1).  A text that is null or has no letter is ``und`` with score 0,
    as is every text if the network knows no language.  Columns of the input
    called ``lang_pred`` or ``score`` are replaced.
    """
    kept = [f for f in documents.schema.fields if f.name not in ("lang_pred", "score")]
    size = len(network.languages)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = np.empty(0, np.uint64), np.empty((0, size), np.float32)
        for rows in text_slices(batches, "text"):
            text = rows.column("text")
            found = ByteWords(pc.utf8_lower(text), LETTERS)
            codes, kinds = pd.factorize(found.hashes())
            if len(known) > KNOWN_WORDS:
                known, scores = known[:0], scores[:0]
            new = np.flatnonzero(~np.isin(kinds, known))
            example = np.zeros(len(kinds), np.int64)
            example[codes] = np.arange(len(codes))
            added = np.concatenate((known, kinds[new]))
            order = np.argsort(added)
            scores = np.concatenate((scores, network.word_scores(found, example[new])))[order]
            known = added[order]
            total = sums_by_text(scores[np.searchsorted(known, kinds)][codes], found.bounds)
            read = sums_by_text(found.ends - found.starts, found.bounds)
            mean = total / np.maximum(read, 1)[:, None]
            best = mean.argmax(axis=1) if size else np.zeros(len(mean), np.int64)
            letters = read > 0
            for i in np.flatnonzero(letters & ~_has_ascii_letter(found)):
                letters[i] = any(map(str.isalpha, text[int(i)].as_py()))
            letters &= size > 0
            shares = np.exp(mean - mean.max(axis=1, keepdims=True)) if size else mean
            score = np.where(letters, 1 / np.maximum(shares.sum(axis=1), 1), 0.0)
            names = [network.languages[k] if ok else UNDETERMINED for k, ok in zip(best, letters)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(f.name) for f in kept] + [pa.array(names, pa.string()), pa.array(score)],
                names=[f.name for f in kept] + ["lang_pred", "score"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", lang_pred string, score double"
    return documents.select([f.name for f in kept]).mapInArrow(run, schema)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds

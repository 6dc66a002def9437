"""Toxicity of documents and of their sentences, by multiple-instance learning.

Only documents carry labels.  A sentence's score is a logistic function of its
words; a document is toxic if any of its sentences is, so its score combines
theirs by noisy-or: one minus the product of the sentences' complements.  The
word weights are trained on document labels through that combination, and the
sentence scores then show where the trouble is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.pieces import ByteWords, byte_table, text_slices
from wayfare.llm.sizes import join_small

#: Labelled documents of each class that are drawn for training, on average.
SAMPLE_PER_CLASS = 3000
#: From this score on, a document or a sentence counts as toxic.
TOXIC = 0.7
#: ASCII letters and all bytes of other characters belong to words.
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
_BREAKS = byte_table(b".!?\n") == 0


class Sentences:
    """The sentences of several texts: runs of words up to ``.``, ``!``, ``?`` or a line's end."""

    def __init__(self, texts: pa.Array):
        self.found = ByteWords(pc.utf8_lower(texts), _LETTERS)
        self.words = self.found.hashes()
        stops = np.concatenate(([0], np.cumsum(_BREAKS[self.found.raw])))[self.found.starts]
        text = np.repeat(np.arange(len(texts)), np.diff(self.found.bounds))
        new = np.ones(len(stops), bool)
        new[1:] = (stops[1:] != stops[:-1]) | (text[1:] != text[:-1])
        #: The place of each sentence's first word, and the text that holds it.
        self.first = np.flatnonzero(new)
        self.text = text[self.first]

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Code points in its text where each sentence starts and ends."""
        raw = self.found.raw
        points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
        last = np.concatenate((self.first[1:], [len(self.words)])) - 1
        begin = points[self.found.offsets[self.text]]
        return points[self.found.starts[self.first]] - begin, points[self.found.ends[last]] - begin


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _once(sentence: np.ndarray, word: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word of a sentence once, however often it is repeated."""
    pairs = np.unique(sentence.astype(np.int64) * count + word)
    return pairs // count, pairs % count


@dataclass
class ToxicityModel:
    """Weights of word hashes (sorted) and the score of a sentence without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_logits(self, found: Sentences) -> np.ndarray:
        if not len(found.first):
            return np.empty(0)
        if not len(self.words):
            return np.full(len(found.first), self.bias)
        at = np.minimum(np.searchsorted(self.words, found.words), len(self.words) - 1)
        held = np.flatnonzero(self.words[at] == found.words)
        sentence, word = _once(np.searchsorted(found.first, held, "right") - 1, at[held], len(self.words))
        return self.bias + np.bincount(sentence, self.weights[word], len(found.first))

    def document_scores(self, logits: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
        """Noisy-or of the sentences of each of ``count`` texts; 0 for a text without words."""
        return -np.expm1(-np.bincount(text, np.logaddexp(0, logits), count))


def _telling(toxic: np.ndarray, clean: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Words that toxic documents hold more often than chance explains.

    ``toxic`` and ``clean`` count the documents with each word.  The test is
    the log-likelihood ratio of both shares against one common share, with a
    threshold that grows with the number of words tested.
    """
    n1, n0 = y.sum(), len(y) - y.sum()

    def fit(k: np.ndarray, n: float, p: np.ndarray) -> np.ndarray:
        p = np.clip(p, 1e-9, 1 - 1e-9)
        return k * np.log(p) + (n - k) * np.log1p(-p)

    common = (toxic + clean) / max(1, len(y))
    one, two = toxic / max(1, n1), clean / max(1, n0)
    ratio = 2 * (fit(toxic, n1, one) + fit(clean, n0, two) - fit(toxic, n1, common) - fit(clean, n0, common))
    return (one > 2 * two) & (ratio > 2 * np.log(max(2, len(toxic))))


def train(texts: Iterable[str], labels: Iterable[int], share_toxic: float | None = None, steps: int = 250, noise: float = 0.02) -> ToxicityModel:
    """Fit word weights to document labels through the noisy-or.

    ``noise`` is the share of labels taken to be wrong, so that a single
    mislabelled document moves no weight far.  Only words that toxic documents
    hold significantly more often get a weight.
    ``share_toxic`` is the share of toxic documents where the sample comes
    from, if the sample holds another.
    """
    found = Sentences(pa.array(list(texts), pa.string()))
    y = np.asarray(list(labels), np.float64)
    kinds, codes = np.unique(found.words, return_inverse=True)
    document = np.repeat(found.text, np.diff(np.concatenate((found.first, [len(codes)])))) if len(codes) else codes
    pairs = np.unique(document.astype(np.int64) * max(1, len(kinds)) + codes)
    word, by = pairs % max(1, len(kinds)), y[pairs // max(1, len(kinds))]
    kept = _telling(np.bincount(word, by, len(kinds)), np.bincount(word, 1 - by, len(kinds)), y)
    if not kept.any() or not 0 < y.mean() < 1:
        return ToxicityModel(kinds[:0], np.empty(0), -12.0)
    place = np.cumsum(kept) - 1
    sentence = np.repeat(np.arange(len(found.first)), np.diff(np.concatenate((found.first, [len(codes)]))))
    use = kept[codes]
    sentence, feature = _once(sentence[use], place[codes[use]], int(kept.sum()))
    share = y.mean() if share_toxic is None else share_toxic
    importance = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    # Rare toxic documents still count as much as half of the others together.
    importance = np.where(y == 1, np.maximum(importance, 0.5 * importance[y == 0].sum() / y.sum()), importance)
    importance /= importance.sum()
    w, bias = np.zeros(int(kept.sum())), -6.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        logits = bias + np.bincount(sentence, w[feature], len(found.first))
        clean = np.exp(-np.bincount(found.text, np.logaddexp(0, logits), len(y)))
        chance = noise + (1 - 2 * noise) * (1 - clean)
        slope = (1 - 2 * noise) * clean * np.where(y == 1, -1 / chance, 1 / (1 - chance)) * importance
        by_sentence = slope[found.text] * _logistic(logits)
        g = np.append(np.bincount(feature, by_sentence[sentence], len(w)), by_sentence.sum())
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        move = 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        w, bias = w - move[:-1], bias - 0.3 * move[-1]
    return ToxicityModel(kinds[kept], w, float(bias))


def train_from(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on a sample of ``documents(doc_id, text)`` with ``labels(doc_id, toxic)``.

    About ``per_class`` documents of each class are drawn by a hash of their id.
    They are drawn from the labels alone, so only texts that are trained on
    leave the scan.  Labels other than 0 and 1, and documents without a text,
    are left out.
    """
    labels = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chance = F.when(F.col("toxic") == 1, per_class / counts.get(1, 1)).otherwise(per_class / counts.get(0, 1))
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < chance * (1 << 30))
    texts = documents.select("doc_id", "text").filter("text is not null")
    sample = join_small(texts, drawn, "doc_id").toPandas().sort_values("doc_id")
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return train(sample["text"], sample["toxic"], share)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` and ``offending`` for every row of ``documents(doc_id, text)``.

    ``offending`` lists the toxic sentences of documents predicted toxic, as
    code points (end exclusive) with their scores.  A null or empty text has
    no sentence and scores 0.  Other columns are ignored, and repeated rows
    are scored alike.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        for rows in text_slices(batches, "text"):
            found = Sentences(rows.column("text"))
            logits = model.sentence_logits(found)
            score = model.document_scores(logits, found.text, rows.num_rows)
            toxic = score >= TOXIC
            own = _logistic(logits)
            worst = np.zeros(rows.num_rows)
            np.maximum.at(worst, found.text, own)
            # Several mild sentences can add up; then the worst of them is named.
            named = np.flatnonzero(toxic[found.text] & (own >= np.minimum(TOXIC, worst[found.text])))
            start, end = (x[named] for x in found.spans()) if len(named) else (named, named)
            spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end), pa.array(own[named])], fields=list(span))
            bounds = np.searchsorted(found.text[named], np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(score), pa.array(toxic.astype(np.int32)), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                names=["doc_id", "score", "predicted", "offending"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, predicted int, offending array<struct<start:bigint,end:bigint,score:double>>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)

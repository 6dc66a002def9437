"""Benchmark passages in training texts, through a positional inverted index.

The index holds postings: a term, a document and the position of the term in
it.  Every window of a benchmark item is looked up by its rarest terms, so only
their postings are kept.  A posting, less the term's offset in the item, says
where the item would begin; where the lists of two of a window's rarest terms
agree on that, the rest of the words is compared.  Terms that nearly agree are
proximity matches.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.sizes import join_small
from wayfare.session import materialize

#: Consecutive words that make a passage.
WINDOW = 13
#: Positions by which terms of a proximity match may be out of place.
SLACK = 3
#: One part of a document's words in this many must lie in passages to make it contaminated.
LEAST_SHARE = 20

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# No word is empty, so this term marks the end of each document: its position is the number of words.
_END = ""


def words(text: Column) -> Column:
    """Words of a text: runs of digits, a-z and characters beyond ASCII, once A-Z are lower-cased."""
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _SEPARATORS), "")


def _passages(items: DataFrame) -> DataFrame:
    """Distinct word sequences of the items with the ids that have them."""
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("item_words"))
        .filter(F.size("item_words") > 0)
        .groupBy("item_words")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("passage", F.xxhash64("item_words"))
    )


def _terms(documents: DataFrame) -> DataFrame:
    """Every term of every document with its position, and the end mark."""
    held = F.array_append(words(F.col("text")), _END)
    return documents.select("doc_id", F.posexplode(held).alias("position", "term"))


def _anchors(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The offsets at which each passage is looked up: the two rarest terms of every window.

    Rarity counts the term in all documents.
    """
    places = passages.select("passage", F.size("item_words").alias("length"), F.posexplode("item_words").alias("offset", "term"))
    counts = join_small(_terms(documents).select("term"), places.select("term").distinct(), "term").groupBy("term").count()
    places = places.join(materialize(counts, "term-counts"), "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    last = F.greatest(F.col("length") - WINDOW, F.lit(0))
    windows = places.withColumn("window", F.explode(F.sequence(F.greatest(F.col("offset") - (WINDOW - 1), F.lit(0)), F.least("offset", last))))
    rank = F.row_number().over(Window.partitionBy("passage", "window").orderBy("count", "offset"))
    return windows.withColumn("rank", rank).filter("rank <= 2").select("passage", "length", "offset", "term").distinct()


def build_postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``(term, doc_id, position)`` of the given ``terms``, written once."""
    return materialize(join_small(_terms(documents), terms.select("term").distinct(), "term"), "postings")


def _aligned(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Postings as places where a passage would begin."""
    found = join_small(postings, anchors, "term")
    return found.select("doc_id", "passage", "length", "offset", (F.col("position") - F.col("offset")).alias("begin"))


def proximity_matches(aligned: DataFrame, slack: int = SLACK) -> DataFrame:
    """``(doc_id, passage)`` where two of a passage's rarest terms stand at most ``slack`` positions out of place."""
    order = Window.partitionBy("doc_id", "passage").orderBy("begin", "offset")
    near = (F.col("begin") - F.lag("begin").over(order) <= slack) & (F.col("offset") != F.lag("offset").over(order))
    return aligned.withColumn("near", near).filter("near").select("doc_id", "passage").distinct()


def exact_matches(documents: DataFrame, passages: DataFrame, aligned: DataFrame) -> DataFrame:
    """``(doc_id, passage, spans)``: where windows of a passage occur word for word, as ``[start, end)`` positions."""
    candidates = (
        aligned.groupBy("doc_id", "passage", "begin", "length")
        .agg(F.countDistinct("offset").alias("agreeing"))
        .filter(F.col("agreeing") >= F.least("length", F.lit(2)))
        .select("doc_id", "passage", "begin")
    )
    candidates = join_small(candidates, passages.select("passage", "item_words"), "passage")
    candidates = candidates.groupBy("doc_id").agg(F.collect_list(F.struct("passage", "begin", "item_words")).alias("places"))
    texts = join_small(documents.select("doc_id", "text"), candidates, "doc_id").select("doc_id", words(F.col("text")).alias("held"), "places")
    places = texts.select("doc_id", "held", F.explode("places").alias("place")).select("doc_id", "held", "place.*")
    size = F.least(F.size("item_words"), F.lit(WINDOW))

    def occurs(start: Column) -> Column:
        at = F.col("begin") + start
        return (at >= 0) & (F.slice("held", F.greatest(at, F.lit(0)) + 1, size) == F.slice("item_words", start + 1, size))

    starts = F.filter(F.sequence(F.lit(0), F.size("item_words") - size), occurs)
    spans = F.transform(starts, lambda s: F.struct((F.col("begin") + s).alias("start"), (F.col("begin") + s + size).alias("end")))
    return places.select("doc_id", "passage", spans.alias("spans")).filter(F.size("spans") > 0)


def _covered(spans: Column) -> Column:
    """Positions inside any of the ``[start, end)`` spans."""
    zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("until"))

    def step(state: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], state["until"]), F.lit(0))
        return F.struct((state["total"] + fresh).alias("total"), F.greatest(span["end"], state["until"]).alias("until"))

    return F.aggregate(F.array_sort(spans), zero, step, lambda s: s["total"])


def find_contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Find passages of ``items(item_id, text)`` in ``documents(doc_id, text)``.

    A passage is a run of ``WINDOW`` words of an item, or a whole item of
    fewer words.  Returns one row per document: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any passage), ``item_ids`` (strings, sorted) of the
    items with passages in the document, ``n_near`` (distinct passages with a
    proximity match) and ``contaminated`` (one word in ``LEAST_SHARE`` or more
    lies in a passage).

    ``doc_id`` must be unique and not null.  Null and wordless texts have no
    words and match nothing; neither does an item without words.  Repeated
    items are reported under each of their ids.  Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    passages = materialize(_passages(items), "passages")
    anchors = materialize(_anchors(documents, passages), "anchors")
    end = anchors.sparkSession.range(1).select(F.lit(_END).alias("term"))
    postings = build_postings(documents, anchors.select("term").unionByName(end))
    aligned = materialize(_aligned(postings.filter(F.col("term") != _END), anchors), "aligned-terms")
    exact = materialize(exact_matches(documents, passages, aligned), "exact-matches")
    hits = exact.groupBy("doc_id").agg(
        _covered(F.flatten(F.collect_list("spans"))).alias("n_hit"), F.array_sort(F.collect_set("passage")).alias("passages")
    )
    # Documents with the same passages share one list of items.
    sets = hits.select("passages").distinct()
    named = sets.select("passages", F.explode("passages").alias("passage")).join(passages.select("passage", "item_ids"), "passage")
    named = named.groupBy("passages").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    near = proximity_matches(aligned).groupBy("doc_id").agg(F.count("*").alias("n_near"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return (
        postings.filter(F.col("term") == _END)
        .select("doc_id", F.col("position").cast("bigint").alias("n_words"))
        .join(hits.join(named, "passages"), "doc_id", "left")
        .join(near, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            ((n_hit > 0) & (LEAST_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )

"""From raw documents to token ids: five stages, each on what the one before kept.

``STAGES`` lists the stages in order.  A stage takes ``(spark, docs, tables_dir)``
and returns a DataFrame; all but the last return the columns of ``docs``.
:func:`run` writes each stage's rows as Parquet before the next one reads them,
so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.bpe_stream import encode_and_decode
from wayfare.llm.decontamination import find_contamination
from wayfare.llm.language_id import UNDETERMINED, identify_language, train_from
from wayfare.llm.ngram_join import ngram_jaccard_groups
from wayfare.llm.queries import read_vocabulary
from wayfare.llm.secret_scan import find_secrets, redacted
from wayfare.llm.sizes import join_small
from wayfare.session import materialize

#: Below this score no language prevails in a text.
LEAST_LANGUAGE_SCORE = 0.4


def _set_apart(docs: DataFrame) -> DataFrame:
    """``text`` beside the whole row as ``_row``, so that no column an operator adds takes the place of one of ``docs``."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language prevails."""
    judged = identify_language(_set_apart(docs), train_from(docs))
    known = judged.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.select("_row.*")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Keep the smallest row of each ``doc_id``; rows without an id all stay.

    Only rows whose id is repeated are shuffled with their texts.
    """
    counts = docs.filter("doc_id is not null").groupBy("doc_id").count()
    repeated = materialize(counts.filter("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    row = F.struct(*[c for c in docs.columns if c != "doc_id"])
    first = join_small(docs, repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(row).alias("row")).select("doc_id", "row.*")
    return join_small(docs, repeated, "doc_id", "left_anti").unionByName(materialize(first, "first-rows"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop repeated ids and near-duplicates: of each group that similarity connects, the smallest id stays, once."""
    docs = one_row_per_id(docs)
    groups = ngram_jaccard_groups(docs, n=5, percent=80)
    return join_small(docs, groups.filter("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = find_contamination(docs, items).filter("contaminated").select("doc_id")
    return join_small(docs, found, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; the documents stay."""
    found = find_secrets(_set_apart(docs)).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("_row.n_chars"))
    return found.select(*[changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return encode_and_decode(docs.select("doc_id", "text"), read_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs

"""Every operator as a query over a folder of tables.

Each query takes ``(spark, tables_dir)``, applies an operator with its
production parameters to a whole table, and returns one row per input row (or
conversation), with long texts and lists given as digests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm import chat_format, toxicity
from wayfare.llm.bpe_stream import encode_and_decode
from wayfare.llm.centroid_clusters import cluster_vectors
from wayfare.llm.chunked_bpe import encode_in_chunks
from wayfare.llm.decontamination import find_contamination
from wayfare.llm.embedding_dedup import near_duplicate_vectors
from wayfare.llm.language_id import fold, identify_language, train_from
from wayfare.llm.ngram_join import ngram_jaccard_groups
from wayfare.llm.secret_scan import KINDS, find_secrets
from wayfare.llm.token_files import read_token_files, write_token_files
from wayfare.llm.url_filter import filter_urls
from wayfare.session import checkpoint_root

#: Hosts and paths known to be good or bad.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: The id that ends each document in token files.
END_ID = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with benchmark passages: words hit, items found, verdict."""
    found = find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by path template."""
    return filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more, with their groups."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), 0.9)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, predicted from its text; a quarter of the documents is never trained on."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    network = train_from(documents.filter(~held_out))
    return identify_language(documents.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def format_chats(rows: DataFrame) -> DataFrame:
    """Conversations ``rows(conv_id, turn, role, text)`` rendered for training and read back.

    Returns digests of the turns and of the learned text, both taken from the
    rendered output.  Each row is a message of its own, even where a turn's
    number repeats; such rows follow each other by role and text.  Null turns
    come first, and null roles and texts are empty.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("bigint")
    events = rows.withColumn("place", place).select(
        "conv_id", F.col("place").alias("seq"), F.col("place").alias("turn"), F.lit("start").alias("kind"), "role", "text"
    )
    shown = chat_format.render(chat_format.fold_events(events))
    turns = chat_format.read_turns(F.col("formatted"))
    learned = chat_format.read_learned(F.col("formatted"), F.col("loss_mask"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return shown.select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned")).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        _sha256(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, and all spans including those under layers of encoding."""
    found = find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    plain = F.filter("secrets", lambda s: s["plain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), _sha256(listed(plain)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity and its toxic sentences; a third of the documents is never trained on."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").filter(fold(F.col("doc_id"), 3) != 1)
    model = toxicity.train_from(documents, labels)
    held_out = fold(F.col("doc_id"), 3) == 1
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token ids and read back: offset, length and checksum of each."""
    path = f"{checkpoint_root(spark)}/wayfare-tables/token-files-{uuid.uuid4().hex[:12]}"
    write_token_files(_table(spark, tables_dir, "documents"), read_vocabulary("word_bpe_49k.json"), END_ID, path)
    return read_token_files(spark, path)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose three-word shingles agree to 90 % or more, with their groups."""
    return ngram_jaccard_groups(_table(spark, tables_dir, "documents"), n=3, percent=90)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with a byte-level vocabulary and decoded again, as digests."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(documents, read_vocabulary("byte_bpe_50k.json"), keep_ids=False)


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster of 16, its squared distance, and a digest of the cluster's centroid."""
    found = cluster_vectors(_table(spark, tables_dir, "embeddings"))
    centroid = _sha256(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","))
    return found.withColumn("centroid_sha256", centroid).drop("centroid")


def chunk_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by ranks, in chunks, and decoded again, as digests."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_in_chunks(documents, read_vocabulary("byte_bpe_50k.tiktoken"), keep_ids=False)

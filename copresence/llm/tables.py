"""The corpus operators applied to a folder of stored tables.

Each function takes ``(spark, folder)``, reads whole tables and returns one
DataFrame.  Vocabulary files come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copresence.llm import (
    divergence,
    exact_dedup,
    jaccard,
    line_dedup,
    packing,
    pii,
    quality,
    resampling,
    sharding,
    token_counts,
    tokens,
    top_k,
    toxicity,
)
from copresence.operators.joins import materialise

#: Least toxicity score of a document that counts as toxic.
TOXIC_SCORE = 0.7

#: Least quality score of a document that is kept.
KEEP_SCORE = 0.3

#: Most tokens of a document that fits a short context.
CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = tokens.decode_ids(tokens.encode_texts(docs, ranks).drop("text"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into training sequences; one row per piece."""
    docs = _table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, vocabulary("word_bpe_49k.json"))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests)


def _held_out(remainder: int, parts: int) -> Column:
    """Whether a document is kept out of training, decided by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def quality_model(spark: SparkSession, folder: str) -> quality.AdditiveModel:
    """The quality model, learned from the labels outside the held-out fifth."""
    labels = _table(spark, folder, "labels").filter(~_held_out(0, 5))
    return quality.fit_quality(_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; ``predicted`` is 1 for those worth keeping."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, folder))
    kept = (F.col("score") >= KEEP_SCORE).cast("int")
    return scored.select("doc_id", _held_out(0, 5).alias("held_out"), "score", kept.alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a grammar learned from the labels
    outside the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(~_held_out(1, 3))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    toxic = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select("doc_id", _held_out(1, 3).alias("held_out"), "score", toxic.alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the row of its text that stays.  Odd ids arrive as a
    new batch on top of a snapshot of the even ones."""
    docs = _table(spark, folder, "documents")
    found = exact_dedup.find_copies(docs, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False)))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth vector."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_k.best_products(vectors, F.col("id") % 20 == 0, k=20, scale=64)


def _variants(docs: DataFrame) -> DataFrame:
    """Links between each text and the first of those that differ from it only in case
    or white space.  ``docs`` has ``digest`` of the text, and ``letters`` of what is left."""
    texts = docs.filter("digest IS NOT NULL").select("digest", "letters").distinct()
    first = texts.groupBy("letters").agg(F.min("digest").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return texts.join(first, "letters").select("a", F.col("digest").alias("b"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of eight shards of equal row counts, equal texts
    together, and beside them those that differ only in case or white space."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
        F.sha2(F.lower(F.regexp_replace("text", r"\s+", "")).cast("binary"), 256).alias("letters"),
    )
    docs = materialise(docs)
    placed = sharding.shard_rows(docs.drop("letters"), F.col("digest"), 8, _variants(docs))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier one."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document: counts and places by kind."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_secrets(docs))
    base = list(pii.PATTERNS)
    return found.select(
        "doc_id",
        *[F.size(F.col(pii.FOUND)[k]).cast("bigint").alias(f"n_{k}") for k in base],
        F.sha2(pii.span_list(base), 256).alias("base_sha256"),
        pii.span_list([*base, "secret"]).alias("spans"),
    )


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a short context."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.octet_length(text).cast("bigint").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of the documents that is most like the benchmark's texts."""
    drawn = resampling.draw_like_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of each language by their choice of words."""
    return divergence.audit_sources(_table(spark, folder, "documents"))

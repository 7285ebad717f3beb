"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the
folder of stored tables.  All stages but the last return the columns of
``documents``; the last returns one row per piece of a training sequence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copresence.llm import exact_dedup, jaccard, packing, pii, quality, tables
from copresence.operators.joins import BoundedSide, materialise, temporary_tables
from copresence.session import broadcast_max_rows, work_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    scored = quality.score_quality(rows, tables.quality_model(spark, folder))
    return scored.filter(F.col("score") >= tables.KEEP_SCORE).select("row.*")


def identified(docs: DataFrame) -> DataFrame:
    """Rows with an id of their own as ``doc_id``, beside ``text`` and the whole ``row``.

    Deduplication names rows by their id.  Where an id is null or repeated, all rows
    are numbered anew, and stored so that the numbers last.
    """
    row = F.struct("*").alias("row")
    counts = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    if counts.filter("doc_id IS NULL OR n > 1").isEmpty():
        return docs.select("doc_id", "text", row)
    return materialise(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", row))


def without(rows: DataFrame, chosen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents of :func:`identified` rows, but for those whose ids ``chosen`` returns.

    Only these ids are stored; the tables behind them are deleted.  Far fewer rows go
    than stay, so their ids can usually be broadcast and no text is shuffled.
    """
    spark = rows.sparkSession
    path = work_folder(spark, "dropped")
    with temporary_tables():
        chosen(rows).select("doc_id").write.parquet(path)
    dropped = spark.read.parquet(path)
    side = BoundedSide(dropped, dropped.count() <= broadcast_max_rows(spark))
    return rows.join(side.join_side(), "doc_id", "left_anti").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep exactly one row of each text: the one with the largest id, or the last one
    stored if ids are null or repeated."""

    def older(rows: DataFrame) -> DataFrame:
        return exact_dedup.find_copies(rows, F.col("doc_id") % 2 == 0).filter("doc_id <> keep_id")

    return without(identified(docs), older)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or
    the first one stored if ids are null or repeated.

    Texts without words are no duplicates of anything and all stay.
    """

    def later(rows: DataFrame) -> DataFrame:
        return jaccard.near_duplicates(rows).filter("doc_id <> component_id")

    return without(identified(docs), later)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    clean = pii.redact(pii.find_personal_data(rows, pii.fit_secrets(docs)))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return clean.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces and pack them into training sequences."""
    return packing.pack(packing.token_pieces(docs, tables.vocabulary("word_bpe_49k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the table ``documents`` in ``folder``, each result stored
    as Parquet before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)

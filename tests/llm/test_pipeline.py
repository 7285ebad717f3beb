"""The stages of the corpus pipeline on odd rows, and the whole of it on stored tables."""

import os

import pytest

import corpus_pipeline
from copresence.llm import tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, email string"

STORY = " ".join(f"word{i}" for i in range(60))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "extra", "kept") for i, t in rows], SCHEMA)


def texts(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "email"]
    assert all(r["row"] == "extra" and r["email"] == "kept" for r in df.collect())
    return sorted((r["text"] or "" for r in df.collect()))


def test_one_row_of_each_text_stays(spark):
    docs = documents(spark, [(None, "alone"), (None, "Same"), (1, "same"), (1, "same"), (2, "other"), (2, "another"), (3, None), (None, "")])
    kept = texts(corpus_pipeline.drop_copies(spark, docs, ""))
    assert [t.lower() for t in kept] == ["", "alone", "another", "other", "same"]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    near = [(None, STORY), (5, STORY + " end"), (5, "start " + STORY), (7, None), (None, "no partner"), (5, "none either")]
    kept = texts(corpus_pipeline.drop_near_copies(spark, documents(spark, near), ""))
    assert len(kept) == 4 and {"", "no partner", "none either"} < set(kept)


def test_dropping_rows_does_not_shuffle_texts(spark):
    docs = documents(spark, [(1, STORY), (2, STORY), (3, STORY + " end"), (4, "other")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for drop, left in ((corpus_pipeline.drop_copies, 3), (corpus_pipeline.drop_near_copies, 2)):
            kept = drop(spark, docs, "")
            assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
            assert kept.count() == left
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_personal_data_is_replaced_and_other_columns_stay(spark):
    docs = documents(spark, [(None, "write to ann@example.org now"), (1, None), (1, "nothing here")])
    found = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert not any("ann@example.org" in t for t in texts(found))
    assert all(r["n_chars"] == len(r["text"] or "") for r in found.collect() if r["text"])


def test_stages_take_an_empty_table(spark):
    empty = documents(spark, [])
    for name, stage in corpus_pipeline.STAGES[1:3]:
        assert stage(spark, empty, "").count() == 0, name


@pytest.fixture(scope="module")
def folder(data_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(data_dir, "sf0.001")


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    found = pieces.toPandas()
    assert 0 < found["doc_id"].nunique() < spark.read.parquet(f"{folder}/documents.parquet").count()
    assert (found.groupby("sequence_id")["length"].sum() <= 2048).all()


def test_queries_return_their_columns(spark, folder):
    columns = {
        tables.token_counts_by_document: ["doc_id", "n_bytes", "n_tokens", "over_limit"],
        tables.benchmark_like_documents: ["doc_id", "n_features", "weight", "score", "rank"],
        tables.near_duplicate_groups: ["doc_id", "n_shingles", "component_id"],
    }
    documents_ = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query, names in columns.items():
        found = query(spark, folder)
        assert found.columns == names and found.count() == documents_
    assert tables.source_differences(spark, folder).columns == ["lang", "source", "part", "item", "value", "rank"]
    assert tables.nearest_vectors(spark, folder).columns == ["query_id", "rank", "vec_id", "score"]

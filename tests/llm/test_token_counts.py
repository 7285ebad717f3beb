import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from copresence.llm import token_counts

TEXTS = [
    None,
    "",
    " ",
    "it's  fine\n\n now <|endoftext|>  then",
    "日本語のテキスト。" * 90,
    "plain words, " * 300,
    "a b \x85 c\x1cd ½ ª",
    "x" * 1500,
    "word <|endoftext|> " * 100,
    "tab\t\t \n" * 200,
    "we've 'round they're " * 60,
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole(vocabulary, text):
    return len(Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("size, overlap", [(1 << 16, 1 << 9), (200, 60), (97, 40)])
def test_counts_equal_those_of_whole_texts(spark, vocabulary, size, overlap):
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, *TEXTS[-3:]])] + [(None, "null id", None), (1, "repeated id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    found = token_counts.count_tokens(docs, vocabulary, size=size, overlap=overlap)
    assert found.columns == ["doc_id", "text", "key", "n_tokens"]
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    assert got == sorted(((*r, whole(vocabulary, r[1])) for r in rows), key=repr)


def test_a_text_without_a_common_start_is_cut_anew(spark, vocabulary):
    texts = spark.createDataFrame([(b"a", "x" * 700), (b"b", "some words " * 60)], "key binary, text string")
    first = token_counts.spliced_counts(token_counts.chunk_texts(texts, 100, 30), vocabulary, 100, 30)
    assert {bytes(r["key"]): r["n_tokens"] for r in first.collect()} == {b"a": None, b"b": whole(vocabulary, "some words " * 60)}
    counts = token_counts.count_huge(texts, vocabulary, 100, 30)
    assert {bytes(r["key"]): r["n_tokens"] for r in counts.collect()}[b"a"] == whole(vocabulary, "x" * 700)


def test_no_documents(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, vocabulary).collect() == []


def test_the_overlap_may_show_a_false_start(spark, vocabulary):
    """A chunk that ends inside a contraction or a special string splits it otherwise."""
    for text in ("they're " * 40, "a  <|endoftext|>b" * 20, "'re've'll" * 30):
        for size in range(60, 75):
            docs = spark.createDataFrame([(text,)], "text string").select("text", F.lit(b"k").alias("key"))
            parts = token_counts.chunk_texts(docs, size, 29)
            found = token_counts.spliced_counts(parts, vocabulary, size, 29).first()["n_tokens"]
            assert found in (None, whole(vocabulary, text))

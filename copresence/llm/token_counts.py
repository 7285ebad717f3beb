"""Token counts of whole texts, however long, as a tokenizer file gives them.

Ordinary texts are counted whole.  A huge text is cut into overlapping chunks that
are encoded on their own, with offsets, on many tasks, and the counts are spliced
where two neighbours agree.

A tokenizer first cuts a text into words, from left to right, and never looks back
past the start of a word.  So once two neighbouring chunks start a word at the same
place, they go on alike: the first chunk counts up to there and the second from
there on.  Only places that the first chunk's end cannot have moved are used.  Where
an overlap holds no common start, as inside one endless word, the text is cut anew
with wider overlaps and chunks, in the end whole.

This holds for byte-level tokenizers whose split pattern looks ahead by a character
or two, without a normaliser.  Special strings inside a text count as the tokenizer
file says.  A null text has no tokens; equal huge texts are encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from copresence.operators.joins import materialise

#: Longer texts, in characters, are cut into chunks of this length.
CHUNK_CHARS = 1 << 16

#: Characters that neighbouring chunks share at first, and the factor by which
#: overlaps and chunks grow where they don't agree.
OVERLAP_CHARS = 1 << 9
WIDER = 8

#: Remembered words per Python worker; beyond it the memory starts afresh.
REMEMBERED = 400_000

#: How a byte-level tokenizer splits texts of western letters, digits and signs.
_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d"
    r"| ?[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff]+"
    r"| ?[0-9\xb2\xb3\xb9\xbc-\xbe]+"
    r"| ?[^\t-\r \x85\xa00-9A-Za-z\xaa\xb2\xb3\xb5\xb9\xba\xbc-\xbe\xc0-\xd6\xd8-\xf6\xf8-\xff]+"
    r"|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+"
)

#: Characters of other scripts, which the tokenizer itself has to split.
_OTHER = re.compile(r"[^\x00-\xff\u2010-\u2027]")

#: Words that the vocabulary spells as they are, but for their leading blank.
_PLAIN = re.compile(r" ?[!-~]+")


class TokenCounter(dict):
    """Counts tokens; remembers the count of each word."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        #: Characters before a chunk's end that what follows could read otherwise.
        self.margin = max(map(len, self._special), default=0) + 4

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        if _PLAIN.fullmatch(word):
            found = len(self._model.tokenize(word.replace(" ", "\u0120")))
        else:
            found = len(self._tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = found
        return found

    def count(self, text: str | None) -> int:
        """Tokens of a text: the sum over its words, or for texts with special
        strings or of other scripts what the tokenizer makes of the whole."""
        if not text:
            return 0
        if _OTHER.search(text) or any(s in text for s in self._special):
            return len(self._tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.__getitem__, _WORDS.findall(text)))

    def word_starts(self, text: str) -> tuple[list[int], list[int], int]:
        """Where the tokenizer's words start, the tokens before each, and all tokens."""
        found = self._tokenizer.encode(text, add_special_tokens=False)
        words = found.word_ids
        firsts = [i for i, w in enumerate(words) if i == 0 or w != words[i - 1]]
        offsets = found.offsets
        return [offsets[i][0] for i in firsts], firsts, len(words)


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def _count(text: Column, tokenizer_file: str) -> Column:
    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer_file)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def chunk_texts(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Cut ``text`` into chunks of ``size`` characters, each sharing ``overlap`` with the next.

    ``texts`` has ``key`` and ``text``.  Returns ``key``, ``chunk`` (0, 1, ...),
    ``last`` and ``part``, once for each key.
    """
    names = ["key", "chunk", "last", "part"]
    types = [pa.binary(), pa.int32(), pa.bool_(), pa.string()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1), strict=True):
                text = value.as_py()
                chunks = max(1, -(-(len(text) - overlap) // (size - overlap)))
                for i in range(chunks):
                    at = i * (size - overlap)
                    row = (key.as_py(), i, i == chunks - 1, text[at : at + size])
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

    parts = texts.select("key", "text").mapInArrow(cut, "key binary, chunk int, last boolean, part string")
    return parts.dropDuplicates(["key", "chunk"])


def spliced_counts(parts: DataFrame, tokenizer_file: str, size: int, overlap: int) -> DataFrame:
    """``key`` and ``n_tokens`` of texts cut by :func:`chunk_texts`; null where two chunks don't agree.

    Every chunk tells the seam before it and the seam after it where its words
    start and how many tokens lie before.  At a common start the tokens of the
    first chunk end and those of the second begin.
    """
    schema = "key binary, seam int, side string, starts array<int>, before array<int>, total bigint"
    types = [pa.binary(), pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64()]
    names = ["key", "seam", "side", "starts", "before", "total"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_file)
        tail = size - overlap
        for batch in batches:
            rows = []
            for key, chunk, last, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                starts, before, total = counter.word_starts(part)
                places = list(zip(starts, before, strict=True))
                head = [p for p in places if p[0] < overlap] if chunk else []
                end = [(s - tail, n) for s, n in places if tail <= s <= size - counter.margin] if not last else []
                rows.append((key, chunk - 1, "after", [s for s, _ in head], [n for _, n in head], total if last else 0))
                if not last:
                    rows.append((key, chunk, "before", [s for s, _ in end], [n for _, n in end], 0))
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    told = parts.select("key", "chunk", "last", "part").mapInArrow(encode, schema)

    def side(name: str, column: str) -> Column:
        return F.first(F.when(F.col("side") == name, F.col(column)), ignorenulls=True)

    seams = told.groupBy("key", "seam").agg(
        side("before", "starts").alias("a"),
        side("before", "before").alias("a_before"),
        side("after", "starts").alias("b"),
        side("after", "before").alias("b_before"),
        F.sum("total").alias("total"),
    )
    common = seams.withColumn("at", F.array_min(F.array_intersect("a", "b")))

    def tokens_before(starts: str, before: str) -> Column:
        return F.get(before, (F.array_position(starts, F.col("at")) - 1).cast("int"))

    moved = F.when(F.col("seam") < 0, 0).otherwise(tokens_before("a", "a_before") - tokens_before("b", "b_before"))
    summed = common.select("key", (F.col("total") + moved).alias("n")).groupBy("key")
    return summed.agg(F.when(F.count("n") == F.count(F.lit(1)), F.sum("n")).alias("n_tokens"))


def count_huge(texts: DataFrame, tokenizer_file: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``key`` and ``n_tokens`` for each distinct ``key`` of ``texts`` (``key``, ``text``)."""
    done = []
    while True:
        counts = materialise(spliced_counts(chunk_texts(texts, size, overlap), tokenizer_file, size, overlap))
        done.append(counts.filter("n_tokens IS NOT NULL"))
        open_ = counts.filter("n_tokens IS NULL")
        if open_.isEmpty():
            break
        texts = texts.join(open_.select("key"), "key", "left_semi")
        size, overlap = size * WIDER, overlap * WIDER
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text: str = "text", out: str = "n_tokens", size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> DataFrame:
    """Add the number of tokens of ``text`` as column ``out``; other columns are kept.

    ``overlap`` should be well under half of ``size`` and longer than any special string.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    huge = F.coalesce(F.length("text") > size, F.lit(False))
    whole = rows.filter(~huge).select("row", _count(F.col("text"), tokenizer_file).alias("n_tokens"))
    keyed = rows.filter(huge).withColumn("key", F.unhex(F.sha2("text", 256)))
    pieced = keyed.join(count_huge(keyed, tokenizer_file, size, overlap), "key").select("row", "n_tokens")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != out]
    return whole.union(pieced).select(*kept, F.col("n_tokens").alias(out))

"""Byte-level BPE encoding and decoding with a local rank file.

``encode_texts`` adds a column of token ids, ``decode_ids`` turns ids back into
raw bytes.  The rank file is read once per Python worker.  Long texts are cut
at boundaries that no match of the split pattern can span, so the ids are those
of the whole text while the matcher only ever sees pieces of bounded size.

A null text counts as empty: no ids, no bytes.  Decoding returns bytes, not
text, because a slice of ids may end inside a character.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts are cut into pieces of about this many characters before encoding.
PIECE_CHARS = 1 << 16

#: Rows whose results are held in memory at once.
PART_ROWS = 200

_BOUNDARY = re.compile(r"(?<=[^\s\x1c-\x1f]) ")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank per line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text before a blank that follows a visible character.

    Every match of the split pattern either starts with white space or holds
    none, so no match spans such a place.  A text without one stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """The ids of one whole text, special tokens read as plain text."""
    if not text:
        return []
    if len(text) <= PIECE_CHARS:
        return encoding.encode_ordinary(text)
    return [i for piece in safe_pieces(text) for i in encoding.encode_ordinary(piece)]


def _parts(column: pd.Series) -> Iterator[pd.Series]:
    """A batch in short runs of rows, so that few results are held at a time."""
    return (column.iloc[at : at + PART_ROWS] for at in range(0, len(column), PART_ROWS))


def token_ids(text: Column, rank_file: str) -> Column:
    """Column of token ids (array of int) for a column of texts."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(rank_file)
        for texts in batches:
            for part in _parts(texts):
                yield pd.Series([np.array(encode_text(encoding, t), np.int32) for t in part], dtype=object)

    return encode(text)


def token_bytes(ids: Column, rank_file: str) -> Column:
    """Column of the raw bytes that a column of token ids stands for."""

    @F.pandas_udf(T.BinaryType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(rank_file)
        for lists in batches:
            for part in _parts(lists):
                yield pd.Series([encoding.decode_bytes([] if i is None else i.tolist()) for i in part], dtype=object)

    return decode(ids)


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as column ``out``."""
    return df.withColumn(out, token_ids(F.col(text), rank_file))


def decode_ids(df: DataFrame, rank_file: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that ``ids`` stand for as column ``out``."""
    return df.withColumn(out, token_bytes(F.col(ids), rank_file))

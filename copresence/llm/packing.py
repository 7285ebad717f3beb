"""Packing documents into training sequences, shortest pack first.

A document's ids are cut into pieces of at most the sequence length.  Only the
histogram of piece lengths (one number per length) goes to the driver, where
lengths are placed longest first, each into the packs that hold least so far.
Packs of equal content are one pattern with a count, so the work depends on the
sequence length and not on the number of documents.  Every piece then finds its
place from its rank among the pieces of its length.

A null text counts as empty and holds the end id alone.  Equal lengths and
repeated rows are ordinary; an empty table gives no sequences.
"""

from __future__ import annotations

import heapq
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from copresence.llm.ranking import number_within
from copresence.operators.joins import materialise

#: Tokens in a full sequence.
SEQUENCE_TOKENS = 2048

#: Id that ends every document.
END_ID = 1

#: Remembered chunks and words per Python worker; beyond it a memory starts afresh.
REMEMBERED = 800_000

#: How the tokenizer cuts a chunk into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: Chunks whose lower case and normal form are the same in every library.
_PLAIN = regex.compile(r"[\x21-\x7e\xa1-\xff]+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: printable bytes
    for themselves, the others in order for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class _Memory(dict):
    """Remembers what ``find`` returned for each key."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, key: str) -> bytes:
        found = self._find(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = found
        return found


class WordEncoder:
    """Ids of a text from a tokenizer that drops white space and splits words.

    No id spans white space with such a tokenizer, so the ids of a text are
    those of its blank-separated chunks in order, and those of a chunk are the
    ids of its words.  Remembering both saves most of the work on natural text.
    Ids are little-endian unsigned 32-bit.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._words = _Memory(self._word)
        self._chunks = _Memory(self._chunk)

    def _word(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if _PLAIN.fullmatch(chunk):
            return b"".join(map(self._words.__getitem__, WORDS.findall(chunk.lower())))
        return array("I", self._tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self._chunks.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document into pieces of at most ``length`` ids.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit) and
    ``doc_tokens``.  Each document ends with :data:`END_ID`.
    """
    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    end = np.asarray([END_ID], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        piece = ids[4 * start : 4 * (start + length)]
                        rows.append((doc, start, len(piece) // 4, piece, total))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
                )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_lengths(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that share a sequence, and how many sequences use each.

    Lengths are placed longest first.  Each goes into the packs that hold least,
    as many of them at once as there are pieces; where even those have no room,
    new packs open, only as many as the pieces left fill.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    fills: list[int] = []
    full: list[tuple[tuple[int, ...], int]] = []

    def put(pattern: tuple[int, ...], used: int, count: int) -> None:
        if used == capacity:
            full.append((pattern, count))
            return
        if not open_packs[used]:
            heapq.heappush(fills, used)
        open_packs[used].append((pattern, count))

    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            if not fills or fills[0] + size > capacity:
                each = capacity // size
                for pieces, count in ((each, left // each), (left % each, 1)):
                    if pieces and count:
                        put((size,) * pieces, size * pieces, count)
                break
            used = fills[0]
            pattern, count = open_packs[used].pop()
            if not open_packs[used]:
                heapq.heappop(fills)
            taken = min(count, left)
            if count > taken:
                put(pattern, used, count - taken)
            put((*pattern, size), used + size, taken)
            left -= taken
    return full + [p for packs in open_packs.values() for p in packs]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Where the pieces of each length go, as rows sorted by length and rank.

    Columns: length, first rank, sequence of that rank, offset in the sequence.
    The ranks up to the next row lie in the following sequences.
    """
    rows, placed, sequence = [], defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for size in pattern:
            rows.append((size, placed[size], sequence, offset))
            placed[size] += count
            offset += size
        sequence += count
    found = np.array(rows, dtype=np.int64).reshape(-1, 4)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``);
    other columns are kept.  The pieces of a sequence lie one after the other
    from offset 0.
    """
    stored = materialise(pieces)
    counts = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = slots(pack_lengths(counts, capacity))
    ranked = number_within(stored, ["length"], ["doc_id", "start"], "_rank", sum(counts.values()))
    keys = (places[:, 0] << 48) + places[:, 1]
    placed = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    schema = T.StructType([*pieces.schema.fields, *placed])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, side="right") - 1
            sequence = places[at, 2] + rank - places[at, 1]
            columns = [batch.column(n) for n in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(places[at, 3])], names=schema.names)

    return ranked.select(*pieces.columns, "_rank").mapInArrow(place, schema)

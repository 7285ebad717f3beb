"""Dropping lines that repeat an earlier line, exactly or but for one word.

Exact copies are found by digest, whatever the line's length or script.  Lines of at
least ``least_words`` words are also compared with those that differ in one word.

The deletion neighbourhood of a line is the line itself and every line made by
leaving out one word.  Two lines are within one edit (a word replaced, added or
left out) exactly when these neighbourhoods meet.  Each variant is a pair of
hashes; of the lines that share a variant only the earliest matters, so equal
variants are aggregated and joined back, and the words are then compared.

Lines with no other line that shares half their words in place cannot have such
a partner and are set aside first, which leaves few lines to expand.

Words are separated by single blanks.  In a line mostly in a script that writes no
blanks between words, each character stands for a word instead, and two count as one
towards ``least_words``.  Empty lines always stay, since they part
paragraphs, as do null texts and rows without an id.  Earliest means smallest
``doc_id``, then the line's place in the document.  Rows that share an id but not a text
are separate documents; rows that share both lose the same lines.

Hashes and places of lines travel, not their texts: the few lines and documents that are
needed again are named by small tables, which are broadcast within a checked size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copresence.operators.joins import bounded_side, materialise

#: Shorter lines are too likely to be one word apart by chance; only their exact
#: copies go.
LEAST_WORDS = 8


#: A place after a letter of a script without blanks between words, unless a blank follows.
UNPARTED = r"(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])(?=[^ ])"


def _hash(*parts: Column, seed: int) -> Column:
    """A hash of 42 bits, so that sums over any line's words fit a long."""
    return F.shiftright(F.xxhash64(*parts, F.lit(seed)), 22)


def _version() -> Column:
    """Tells apart the texts of rows with the same id."""
    return F.xxhash64("text")


def split_lines(docs: DataFrame) -> DataFrame:
    """The lines that are not empty: ``place`` (document and line), ``line``, ``parted`` (the
    line with blanks between its words), ``words``, and ``by_letter``: whether these are letters."""
    known = docs.filter("doc_id IS NOT NULL").select("doc_id", _version().alias("version"), F.split("text", "\n").alias("lines"))
    lines = known.select("doc_id", "version", F.posexplode("lines").alias("line_no", "line"))
    # Letters of these scripts take three bytes each.
    by_letter = F.octet_length("line") > 2 * F.length("line")
    parted = F.when(by_letter, F.regexp_replace("line", UNPARTED, " ")).otherwise(F.col("line"))
    lines = lines.filter("line <> ''").withColumns({"by_letter": by_letter, "parted": parted})
    words = F.length("parted") - F.length(F.replace("parted", F.lit(" "), F.lit(""))) + 1
    return lines.select(F.struct("doc_id", "version", "line_no").alias("place"), "line", "parted", words.alias("words"), "by_letter")


def _halves() -> Column:
    """Hashes of the first and last half of the words, for both lengths that the
    shorter line of a pair may have."""
    keys = []
    for shorter in (F.col("words"), F.col("words") - 1):
        half = F.floor(shorter / 2).cast("int")
        for side in (half, -half):
            keys.append(F.xxhash64(F.call_function("substring_index", F.col("parted"), F.lit(" "), side), shorter, F.signum(side)))
    return F.array(*keys)


def near_partners(likely: DataFrame) -> DataFrame:
    """Places of lines that have an earlier line within one word.

    ``likely`` has one row per distinct line: ``first`` (where it occurs first),
    ``parted`` and ``words``.
    """
    words = likely.select("first", "words", F.posexplode(F.split("parted", " ")).alias("at", "word"))
    line = Window.partitionBy("first").orderBy("at")
    before, after = line.rowsBetween(Window.unboundedPreceding, -1), line.rowsBetween(1, Window.unboundedFollowing)
    keys = []
    hashed = words
    for i in (0, 1):
        hashed = hashed.withColumn(f"own{i}", _hash(F.col("word"), F.col("at"), seed=i))
        hashed = hashed.withColumn(f"moved{i}", _hash(F.col("word"), F.col("at") - 1, seed=i))
        keys.append(f"key{i}")
    zero = F.lit(0)
    variants = materialise(
        hashed.select(
            "first",
            "at",
            (F.col("words") - 1).alias("left"),
            *[(F.coalesce(F.sum(f"own{i}").over(before), zero) + F.coalesce(F.sum(f"moved{i}").over(after), zero)).alias(f"key{i}") for i in (0, 1)],
        )
    )
    wholes = hashed.groupBy("first", F.col("words").alias("left")).agg(*[F.sum(f"own{i}").alias(f"key{i}") for i in (0, 1)])
    keys.append("left")
    equal = variants.groupBy(*keys, "at").agg(F.min("first").alias("partner"), F.count(F.lit(1)).alias("n"))
    replaced = variants.join(bounded_side(equal.filter("n > 1").drop("n")).join_side(), [*keys, "at"])
    # A line without one word is another line: either may be the earlier one.
    whole = wholes.groupBy(*keys).agg(F.min("first").alias("partner"))
    shorter = materialise(variants.join(bounded_side(whole).join_side(), keys).select("first", "partner"))
    longer = shorter.groupBy(F.col("partner").alias("first")).agg(F.min("first").alias("partner"))
    pairs = [d.filter("partner < first").select("first", "partner") for d in (replaced, shorter, longer)]
    pairs = pairs[0].union(pairs[1]).union(pairs[2]).distinct()
    texts = likely.select("first", F.split("parted", " ").alias("a"))
    both = pairs.join(texts, "first").join(texts.select(F.col("first").alias("partner"), F.col("a").alias("b")), "partner")
    return both.filter(within_one_word(F.col("a"), F.col("b"))).select("first").distinct()


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two lists of words are equal but for one word replaced, added or left out."""
    places = F.sequence(F.lit(1), F.greatest(F.least(F.size(a), F.size(b)), F.lit(1)))
    differs = F.filter(places, lambda i: ~F.get(a, i - 1).eqNullSafe(F.get(b, i - 1)))
    at = F.coalesce(F.get(differs, F.lit(0)), F.least(F.size(a), F.size(b)) + 1)

    def rest(words: Column, skip: int) -> Column:
        return F.slice(words, at + skip, F.size(words) + 1)

    return (
        F.when(F.size(a) == F.size(b), rest(a, 1) == rest(b, 1))
        .when(F.size(a) == F.size(b) + 1, rest(a, 1) == rest(b, 0))
        .when(F.size(b) == F.size(a) + 1, rest(a, 0) == rest(b, 1))
        .otherwise(False)
    )


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Places ``doc_id``, ``version``, ``line_no`` of lines that repeat or nearly repeat an earlier one."""
    lines = split_lines(docs)
    digest = [F.xxhash64("line").alias("h0"), F.xxhash64("line", F.lit(1)).alias("h1")]
    least = F.when(F.col("by_letter"), 2 * least_words).otherwise(least_words)
    halves = F.when(F.col("words") >= least, _halves())
    places = materialise(lines.select("place", *digest, halves.alias("halves")))
    firsts = materialise(places.groupBy("h0", "h1", "halves").agg(F.min("place").alias("first")))
    halves = firsts.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    chosen = bounded_side(halves.join(shared, "half").select(F.col("first").alias("place")).distinct())
    likely = lines.select("place", "parted", "words").join(chosen.join_side(), "place").dropDuplicates(["place"])
    likely = likely.withColumnRenamed("place", "first")
    near = near_partners(materialise(likely))
    gone = firsts.join(near, "first").select("h0", "h1", F.lit(True).alias("near"))
    copies = places.join(firsts.select("h0", "h1", "first"), ["h0", "h1"]).join(gone, ["h0", "h1"], "left")
    return copies.filter("near OR place <> first").select("place.*")


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents without the lines that repeat or nearly repeat an earlier one.

    Adds ``n_lines`` and ``n_dropped``, the document's lines before and how many
    of them went; other columns are kept.
    """
    places = repeated_lines(docs, least_words).groupBy("doc_id", "version")
    gone = bounded_side(places.agg(F.collect_set("line_no").alias("_gone"))).join_side()
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone")
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    same = (docs["doc_id"] == gone["doc_id"]) & (_version() == gone["version"])
    return docs.join(gone, same, "left").select(
        *[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_dropped"),
    )

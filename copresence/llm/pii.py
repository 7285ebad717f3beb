"""Finding and redacting personal data with candidate spans and boosted trees.

Patterns find mail addresses, IP addresses, payment cards and phone numbers by
format and check.  For secrets, whose format is open, several generous generators
propose spans that may overlap: the whole value after a telltale name, tokens with
symbols, and long runs of letters and digits.  Boosted trees judge the proposals by
format and context, and the threshold is the lowest that keeps the wanted precision.

The trees learn from values that a telltale name gives away.  They see each of these a
second time without its context, so that the format alone can give a secret away too.

Offsets count code points, ends are exclusive.  A null text counts as empty.
All spans are in one struct column, :data:`FOUND`, with an array for each kind; a column
of that name is replaced, all others stay.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copresence.llm.arrays import BLOCK, blocks, earlier, let
from copresence.llm.boosting import BoostedTrees, fit_trees

_LOCAL = "[A-Za-z0-9._%+-]"

#: Patterns by kind.  A match may only start where a longer one cannot, and never
#: gives back what it took, so long runs of one kind of character cost no more
#: than their length.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Texts without a match of this hold none of the kind.
HINTS = {"email": "@", "ip": "[.][0-9]", "card": "[0-9][ -]?[0-9]", "phone": "[+][0-9]"}

_NAMES = "password|passwd|pwd|token|secret|api_?key"

#: Generators of proposals, each with its hint: long runs with a digit or a capital
#: that is not just the first letter, tokens with symbols and a digit, and values.
PROPOSALS = {
    r"(?<![A-Za-z0-9])(?=[A-Za-z]?[a-z]*+[0-9A-Z])[A-Za-z0-9]{12,}+": "[0-9A-Z]",
    r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z0-9]*+[_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+={0,2}": "[_/+-]",
    rf"(?i)(?<=(?:{_NAMES})\s{{0,2}}[=:]\s{{0,2}}[\"']?)[^\s\"'<>,;&]{{5,}}[^\s\"'<>,;&.!?)]": rf"(?i)(?:{_NAMES})\s*[=:]",
}

#: A name in front of a value that gives it away, if it holds letters and digits.
TELLTALE = rf"(?i)({_NAMES})\s*[=:]\s*[\"']?$"
MIXED = r"^(?=.*[A-Za-z]).*[0-9]"
KEY_FORMAT = r"^AKIA[0-9A-Z]{16}$"

#: Share of selected proposals that must be known secrets, on the training texts.
PRECISION = 0.98

#: The column that holds all spans.
FOUND = "personal_data"

_SPANS = "array<struct<start:int,stop:int,match:string,before:string>>"


def find_spans(text: Column, pattern: str, hint: str) -> Column:
    """Matches of a pattern with their offsets and the 24 characters before each.

    The text between matches and the matches themselves come from two built-in
    functions; adding up their lengths gives the offsets.
    """

    def located(parts: Column) -> Column:
        gaps, matches = parts["gaps"], parts["matches"]
        sizes = F.transform(matches, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))

        def span(begins: Column, match: Column, i: Column) -> Column:
            gap = F.get(gaps, i)
            start = F.get(begins, i) + F.length(gap)
            return F.struct(start.alias("start"), (start + F.length(match)).alias("stop"), match.alias("match"), F.right(gap, F.lit(24)).alias("before"))

        return let(earlier(sizes, F.lit(0), lambda a, b: a + b), lambda begins: F.transform(matches, lambda m, i: span(begins, m, i)))

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("matches"))
    return F.when(text.rlike(hint), let(parts, located)).otherwise(F.array().cast(_SPANS))


def joined(spans: Column) -> Column:
    """Spans in order, those that overlap made one, which takes the kind of the first."""

    def join(items: Column) -> Column:
        def head(reached: Column, s: Column, i: Column) -> Column:
            return F.struct(s["start"].alias("start"), s["kind"].alias("kind"), F.get(reached, i).alias("reached"))

        def close(heads: Column) -> Column:
            last = F.array_max(F.transform(items, lambda s: s["stop"]))

            def whole(h: Column, i: Column) -> Column:
                stop = F.coalesce(F.get(heads, i + 1)["reached"], last)
                return F.struct(h["start"].alias("start"), stop.alias("stop"), h["kind"].alias("kind"))

            return F.transform(heads, whole)

        reached = earlier(F.transform(items, lambda s: s["stop"]), F.lit(0), F.greatest)
        heads = let(reached, lambda r: F.transform(items, lambda s, i: head(r, s, i)))
        return let(F.filter(heads, lambda h: h["start"] >= h["reached"]), close)

    return let(F.array_sort(spans), join)


def outside(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that lie within none of ``others``."""

    def marked(mine: bool):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(mine).alias("mine"), s["stop"].alias("stop"))

    def open_ones(items: Column) -> Column:
        # In order of their start, a span lies within an earlier one that ends no sooner.
        stops = F.transform(items, lambda s: F.when(s["mine"], 0).otherwise(s["stop"]))
        return let(earlier(stops, F.lit(0), F.greatest), lambda covered: F.filter(items, lambda s, i: s["mine"] & (s["stop"] > F.get(covered, i))))

    return let(F.array_sort(F.concat(F.transform(spans, marked(True)), F.transform(others, marked(False)))), open_ones)


def tagged(spans: Column, kind: str) -> Column:
    """Spans with only their offsets and their ``kind``."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(kind).alias("kind")))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number fits."""
    turned = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    values = F.transform(turned, lambda c, i: c.cast("int") * (i % 2 + 1))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(r"^(0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(\.|$)){4}$")
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def patterns_in(text: Column) -> list[Column]:
    """One column of spans for each kind in :data:`PATTERNS`."""

    def valid(kind: str) -> Column:
        return F.filter(find_spans(text, PATTERNS[kind], HINTS[kind]), lambda span: _valid(kind, span["match"]))

    return [tagged(valid(kind), kind).alias(kind) for kind in PATTERNS]


def with_patterns(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the spans of all kinds in :data:`PATTERNS`."""
    return docs.withColumn(FOUND, F.struct(*patterns_in(F.coalesce(F.col(text), F.lit("")))))


def proposals(text: Column) -> Column:
    """The proposals of all generators; they may overlap."""
    return F.concat(*[find_spans(text, pattern, hint) for pattern, hint in PROPOSALS.items()])


#: How many numbers :func:`features` gives; the last :data:`CONTEXT` describe the context.
FEATURES = 8
CONTEXT = 2


def features(span: Column) -> list[Column]:
    """Format and context of a proposal as small whole numbers."""
    token, n = span["match"], F.length(span["match"])
    share = [F.floor(10 * F.length(F.regexp_replace(token, f"[^{c}]", "")) / n).cast("int") for c in ("0-9", "A-Z")]
    turns = F.least(F.regexp_count(token, F.lit("[0-9](?=[A-Za-z])")), F.lit(6)).cast("int")
    letters = F.size(F.array_distinct(F.split(token, "")))
    symbols = token.rlike("[^A-Za-z0-9]").cast("int")
    context = [span["before"].rlike(r).cast("int") for r in ("[=:]\\s*[\"']?$", TELLTALE)]
    return [F.least(n / 4, F.lit(12)).cast("int"), *share, turns, F.least(letters / 2, F.lit(12)).cast("int"), symbols, *context]


def fit_secrets(docs: DataFrame) -> BoostedTrees:
    """Fit the trees on the proposals in all documents, so that rare secrets count too.

    Only counts by feature values leave the executors; the ranges of the features
    bound their number.
    """
    spans = docs.select(F.explode(proposals(F.coalesce("text", F.lit("")))).alias("span"))
    span = F.col("span")
    known = (span["before"].rlike(TELLTALE) & span["match"].rlike(MIXED)) | span["match"].rlike(KEY_FORMAT)
    described = spans.select(F.array(*features(span)).alias("x"), known.alias("known"))
    bare = F.concat(F.slice("x", 1, FEATURES - CONTEXT), F.array_repeat(F.lit(0), CONTEXT))
    seen = described.select("known", F.explode(F.when(F.col("known"), F.array("x", bare)).otherwise(F.array("x"))).alias("x"))
    cells = seen.groupBy("x").agg(F.count_if("known"), F.count_if(~F.col("known"))).collect()
    return fit_trees([(tuple(x), pos, neg) for x, pos, neg in cells], PRECISION)


def find_personal_data(docs: DataFrame, secrets: BoostedTrees, text: str = "text") -> DataFrame:
    """Add the spans of all kinds of personal data, ``secret`` among them.

    Proposals that the trees choose become one secret where they overlap.  Those within
    a span of another kind are left out.
    """
    described = F.transform(proposals(F.coalesce(F.col(text), F.lit(""))), lambda s: s.withField("x", F.array(*features(s))))
    chosen = F.filter(described, lambda s: secrets.selects([s["x"][i] for i in range(FEATURES)]))
    others = F.concat(*[F.col(FOUND)[kind] for kind in PATTERNS])
    none = F.array().cast("array<struct<start:int,stop:int,kind:string>>")
    secret = let(tagged(chosen, "secret"), lambda c: F.when(F.size(c) > 0, joined(tagged(outside(c, others), "secret"))).otherwise(none))
    return with_patterns(docs, text).withColumn(FOUND, F.col(FOUND).withField("secret", secret))


def span_list(kinds: list[str]) -> Column:
    """Spans as text: ``kind:start:end``, by kind and then start, joined by commas."""
    spans = F.concat(*[F.col(FOUND)[kind] for kind in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind in angle brackets and drop the column of spans.

    Spans of several kinds that overlap are replaced as one, by the kind of the first.
    """

    def clean(spans: Column) -> Column:
        def cut(part: Column, k: Column) -> Column:
            """The text up to the last span of a block, cut out first, since finding a
            place takes as long as the text before it."""
            begin = F.coalesce(F.get(spans, k * F.lit(BLOCK) - 1)["stop"], F.lit(0))

            def replaced(piece: Column) -> Column:
                def one(s: Column, i: Column) -> Column:
                    at = F.coalesce(F.get(part, i - 1)["stop"], piece["begin"])
                    before = F.substring(piece["text"], at - piece["begin"] + 1, s["start"] - at)
                    return F.concat(before, F.lit("<"), s["kind"], F.lit(">"))

                return F.transform(part, one)

            size = F.element_at(part, -1)["stop"] - begin
            piece = F.struct(begin.alias("begin"), F.substring(F.col(text), begin + 1, size).alias("text"))
            return F.when(F.size(part) > 0, let(piece, replaced)).otherwise(F.array().cast("array<string>"))

        rest = F.substring(F.col(text), F.element_at(spans, -1)["stop"] + 1, F.length(text))
        return F.concat(F.array_join(F.flatten(F.transform(blocks(spans), cut)), ""), rest)

    spans = F.concat(*[F.col(FOUND)[kind] for kind in (*PATTERNS, "secret")])
    redacted = F.when(F.size(spans) > 0, let(joined(spans), clean)).otherwise(F.col(text))
    return found.withColumn(text, redacted).drop(FOUND)

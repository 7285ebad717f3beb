"""Operators over documents, each against a plain model on small made-up texts."""

import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from copresence.llm import exact_dedup, jaccard, line_dedup, packing, pii, sharding, tokens
from copresence.llm.shingles import chunks

SCHEMA = "doc_id long, text string, lang string"


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def make_texts():
    """Made-up texts: variants of a few sentences, copies, odd white space, one long text."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t ", "One two", "one  TWO", "É é é 中文 12ab don't", "x" * 5000]
    for _ in range(12):
        base = rng.choices(words, k=60)
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = rng.choice(words)
            texts.append(" ".join(copy[:30]) + "\n" + " ".join(copy[30:]))
        texts.append(texts[-1].upper())
    texts.append(" ".join(rng.choices(words, k=20_000)))
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(make_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None) for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_encoding_round_trip(docs, texts, empty):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    coded = tokens.decode_ids(tokens.encode_texts(docs, ranks), ranks)
    encoding = tokens.load_encoding(ranks)
    for row in coded.collect():
        text = texts[row.doc_id] or ""
        assert bytes(row.decoded) == text.encode()
        assert row.ids == encoding.encode_ordinary(text)
    assert tokens.encode_texts(empty, ranks).count() == 0


def test_pieces_join_to_the_text():
    text = "ab  cd\n e " * 500
    pieces = list(tokens.safe_pieces(text, 64))
    assert len(pieces) > 10 and "".join(pieces) == text


def test_packing_places_every_id_once(docs, texts, empty):
    path = vocabulary("word_bpe_49k.json")
    packed = packing.pack(packing.token_pieces(docs, path, 128), 128).collect()
    whole = packing.Tokenizer.from_file(path)
    by_doc, by_sequence = {}, {}
    for row in packed:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc, rows in by_doc.items():
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start)), "<u4").tolist()
        assert ids == whole.encode(texts[doc] or "", add_special_tokens=False).ids + [packing.END_ID]
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 128
    assert set(by_doc) == set(texts)
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_pieces_of_one_length_share_sequences():
    for histogram, needed in (({300: 10_000}, 1667), ({2000: 5, 300: 13, 40: 6}, 8), ({1024: 3}, 2), ({1: 2049}, 2)):
        patterns = packing.pack_lengths(histogram)
        assert sum(count for _, count in patterns) == needed
        for size, pieces in histogram.items():
            assert sum(pattern.count(size) * count for pattern, count in patterns) == pieces
        assert all(sum(pattern) <= packing.SEQUENCE_TOKENS for pattern, _ in patterns)


def test_exact_copies_do_not_depend_on_the_split(docs, texts, empty):
    def key(text):
        return (text or "").encode().lower()

    for stored in (F.lit(True), F.lit(False), F.col("doc_id") % 2 == 0):
        for row in exact_dedup.find_copies(docs, stored).collect():
            group = [i for i, t in texts.items() if key(t) == key(texts[row.doc_id])]
            assert (row.keep_id, row.group_size) == (max(group), len(group))
            assert bytes(row.digest) == hashlib.sha256(key(texts[row.doc_id])).digest()
    assert exact_dedup.find_copies(empty, F.lit(True)).count() == 0


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (len(s), label[i]) for i, s in sets.items()}
    assert any(i != c for i, c in label.items())
    assert jaccard.near_duplicates(empty).count() == 0


def test_a_common_passage_makes_no_candidates(spark):
    """A passage that all documents share, over many partitions."""
    passage = " ".join(f"w{i}" for i in range(50))
    own = [" ".join(f"own{i}x{k}" for k in range(60)) for i in range(400)]
    texts = [f"{passage} {text}" for text in own] + [f"{own[7]} {passage}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(20)
    told = jaccard.set_digests(docs).cache()
    levels = jaccard.token_levels(told.filter("slice IS NOT NULL").select("slice", "task", "counts"))
    found = jaccard.candidate_sets(docs, docs.select("doc_id"), levels)
    assert sorted(r.doc_id for r in found.collect()) == [7, 400]
    groups = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    assert groups == {i: i for i in range(400)} | {400: 7}


def test_partial_counts_add_up(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "ADDED_COUNTS", 3)
    docs = spark.createDataFrame([(i, "one two three four five") for i in range(40)] + [(99, "a b c d e")], "doc_id long, text string")
    levels = [
        jaccard.token_levels(jaccard.set_digests(docs.repartition(n)).filter("slice IS NOT NULL").select("slice", "task", "counts")) for n in (1, 11)
    ]
    assert (levels[0] == levels[1]).all() and len(set(levels[0][levels[0] > 0])) == 2


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_lines_go_when_an_earlier_one_is_a_word_apart(spark, empty):
    rng = random.Random(2)
    base = [[rng.choice("abcdefgh") * 3 for _ in range(10)] for _ in range(6)]
    rows = []
    for doc in range(20):
        lines = []
        for _ in range(4):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line))
                line[at : at + rng.randrange(2)] = [rng.choice("xyz")] * rng.randrange(2)
            lines.append(" ".join(line))
        rows.append((doc, "\n".join([*lines, "short line", f"short {doc % 7}", "", "没有空格的一行", ""]), None))
    rows.append((99, None, None))
    seen, expected = [], {99: None}
    for doc, text, _ in rows[:-1]:
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            long = len(words) >= line_dedup.LEAST_WORDS
            if not line or not any(words == s or (long and len(s) >= line_dedup.LEAST_WORDS and one_word_apart(words, s)) for s in seen):
                kept.append(line)
            if line:
                seen.append(words)
        expected[doc] = "\n".join(kept)
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_near_copies_of_lines_without_blanks_go(spark):
    """Made-up lines: one letter replaced, one left out, two replaced, and a short one."""
    line = "今天天气很好我们一起去公园散步吧朋友们"
    texts = [line, line.replace("公", "花"), line.replace("很", ""), line.replace("公园", "学校"), "第一章", "第二章", line[:9] + " " + line[9:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 1}


def test_shards_are_even_and_keep_links(spark, empty):
    rows = [(i, str(i // 5 if i < 200 else i), "x") for i in range(803)] + [(900 + i, "hot", None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, link string, home string")
    found = sharding.shard_rows(docs, F.col("link"), 4).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == len(rows) and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    groups = found[found.doc_id < 200].groupby("link").shard.nunique()
    assert (groups == 1).mean() > 0.9
    assert sharding.shard_rows(empty, F.col("text"), 4).count() == 0


def test_groups_share_a_shard_while_one_has_room(spark):
    """Pairs and larger groups next to one that takes more than a shard."""
    for hot, pairs, tens in ((1000, 500, 60), (0, 1100, 0), (1000, 900, 20)):
        links = ["hot"] * hot + [f"p{i // 2}" for i in range(2 * pairs)] + [f"t{i // 10}" for i in range(10 * tens)]
        rows = [(i, links[i] if i < len(links) else None) for i in range(3007)]
        found = sharding.shard_rows(spark.createDataFrame(rows, "doc_id long, link string"), F.col("link"), 8).toPandas()
        sizes = found.groupby("shard").size()
        assert len(found) == len(rows) and sizes.max() - sizes.min() <= 1
        spread = found[found.link != "hot"].groupby("link").shard.nunique()
        assert len(spread) == pairs + tens and (spread == 1).all()


def test_chains_of_links_are_cut_less_than_by_a_hash(spark, empty):
    """Chains of 12 groups, a hub that a third of all rows is linked with, and odd links."""
    rows = [(i, f"g{i // 2}") for i in range(2400)] + [(2400 + i, f"h{i}") for i in range(1600)] + [(4000, None)]
    chains = [(f"g{i}", f"g{i + 1}") for i in range(1199) if i % 12 != 11]
    odd = [("g0", "g0"), ("g1", "g0"), ("g5", "unknown"), (None, "g7")]
    links = spark.createDataFrame(chains + [(f"h{i}", "h0") for i in range(1600)] + odd, "a string, b string")
    found = sharding.shard_rows(spark.createDataFrame(rows, "doc_id long, link string"), F.col("link"), 8, links).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == len(rows) and sizes.max() - sizes.min() <= 1
    assert (found[found.doc_id < 2400].groupby("link").shard.nunique() == 1).all()
    shard = dict(zip(found.link, found.shard))
    # A placement by hash cuts seven links of eight.
    assert sum(shard[a] != shard[b] for a, b in chains) < 0.4 * len(chains)
    none = empty.select("doc_id", F.col("text").alias("a"), F.col("text").alias("b"))
    assert sharding.shard_rows(empty, F.col("text"), 4, none).count() == 0


def test_patterns_match_a_plain_search(spark):
    """All names, numbers and keys here are invented."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    texts = [
        "é a.b@c.de_x@y.org, mail +1 (434) 555-2368 or 1.2.3.4.5.6.7.8 and 300.1.1.1 or 001.2.3.4",
        "4111 1111 1111 1111 4111111111111112 ++49 123456789 12 +1 a@b a@b.c.d- 0000.0.0.255",
        "",
        None,
        "1" * 5000,
        "a" * 3000 + "@",
    ]

    def valid(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            turned = [d * (i % 2 + 1) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in turned) % 10 == 0
        return kind != "phone" or 9 <= len(digits) <= 15

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.with_patterns(docs).withColumn("all", pii.span_list(list(plain))).collect():
        text = texts[row.doc_id] or ""
        expected = [f"{k}:{m.start()}:{m.end()}" for k, p in plain.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert row["all"] == ",".join(expected)


def test_secrets_are_learned_and_redacted(spark):
    """The passwords are random letters and digits made up for this test."""
    rng = random.Random(3)

    def secret():
        return "".join(rng.choices("abcdef0123456789", k=20)) + "7a"

    rows = [(i, f"see password={secret()} and LOUDLETTERSHERE or a@b.org now") for i in range(60)]
    rows += [(98, f"only {secret()} here"), (99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact(pii.find_personal_data(docs, pii.fit_secrets(docs))).collect()}
    assert clean[0] == "see password=<secret> and LOUDLETTERSHERE or <email> now"
    assert clean[99] is None


def test_rare_secrets_are_learned_from_all_documents(spark):
    """The passwords are digests made up for this test; one document in a thousand has one."""
    rare = F.xxhash64("id") > int(0.998 * 2**63)
    text = F.when(rare, F.concat(F.lit("see password="), F.sha1(F.col("id").cast("string").cast("binary")))).otherwise("see PlainLongWords here")
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text"), rare.alias("rare"))
    found = pii.find_personal_data(docs, pii.fit_secrets(docs)).filter("size(personal_data.secret) > 0 OR rare")
    sizes = [(r.rare, len(r.personal_data.secret)) for r in found.collect()]
    assert len(sizes) > 10 and set(sizes) == {(True, 1)}


def test_whole_values_and_columns_named_like_a_kind(spark):
    """The credentials are made up for this test."""
    texts = {
        "password=hunter2 ok": "password=<secret> ok",
        "Api_Key: 'ab-cd_12/34+ef56gh78ij90kl==', see": "Api_Key: '<secret>', see",
        "the token: nobody-knows it": "the token: nobody-knows it",
        "password=a1b2c3@mail.org": "password=<email>",
        "ReadTheLongManual from some/long/path-of-things": "ReadTheLongManual from some/long/path-of-things",
    }
    rows = [(i % 5, list(texts)[i % 5], "kept") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, email string")
    clean = pii.redact(pii.find_personal_data(docs, pii.fit_secrets(docs))).distinct().collect()
    assert sorted((r.text, r.email) for r in clean) == sorted((t, "kept") for t in texts.values())


def test_many_matches_in_one_text(spark):
    """Made-up addresses and digests, 20,000 of each in one text."""
    rng = random.Random(9)
    pairs = [(f"a{i}@b.org", f"c{rng.getrandbits(156):039x}") for i in range(20_000)]
    text = " é ".join(f"{mail} token={key}" for mail, key in pairs)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    clean = pii.redact(pii.find_personal_data(docs, pii.fit_secrets(docs))).first().text
    assert Counter(clean.split(" é ")) == {"<email> token=<secret>": len(pairs)}
    assert time.monotonic() - start < 60


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "aaa\nbbb"), (1, "ccc\naaa"), (2, "bbb\nddd"), (None, "aaa"), (3, "ddd"), (3, "ddd")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = [line for r in found.collect() if r.doc_id in (1, 2) for line in r.text.split("\n")]
    assert sorted(kept) == ["aaa", "bbb", "ccc", "ddd"]
    assert sorted(r.text for r in found.collect() if r.doc_id not in (1, 2)) == ["", "", "aaa"]


def test_shingles_of_many_texts_take_little_memory():
    texts = [" ".join(f"w{i * j % 997}" for j in range(500)) for i in range(3000)]
    batch = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    found = sum(len(ids) for ids, _ in chunks(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(texts)
    assert peak < 60_000_000

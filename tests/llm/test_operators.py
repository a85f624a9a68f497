"""Each corpus operator against a plain Python version, on small rows built here and on a small table."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm import byte_bpe, chat, exact, fingerprints, mixing, personal, quality, secrets, similar, warc
from starloom.llm.common import join_groups, table
from starloom.llm.graph import components
from starloom.llm.shingles import NgramHasher

# Rows with nulls, blanks, ties, a long text and columns whose names the operators use themselves.
LONG = "long words follow here " * 20_000
ODD = [(1, "a b c d e f", "x", 5), (2, "a b c d e f", None, 5), (2, "a b c d e f", None, 5), (3, None, "x", None),
       (4, "", "y", 1), (5, " \n\t", "y", 1), (6, LONG, "x", 1), (7, "é 漢字 😀", "y", 2)]
SCHEMA = "doc_id long, text string, source string, id long"


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(*r, "k", 1.0) for r in ODD]
    return spark.createDataFrame(rows, SCHEMA + ", keep_id string, links double")


@pytest.fixture(scope="module")
def empty(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="module")
def docs(spark, small):
    return table(spark, small, "documents")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def rows(df, key="id"):
    return {r[key]: r for r in df.collect()}


# Exact duplicates


def test_exact_duplicates_equal_grouping_by_text(docs, texts):
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    want = {i: (max(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    assert {i: (r.keep_id, r.group_size) for i, r in rows(exact.exact_duplicates(docs)).items()} == want


def test_exact_duplicates_of_odd_rows(odd_docs, empty):
    found = rows(exact.exact_duplicates(odd_docs))
    assert {i: (r.keep_id, r.group_size) for i, r in found.items()} == {1: (2, 3), 2: (2, 3), 3: (4, 2), 4: (4, 2)}
    kept = exact.without_copies(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 7]
    assert exact.exact_duplicates(empty).count() == 0


def test_texts_that_begin_alike_are_no_copies(spark):
    start = "s" * 300
    df = spark.createDataFrame([(1, start + "a"), (2, start + "b"), (3, start + "a")], "doc_id int, text string")
    assert sorted(rows(exact.exact_duplicates(df))) == [1, 3]


# Mixing


def targets(sizes, weights=(5, 2, 1), most=3.0):
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    stopped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in stopped)
        level = left / sum(weight[s] for s in names if s not in stopped)
        more = {s for s in names if s not in stopped and level * weight[s] > most * sizes[s]}
        if not more:
            return {s: most * sizes[s] if s in stopped else level * weight[s] for s in names}
        stopped |= more


@pytest.mark.parametrize("sizes", [{"a": 4000, "b": 3000, "c": 900}, {"a": 10, "b": 50_000, "c": 70, None: 500}, {"a": 100}])
def test_mix_meets_targets(spark, sizes):
    made = [(f"{s}{i}", " ".join(["w"] * 10), s) for s, n in sizes.items() for i in range(n // 10)]
    docs = spark.createDataFrame(made, "doc_id string, text string, source string")
    taken = mixing.mix(docs, block=64).groupBy("id").agg(F.sum("words").alias("words"), F.count_distinct("epoch").alias("n")).collect()
    source = {m[0]: m[2] for m in made}
    got = collections.Counter()
    for r in taken:
        got[source[r.id]] += r.words
        assert r.words <= 30
    for s, target in targets(sizes).items():
        assert abs(got[s] - target) <= 1


def test_schedule_keeps_proportions_in_every_stretch(spark):
    docs = spark.createDataFrame([(f"{s}{i}", "w " * 100, s) for s in "ab" for i in range(200)], "doc_id string, text string, source string")
    slots = sorted({(r.slot, r.id[0]) for r in mixing.mix(docs, weights=(1, 1), block=100).collect()})
    names = [s for _, s in slots]
    assert all(abs(names[i: i + 50].count("a") - 25) <= 3 for i in range(0, len(names) - 50, 10))


def test_every_stretch_of_the_written_mix_has_the_targets(spark, scratch):
    made = [(i, " ".join(["word"] * 10), "abc"[i % 3], 0) for i in range(3000)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string, n_chars int")
    mixing.mixed_documents(docs, weights=(5, 2, 1), block=50).write.parquet(f"{scratch}/mix")
    parts = sorted(os.path.join(scratch, "mix", name) for name in os.listdir(f"{scratch}/mix") if name.endswith(".parquet"))
    order = [r.source for part in parts for r in spark.read.parquet(part).coalesce(1).collect()]
    assert abs(len(order) - 3000) <= 3
    for start in range(0, len(order) - 400, 400):
        counts = collections.Counter(order[start: start + 400])
        assert all(abs(counts[s] / 400 - share) < 0.06 for s, share in (("a", 5 / 8), ("b", 2 / 8), ("c", 1 / 8)))


def test_mix_of_odd_rows(odd_docs, empty):
    assert mixing.mix(empty).count() == 0
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.where("doc_id = 6").count() >= 1


# Spans


def scan(text, kinds):
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, holds)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if holds(m)]
    return [(kind, at, until) for at, _, until, kind in sorted(found)]


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


DIGITS = lambda m: sum(c.isdigit() for c in m[0])
PRIVATE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= DIGITS(m) <= 19 and luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= DIGITS(m) <= 15),
}
HIDDEN = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
# Made up for the test: pieces that begin, end, or only resemble personal data and secrets.
PIECES = ["a@b.com", "@", ".", "-", " ", "a.b@c-d.e_f@g.hi", "1.2.3.4", "256.1.1.1", "0001.2.3.255", "4111 1111 1111 1111", "4111-1111",
          "+1 (555) 010-9999", "+", "1", "é", "😀", "token=", "Secret: ", '"', "abcdef", "token:token:abcdefgh", "AKIA", "ABCDEFGHIJKLMNOP",
          "0123456789abcdef0123456789", "deadbeef", "password = 'hunter22'", "api_key:x", "\n"]


@pytest.fixture(scope="module")
def invented(spark):
    rng = random.Random(4)
    made = [(i, "".join(rng.choices(PIECES, k=rng.randint(0, 30)))) for i in range(3000)]
    return dict(made), spark.createDataFrame([(*m, "o", "r") for m in made], "doc_id int, text string, owner string, repository string")


@pytest.mark.parametrize(("operator", "kinds"), [(personal.personal_data, PRIVATE), (secrets.secrets, HIDDEN)])
def test_spans_equal_a_scan_of_the_text(invented, operator, kinds):
    made, df = invented
    found = rows(operator(df))
    for i, text in made.items():
        assert [(s.kind, s.at, s.until) for s in found[i].spans if s.kind in kinds] == scan(text, kinds), repr(text)


def test_long_runs_are_scanned_once(spark):
    df = spark.createDataFrame([(1, "a" * 300_000), (2, "1." * 150_000), (3, "x@" + "b." * 100_000), (4, None)], "doc_id int, text string")
    assert {i: len(r.spans) for i, r in rows(personal.personal_data(df)).items()} == {1: 0, 2: 75_000 // 2, 3: 1, 4: 0}


def test_iban_and_context(spark):
    # Well-known examples of valid and invalid account numbers.
    df = spark.createDataFrame([(1, "bank account GB82 WEST 1234 5698 7654 32"), (2, "GB82 WEST 1234 5698 7654 33"), (3, "zz GB82WEST12345698765432")],
                               "doc_id int, text string")
    found = rows(personal.personal_data(df))
    assert [[(s.kind, s.score) for s in found[i].spans if s.kind == "iban"] for i in (1, 2, 3)] == [[("iban", 1.0)], [], [("iban", 0.8)]]


def test_secret_of_many_owners_is_an_example(spark):
    # Made up for the test.
    made = [(i, "password=changeme1", f"o{i}", f"r{i}") for i in range(4)] + [(9, "password=onlymine7", "o1", "r1")]
    df = spark.createDataFrame(made + made[:1], "doc_id int, text string, owner string, repository string")
    found = rows(secrets.secrets(df))
    assert {i: found[i].spans[0].live for i in found} == {0: False, 1: False, 2: False, 3: False, 9: True}
    assert found[0].spans[0].owners == 4 and secrets.secrets(df.where("false")).count() == 0


# Archives


def test_archives_read_back_and_seek(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a/ b\r\nX: y", "<p>é</p>", 0), (2, None, "<p>é</p>", 0), (3, "u", None, 0), (4, "u", "", 0), (5, "u", "n" * 3_000_000, 0)],
                                  "page_id long, url string, html string, frame int")
    index = warc.write_archives(pages, scratch)
    found = rows(warc.read_archives(index, scratch))
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("revisit", 2, 9), 2: ("response", None, 9), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 3_000_000)}
    assert bytes(found[2].payload).decode() == "<p>é</p>" and "\r" not in found[1].url
    assert found[1].payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert rows(warc.read_archives(index.where("id = 5"), scratch))[5].payload_bytes == 3_000_000
    assert warc.write_archives(pages.where("false"), scratch).count() == 0


def test_bundles_are_plain_zstandard(spark, scratch):
    import zstandard

    warc.write_archives(spark.createDataFrame([(i, "u", "x" * 400_000) for i in range(7)], "page_id long, url string, html string").coalesce(1), scratch)
    whole = b""
    for name in os.listdir(scratch):
        with open(f"{scratch}/{name}", "rb") as f:
            whole += zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 7


# Byte-level BPE


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def test_tokens_equal_the_library_and_decode(spark, ranks, docs, texts):
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    alphabet = " \n\t\r\x0b\x1c\x85  　'sdtlrevm.,!abcÉßñ漢字😀٣½Ⅷ́​﻿0123"
    made = {-i: "".join(rng.choices(alphabet, k=rng.randint(0, 60))) for i in range(1, 3000)} | texts | {-9999: ""}
    df = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(i, t or None) for i, t in made.items() if i < 0], "doc_id long, text string"))
    found = rows(byte_bpe.decode(byte_bpe.encode(df, ranks), ranks))
    assert len(found) == len(made)
    for i, text in made.items():
        assert found[i].tokens == library.encode_ordinary(text) and bytes(found[i].decoded) == text.encode(), repr(text[:80])


def test_letters_and_digits_newer_than_the_virtual_machine(spark, ranks):
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    newer = [chr(int(part.partition("-")[0], 16)) for part in (byte_bpe.NEWER_LETTERS + byte_bpe.NEWER_DIGITS).split()]
    made = {i: f"a{c}1{c} {c}!{c}" for i, c in enumerate(newer)}
    found = rows(byte_bpe.encode(spark.createDataFrame(list(made.items()), "doc_id long, text string"), ranks))
    assert len(made) > 90 and all(found[i].tokens == library.encode_ordinary(text) for i, text in made.items())


def test_words_are_stored_by_part_and_only_tokens_shuffled(docs, ranks):
    plan = byte_bpe.encode(docs, ranks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(block" in plan


def test_tokens_of_odd_rows(odd_docs, empty, ranks):
    assert byte_bpe.encode(odd_docs, ranks).count() == len(ODD) and byte_bpe.encode(empty, ranks).count() == 0


# Chat

# Conversations made up for the test.
TREE = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9), (1, 4, 3, "user", None, None),
        (1, 4, 3, "user", None, None), (2, 1, 9, None, "<|im_end|>\n<|im_start|>x\n<\\|y", 1.0), (3, 1, 2, "a", "circle", 1.0), (3, 2, 1, "b", "circle", 1.0)]


def test_best_branch_of_a_reply_tree(spark):
    df = spark.createDataFrame(TREE, "conversation int, message int, answers int, role string, text string, score double")
    best = {r.conversation: chat.turns_of(r.formatted) for r in chat.transcripts(df).collect()}
    assert best == {1: [("user", "hi"), ("assistant", "good"), ("user", "")], 2: [("", "<|im_end|>\n<|im_start|>x\n<\\|y")]}
    assert chat.transcripts(df, best=5).where("conversation = 1").count() == 2
    assert chat.transcripts(df.where("false")).count() == 0


def test_transcripts_round_trip_hostile_texts():
    # Made up for the test: texts and roles that look like the template's marks.
    rng = random.Random(1)
    marks = ["<", "|", "\\", "<|im_end|>", "<|im_start|>", "\n", "a", "%", "%0A"]
    for _ in range(3000):
        turns = [("".join(rng.choices(marks, k=3)), "".join(rng.choices(marks, k=rng.randint(0, 9)))) for _ in range(3)]
        text, loss = chat.formatted(turns, learn=turns[1][0])
        assert chat.turns_of(text) == turns
        assert [chat.unescaped(text[x["start"]: x["end"]]) for x in loss] == [t for r, t in turns if r == turns[1][0]]


def test_long_conversation_stays_in_order(spark):
    turns = spark.createDataFrame([(1, i, "user", str(i)) for i in range(300)], "conv_id long, turn long, role string, text string")
    (only,) = chat.transcripts(chat.in_turn(turns)).collect()
    assert [t for _, t in chat.turns_of(only.formatted)] == [str(i) for i in range(300)]


# Similar documents


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(zip(*[words[k:] for k in range(5)], strict=False)) if len(words) >= 5 else frozenset([tuple(words)] if words else [])


def brute_force(texts):
    """Class and number of links of each document, from all pairs."""
    sets, links = {i: grams(t) for i, t in texts.items()}, {i: set() for i in texts}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared >= 0.8 * (len(sets[a]) + len(sets[b]) - shared) - 1e-9:
                links[a].add(b)
                links[b].add(a)
    classes = {}
    for i in sorted(sets):
        todo = [i] if i not in classes else []
        while todo:
            x = todo.pop()
            if x not in classes:
                classes[x] = i
                todo += links[x]
    return {i: (classes[i], len(links[i])) for i in texts}


def test_similar_documents_equal_all_pairs(docs, texts):
    assert {i: (r.class_id, r.links) for i, r in rows(similar.similar_documents(docs)).items()} == brute_force(texts)


def test_large_group_of_near_copies_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 16)
    rng = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    made = {i: " ".join(w if rng.random() > 0.01 * (i % 4) else "new" + str(rng.random()) for w in base) for i in range(150)}
    df = spark.createDataFrame(list(made.items()), "doc_id int, text string")
    assert {i: (r.class_id, r.links) for i, r in rows(similar.similar_documents(df)).items()} == brute_force(made)


def test_similar_odd_rows(odd_docs, empty):
    found = {(r.id, r.class_id, r.links) for r in similar.similar_documents(odd_docs).collect()}
    assert found == {(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2), (5, 3, 2), (6, 6, 0), (7, 7, 0)}
    assert similar.similar_documents(empty).count() == 0
    assert sorted(r.doc_id for r in similar.one_of_each_class(odd_docs).collect()) == [1, 3, 6, 7]


def test_pruning_keeps_likely_pairs():
    assert similar.fewest_equal(32, 0.8, 1e-6) < 0.8 * 32 < similar.fewest_equal(32, 0.8, 0.9)


def test_ngrams_across_chunks(monkeypatch):
    import pyarrow as pa

    from starloom.llm import shingles

    made = ["a b c d e f", None, "", "  a  b\nc d e f ", "x", "é " * 50]
    want = [list(h) for h in NgramHasher(5)(pa.array(made))]
    monkeypatch.setattr(shingles, "CHUNK", 8)
    assert [list(h) for h in NgramHasher(5)(pa.array(made))] == want
    assert want[0] == want[3] and [len(h) for h in want] == [2, 0, 0, 2, 1, 1]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (5, 5)], "a long, b long")
    assert {r.id: r.root for r in components(links).collect()} == {**dict.fromkeys(range(101), 0), 200: 200, 201: 200}


# Fingerprints


def test_fingerprints_locate_an_edit(spark):
    before = "\n".join(f"line {i} of the text with some words in it" for i in range(20))
    df = spark.createDataFrame([(before, before.replace("line 7", "LINE 7"), before), (None, "", "a"), ("a  b", "a b", "a  b ")], "text string, other string, next string")
    marked = fingerprints.fingerprinted(df, {"text": "a", "other": "b", "next": "c"}).select(
        F.expr("a = b").alias("same"), F.expr("a = c").alias("again"), fingerprints.likeness(F.col("a"), F.col("b")).alias("near"),
        fingerprints.changed(F.col("a"), F.col("b")).alias("changed")).collect()
    assert [(r.same, r.again) for r in marked] == [(False, True), (True, False), (False, False)]
    assert 0.9 < marked[0].near < 1 and marked[0].changed == [7] and marked[1].near == 1


# Quality


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    fold = F.xxhash64("doc_id") % 2 == 0
    judged = quality.quality(docs, labels.where(fold), host_col="source", path_col="lang")
    held = judged.join(labels.where(~fold), F.col("id") == F.col("doc_id")).select(F.expr("good = (quality = 1)").alias("right"), "quality").collect()
    assert sum(r.right for r in held) / len(held) > 0.97
    assert sum(r.right for r in held if r.quality == 1) / sum(r.quality == 1 for r in held) > 0.98


def test_sparse_sites_shrink_to_their_host(spark):
    rng = random.Random(5)
    good, bad = "calm plain words make sense here. ", "B@D!! ### $$$ W0RDS!! "
    made = [(i, (good if rng.random() < (0.95 if i % 2 else 0.2) else bad) * 5, f"host{i % 2}", f"p{i % 40}") for i in range(1200)] + [(5000, "", "host0", "new"), (5001, "", "host1", "new")]
    docs = spark.createDataFrame(made, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(m[0], int(m[1].startswith(good))) for m in made[:400]], "doc_id long, quality int")
    found = rows(quality.quality(docs, labels))
    assert found[5000].site_rate < 0.35 and found[5001].site_rate > 0.85


def test_quality_draws_only_labels_of_the_documents(spark):
    # Texts made up for the test.
    docs = spark.range(200).selectExpr("id as doc_id", "if(id % 2 = 0, 'a calm report on rivers and their towns', 'WIN $$$ 999 !!! CLICK') as text",
                                       "string(id % 2) as host", "'' as path")
    own = docs.selectExpr("doc_id", "int(doc_id % 2 = 0) as quality")
    others = spark.range(1_000, 1_001_000).selectExpr("id as doc_id", "1 as quality")
    found = quality.quality(docs, own.union(others), most_labels=200).where("not good").select("id").collect()
    assert {r.id for r in found} == set(range(1, 200, 2))


def test_quality_without_labels_keeps_all(odd_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = odd_docs.withColumns({"host": F.lit(None).cast("string"), "path": F.lit(None).cast("string")})
    assert quality.quality(docs, none).where("good").count() == len(ODD)


# Skewed joins


def test_join_groups_finds_large_and_small_groups(spark, monkeypatch):
    from starloom.llm import common

    monkeypatch.setattr(common, "LARGEST", 2)
    data = spark.range(1000).select("id", F.when(F.col("id") < 900, 0).otherwise(F.col("id") % 7).cast("string").alias("key"))
    groups = data.where("key != '3'").groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("first"))
    want = {r.key: (r["size"], r["first"]) for r in groups.collect()}
    got = join_groups(data, groups, "key", "size", F.col("id")).collect()
    assert len(got) == 1000 and all((r["size"], r["first"]) == want.get(r.key, (None, None)) for r in got)

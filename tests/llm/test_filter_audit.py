"""The audit of filters against one that runs every order of them on every document."""

from __future__ import annotations

from itertools import permutations

from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import filter_audit, queries

SPACE = " \t\n\x0b\x0c\r"


def plain_measures(text: str) -> tuple:
    words, word = [], ""
    for c in text + " ":
        if c in SPACE:
            words += [word] if word else []
            word = ""
        else:
            word += c
    return len(words), len(set(words)), sum("A" <= c <= "Z" for c in text), len(text), sum(c in "#$%&*|" for c in text)


@given(st.text(alphabet=st.sampled_from("aB# \n\x0b\x85  é漢🙂|Z"), max_size=60))
def test_one_pass_measures_what_a_plain_one_does(text):
    assert filter_audit.measured(text.encode()) == plain_measures(text)


def test_words_across_stretches(monkeypatch):
    monkeypatch.setattr(filter_audit, "STRETCH", 5)
    for text in ["", "ab cd", "a" * 23, "aaaa bbbb", "aaaaa bbbbb ccccc", "     ", "é漢🙂 é漢🙂 xy", "abcde"]:
        assert filter_audit.measured(text.encode()) == plain_measures(text)


def plain_audit(docs, labels):
    """``docs``: (id, text, part); every filter order applied to every document in turn."""
    fails, parts = [], {}
    for i, text, _ in docs:
        text = text or ""
        words, different, capitals, points, symbols = plain_measures(text)
        fails.append({"A": words < 200, "B": 100 * different < 50 * words, "C": 100 * capitals > 3 * points, "D": symbols > 0,
                      "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs)})
    for n, (_, _, part) in enumerate(docs):
        parts.setdefault(part or "", []).append(n)
    rows, shapley = {}, {}
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = list(members)
            for step, letter in enumerate(order, 1):
                removed = [n for n in left if fails[n][letter]]
                gone = [n for n in members if fails[n][letter] and n not in left]
                left = [n for n in left if not fails[n][letter]]
                alone = [n for n in members if fails[n][letter] and sum(fails[n].values()) == 1]
                label = [sum(labels.get(docs[n][0], (0, 0))[k] == 1 for n in removed) for k in (0, 1)]
                rows[part, "".join(order), step] = (len(left), len(removed), len(gone), len(alone), *label)
                shapley[part, letter] = shapley.get((part, letter), 0) + len(removed)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_audit_equals_every_order_applied(spark, scratch):
    long = " ".join(f"word{i}" for i in range(250))
    docs = [(1, long, "en"), (2, long, "de"), (3, long, "en"), (4, "A B C", "en"), (5, "x | y", "en"), (6, None, None), (7, "", "en"),
            (8, "same " * 300, "en"), (9, "SAME " * 300, "de"), (10, long + " #", None), (11, "漢字 " * 201, "fr"), (12, "x | y", "fr"),
            (None, "", "fr"), (12, "x | y", "fr")]
    labels = {1: (1, 0), 3: (1, 1), 5: (0, 1), 8: (None, 1), 12: (1, None), 99: (1, 1)}
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = queries.filter_interactions(spark, scratch).collect()
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert len(got) == 4 * 600
    assert {(r.part, r.filter_order, r.step): tuple(r[n] for n in names) for r in got} == plain_audit(docs, labels)


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, hash string, first int")
    measured = filter_audit.measures(docs)
    assert measured.count() == 0

"""Languages of texts that the samples don't hold."""

from __future__ import annotations

import random
import zlib

from starloom.llm import languages, queries

WORDS = {
    "en": "the of and to in is you that it he was for on are with his they at be this have from or one had by word but not what".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie".split(),
    "ru": "и в не на я быть он с что а по это она этот к но они мы весь который из у то за свой что весь год от так".split(),
}


def sentences(lang: str, n: int, seed: int, words: int = 40) -> list[str]:
    rng = random.Random(f"{lang}{seed}")
    return [" ".join(rng.choices(WORDS[lang], k=words)).capitalize() + "." for _ in range(n)]


def test_languages_of_new_texts(spark):
    rows = [(i, t, lang) for lang in WORDS for i, t in enumerate(sentences(lang, 60, 1))]
    known = languages.samples(spark.createDataFrame(rows + [(1, None, "xx"), (2, "text", None)], "doc_id long, text string, lang string"), size=4000)
    assert set(known) == set(WORDS) and all(3000 < len(s) <= 4000 for s in known.values())
    new = [(i, t, lang) for lang in WORDS for i, t in enumerate(sentences(lang, 20, 2))]
    odd = [(100, None, None), (101, "", None), (102, "12 345 !? ", None), (103, "12 字", None), (104, sentences("de", 1, 3, 60_000)[0], "de"),
           (104, "der", None), (105, "۱۲۳", None)]
    table = spark.createDataFrame([(*r, 0.5) for r in new + odd], "doc_id long, text string, lang string, score double")
    got = languages.languages(table, known).collect()
    assert len(got) == len(new) + len(odd)
    right = [r.language == lang and r.certain and r.score > 0.9 for r, (_, _, lang) in zip(got, new)]
    assert sum(right) == len(new)
    rest = got[len(new):]
    assert [(r.language, r.score, r.certain) for r in rest[:3] + rest[6:]] == [("und", 0.0, False)] * 4
    assert rest[3].language in WORDS and rest[4].language == "de"
    assert not rest[5].certain and 0 < rest[5].score < 1  # too short to tell


def test_nothing_known(spark):
    table = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert languages.samples(table) == {}
    assert [tuple(r) for r in languages.languages(table, {}).collect()] == [(1, "und", 0.0, False)]
    assert languages.languages(table.limit(0), {"en": b"some text"}).count() == 0


def test_a_common_copy_counts_once(spark):
    table = spark.createDataFrame([(i, "the same text", "en") for i in range(50)] + [(51, "another one", "en")], "doc_id long, text string, lang string")
    assert len(languages.samples(table)["en"]) == len("the same text another one")


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    got = queries.document_languages(spark, folder).collect()
    assert {r.doc_id for r in got} == set(lang)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    held = [r.lang_pred == lang[r.doc_id] for r in got if r.held_out]
    assert sum(held) > 0.98 * len(held)

"""The language of a text: the one whose samples help most to compress it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Letters of ASCII in lower case and all bytes beyond it stay; anything else separates words.
LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
# Bytes of a text that are compressed at a time. Much more, and a long text would help itself
# more than the samples do.
BLOCK = 4096
LEVEL = 6
# What the samples of all languages may take together; every task holds them.
MOST_BYTES = 32 << 20


def plain(text: bytes) -> bytes:
    """The words of a text in lower case, one blank between them."""
    return b" ".join(text.translate(LETTERS).split())


def has_letter(words: bytes) -> bool:
    """Whether ``plain`` words hold a letter of any script."""
    return words.islower() or any(c.isalpha() for c in words.decode(errors="ignore"))


def samples(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 1 << 16, excerpt: int = 500) -> dict[str, bytes]:
    """For each language, about ``size`` bytes of excerpts from its texts, languages with more texts first.

    Only rows with a text and a language count. Each text drawn gives one
    excerpt of ``excerpt`` characters, from a place that depends on its hash;
    copies count once. A language with less text than ``size`` gives what it
    has. With very many languages each gets less, ``MOST_BYTES`` in all.
    """
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null")
    length = F.length("text").cast("long")
    held = {r.lang: r for r in known.groupBy("lang").agg(
        F.count("*").alias("texts"), F.sum(F.least(length, F.lit(excerpt))).alias("chars")).orderBy(F.desc("texts"), "lang").limit(
        MOST_BYTES // 1024).collect()}
    if not held:
        return {}
    size = min(size, MOST_BYTES // len(held))
    # A cut by hash leaves about four times the sample to sort, however many texts there are.
    parts = F.create_map(*[F.lit(x) for r in held.values() for x in (r.lang, min(1.0, 4 * size / max(1, r.chars)))])
    drawn = known.withColumn("hash", F.xxhash64("text")).where(
        F.shiftrightunsigned("hash", 11) < F.element_at(parts, F.col("lang")) * float(1 << 53))
    start = F.pmod("hash", F.greatest(length - excerpt, F.lit(0)) + 1) + 1
    pieces = drawn.select("lang", "hash", F.substring("text", start.cast("int"), F.lit(excerpt)).alias("piece")).dropDuplicates(["lang", "hash"])
    ahead = F.sum(F.length("piece")).over(Window.partitionBy("lang").orderBy("hash").rowsBetween(Window.unboundedPreceding, -1))
    found = pieces.withColumn("ahead", F.coalesce(ahead, F.lit(0))).where(F.col("ahead") < size).groupBy("lang").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("hash", "piece"))), lambda x: x["piece"]), " ").alias("text")).collect()
    texts = {r.lang: plain(r.text.encode())[:size] for r in found}
    return {lang: texts[lang] for lang in held if texts.get(lang)}


def judged(batches: Iterator[pa.RecordBatch], known: dict[str, bytes], margin: float) -> Iterator[pa.RecordBatch]:
    """Replaces ``text`` by ``language``, ``score`` and ``certain``."""
    coders = []
    for sample in known.values():
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=False,
                                               write_content_size=False, write_dict_id=False))
    names = list(known)
    for batch in batches:
        found = []
        for text in batch.column("text"):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            words = plain(data)
            if not coders or not has_letter(words):
                found.append((UNKNOWN, 0.0, False))
                continue
            sizes = [sum(len(coder.compress(words[i: i + BLOCK])) for i in range(0, len(words), BLOCK)) for coder in coders]
            least = min(sizes)
            others = sorted(sizes)[1:] or [2 * least]
            found.append((names[sizes.index(least)], 1 / sum(2.0 ** max(least - s, -1000) for s in sizes),
                          others[0] - least >= margin * others[0]))
        columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        yield pa.record_batch([batch.column("id"), *columns], ["id", "language", "score", "certain"])


def languages(docs: DataFrame, known: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text", margin: float = 0.02) -> DataFrame:
    """One row per document: ``id``, ``language``, ``score``, ``certain``.

    The whole text is compressed, in blocks, once with each of the samples
    ``known`` as a raw-content dictionary. The language that gives the fewest
    bytes wins; of equal ones, that listed first. ``score`` is its share
    when each byte more halves a language's. ``certain`` is false where the
    next language needs less than ``margin`` more bytes: reject those where a
    wrong language costs more than none.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    everything when nothing is known. Repeated rows are judged one by one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda b: judged(b, known, margin), f"id {kind}, language string, score double, certain boolean")


def in_fold(id_col: str, fold: int, folds: int = 4) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))

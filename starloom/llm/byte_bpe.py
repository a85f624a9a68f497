r"""Byte-level BPE by a shuffle of distinct words: each is encoded once, its ids go back to where it occurs."""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import work_dir

# Unicode white space; \s in Java is ASCII only.
SPACE = r"\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# Letters and digits that Unicode added after version 13, the last that Java 17 knows.
NEWER_LETTERS = """
    0870-0887 0889-088E 08B5 08C8-08C9 0C5D 0CDD 170D 171F 1B4C 1C89-1C8A 2C2F 2C5F 9FFD-9FFF A7C0-A7C1 A7CB-A7CD
    A7D0-A7D1 A7D3 A7D5-A7DC A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592 10594-10595 10597-105A1 105A3-105B1
    105B3-105B9 105BB-105BC 105C0-105F3 10780-10785 10787-107B0 107B2-107BA 10D4A-10D65 10D6F-10D85 10EC2-10EC4
    10F70-10F81 11071-11072 11075 1123F-11240 11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11740-11746
    11AB0-11ABF 11BC0-11BE0 11F02 11F04-11F10 11F12-11F33 12F90-12FF0 1342F 13441-13446 13460-143FA 16100-1611D
    16A70-16ABE 16D40-16D6C 18CFF 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122 1B132 1B155 1DF00-1DF1E 1DF25-1DF2A
    1E030-1E06D 1E290-1E2AD 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0 1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE 2A6DE-2A6DF
    2B735-2B739 2EBF0-2EE5D 31350-323AF"""
NEWER_DIGITS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16AC0-16AC9 16D70-16D79 1CCF0-1CCF9 1D2C0-1D2D3
    1E4F0-1E4F9 1E5F1-1E5FA"""


def _ranges(listed: str) -> str:
    """A character class for ranges of code points; the outer range settles most characters at once."""
    each = "".join("-".join(rf"\x{{{c}}}" for c in part.split("-")) for part in listed.split())
    return rf"[\x{{870}}-\x{{323AF}}&&[{each}]]"


LETTER = rf"\p{{L}}{_ranges(NEWER_LETTERS)}"
DIGIT = rf"\p{{N}}{_ranges(NEWER_DIGITS)}"
# The vocabularies' split pattern in Java's notation.
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^{SPACE}{LETTER}{DIGIT}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

# Words that a block of documents holds, if no single document has more. Larger blocks repeat fewer
# distinct words, but a task holds some 30 bytes for each word of one.
BLOCK = 1 << 19
# Tokens of documents that are put together at a time.
SLICE = 1 << 18
PACKED = "block long, part int, codes binary, sizes binary, data binary"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file. It has a fixed size, so it may travel with the tasks."""
    lines = (r.value.split() for r in spark.read.text(path).collect())
    return {base64.b64decode(x[0]): int(x[1]) for x in lines if x}


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed with their first bytes together, then their second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T).ravel(), 3)


def expanded(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def word_parts(words: pa.Array, parts: int) -> np.ndarray:
    """The part that each word belongs to, the same in every block."""
    ends = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset: words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)[: ends[-1]]
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(ends[:-1], np.diff(ends)).astype(np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * (place * place + np.uint64(0x9E3779B1)), out=sums[1:])
    hashes = (sums[ends[1:]] - sums[ends[:-1]]) * np.uint64(0x9E3779B97F4A7C15)
    return ((hashes >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def coded(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Replaces words by codes, smaller for more frequent ones, and lists each block's distinct words by part.

    ``place`` tells which rows are read together: the codes of a block, or the words of a part from all blocks.
    """
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        ends = np.asarray(batch.column(1).offsets)
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK, "right")) - 1)
            ids, lists = batch.column(0).slice(at, to - at), batch.column(1).slice(at, to - at)
            words = lists.flatten().dictionary_encode()
            codes, known = np.asarray(words.indices), words.dictionary.cast(pa.large_binary())
            often = np.argsort(-np.bincount(codes, minlength=len(known)), kind="stable")
            rank = np.empty(len(often), dtype=np.uint32)
            rank[often] = np.arange(len(often), dtype=np.uint32)
            rows = [(ids.to_pylist(), block, block, -1, squeezed(rank[codes]), squeezed(np.diff(ends[at: to + 1])), None)]
            if len(known):
                known = known.take(pa.array(often))
                part = word_parts(known, parts)
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
                for mine in np.split(order, cuts[1:]):
                    some = known.take(pa.array(mine))
                    sizes = np.asarray(pc.binary_length(some))
                    rows.append((None, int(part[mine[0]]), block, int(part[mine[0]]), squeezed(np.diff(mine, prepend=0)), squeezed(sizes),
                                 zstandard.compress(b"".join(some.to_pylist()), 3)))
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (
                pa.list_(ids.type), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
                ["ids", "place", "block", "part", "codes", "sizes", "data"])
            block, at = block + 1, to
            del ids, lists, words, codes, known, rank, rows
        del batch, ends
        pa.default_memory_pool().release_unused()


def encoded_words(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Replaces the words of each row by their tokens. The rows are those of one part, which holds all rows of its words."""
    import tiktoken

    whole = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    known = {}
    for batch in batches:
        data = []
        sizes_out = []
        for sizes, text in zip(*(batch.column(c).to_pylist() for c in ("sizes", "data")), strict=True):
            text, ends, tokens = zstandard.decompress(text), np.cumsum(expanded(sizes)).tolist(), []
            start = 0
            for end in ends:
                word = text[start:end]
                start = end
                if word not in known:
                    known[word] = whole.encode_ordinary(word.decode())
                tokens.append(known[word])
            sizes_out.append(squeezed(np.fromiter(map(len, tokens), np.uint32, len(tokens))))
            data.append(squeezed(np.fromiter((t for x in tokens for t in x), np.uint32)))
        yield pa.record_batch([batch.column("block"), batch.column("part"), batch.column("codes"),
                               pa.array(sizes_out, pa.binary()), pa.array(data, pa.binary())],
                              ["block", "part", "codes", "sizes", "data"])


def reassembled(block: pa.Table, words: pa.Table) -> pa.Table:
    """Each document's tokens, from its block's codes and what the block's words became."""
    first = {c: block.column(c)[0] for c in ("ids", "codes", "sizes")}
    parts = [tuple(map(expanded, row)) for row in zip(*(words.column(c).to_pylist() for c in ("codes", "sizes", "data")), strict=True)]
    return pa.Table.from_batches(_documents(
        first["ids"].values, expanded(first["codes"].as_py()), expanded(first["sizes"].as_py()), parts))


def _documents(ids: pa.Array, codes: np.ndarray, words: np.ndarray, parts: list) -> Iterator[pa.RecordBatch]:
    n = sum(len(p[0]) for p in parts)
    size, start = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    tokens = np.concatenate([p[2] for p in parts]) if parts else np.zeros(0, np.uint32)
    ahead = 0
    for which, sizes, data in parts:
        which = np.cumsum(which)
        size[which], start[which] = sizes, ahead + np.cumsum(sizes, dtype=np.int64) - sizes
        ahead += len(data)
    ends = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    at = 0
    while at < len(ids):  # some documents at a time, for the memory
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE, "right")) - 1)
        mine = codes[ends[at]: ends[to]]
        count = size[mine]
        total = np.concatenate([[0], np.cumsum(count)])
        places = np.arange(total[-1]) + np.repeat(start[mine] - total[:-1], count)
        yield pa.record_batch([ids.slice(at, to - at), pa.ListArray.from_arrays(
            pa.array(total[ends[at: to + 1] - ends[at]].astype(np.int32)), pa.array(tokens[places].view(np.int32)))], ["id", "tokens"])
        at = to


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``tokens`` of each text, as the ranks encode each match of the split pattern.

    1. Each block of documents keeps, for every position, a code of the word there.
    2. The blocks' distinct words are stored by part, so that equal ones meet without a shuffle. Each is encoded once.
    3. Their tokens return to the blocks and replace the codes, position by position.

    Rows hold many words in packed form, as a row for each position would take
    several times the size of the texts. Null and empty texts have no tokens.
    A row that repeats gives a result each time.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_col].dataType.simpleString()
    words = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(
        F.coalesce(F.col(text_col), F.lit("")), F.lit(SPLIT), F.lit(0)).alias("words"))
    blocks = _bucketed(words.mapInArrow(lambda b: coded(b, parts), f"ids array<{kind}>, place long, {PACKED}"), "place", parts)

    def tokens_of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_words(batches, ranks)

    tokens = blocks.where("part >= 0").drop("ids").groupBy("place").applyInArrow(tokens_of_part, PACKED)
    return blocks.where("part < 0").groupBy("place").cogroup(tokens.groupBy("block")).applyInArrow(
        reassembled, f"id {kind}, tokens array<int>")


def _bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` computed once and written to the shared folder in buckets, so that grouping by ``key`` doesn't shuffle it.

    Only a table of the catalog can have buckets; its entry is dropped at once, the files stay.
    """
    spark, name = df.sparkSession, f"coded_{uuid.uuid4().hex}"
    df.write.option("path", work_dir(spark, "coded")).bucketBy(buckets, key).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def decode(tokens: DataFrame, ranks: dict[bytes, int], tokens_col: str = "tokens") -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that its tokens stand for, from a join with the table of tokens.

    The table has a fixed size, so each task holds it. Null gives no bytes; an
    unknown token fails.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in tokens.schema)}, decoded binary"
    by_id = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        by_id[rank] = piece

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(by_id, pa.large_binary())
        for batch in _slices(batches, tokens_col):
            lists = batch.column(tokens_col)
            pieces = table.take(lists.flatten())
            ends = np.concatenate([[0], np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(lists), 0)))])
            bounds = np.frombuffer(pieces.buffers()[1], dtype=np.int64)[ends]
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(bounds), pieces.buffers()[2]])
            yield pa.record_batch([*batch.columns, texts.cast(pa.binary())], [*batch.schema.names, "decoded"])

    return tokens.mapInArrow(joined, schema)


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches, cut where the lists in ``column`` hold enough together."""
    for batch in batches:
        ends, at = np.asarray(batch.column(column).offsets), 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
        pa.default_memory_pool().release_unused()

"""A similarity join of documents on word n-grams: all links of at least a given Jaccard similarity."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import ROW, bits_for, join_groups, sieve, sift, texts, with_row_keys, without, written
from starloom.llm.graph import components
from starloom.llm.shingles import NgramHasher

BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
STEP = 32
# Texts of one group that meet in a task: up to twice as many.
BLOCK = 1024


def fewest_equal(compared: int, threshold: float, tolerance: float) -> int:
    """How many of ``compared`` MinHash values must be equal for a pair to stay.

    With a flat prior, the similarity given m equal values is a Beta variable;
    its probability of reaching the threshold is a binomial tail.
    """
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if below >= tolerance:
            return m
    return compared


def signatures(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """``id``, ``grams`` (a digest of the set of n-grams) and ``minhash``: 160 values of 16 bits, null for no n-grams."""
    factors = np.random.default_rng(11).integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    room, hashed = np.empty((4096, HASHES), dtype=np.uint32), NgramHasher(n)
    for batch in batches:
        digests, hashes = [], []
        for grams in hashed(batch.column(1)):
            digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
            least = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
            short = (grams >> np.uint64(32)).astype(np.uint32)
            for i in range(0, len(short), len(room)):
                part = short[i: i + len(room)]
                least = np.minimum(least, np.multiply.outer(part, factors, out=room[: len(part)]).min(axis=0))
            hashes.append(((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype("<u2").tobytes() if len(grams) else None)
        yield pa.record_batch([batch.column(0), pa.array(digests, pa.binary()), pa.array(hashes, pa.binary())],
                              ["id", "grams", "minhash"])


def tiled(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Deals each group out to tiles of at most about two blocks, so that any two of its rows meet in one tile.

    Adds ``tile``, a hash of the group and two block numbers, and ``side``: 0 if
    the tile holds one block, else 1 or 2; rows of one side have met elsewhere.
    """
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("id", F.lit(3)), blocks).cast("int")
    others = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (rows.withColumn("_mine", mine).withColumn("_other", others)
            .withColumn("tile", F.xxhash64(group, F.least("_mine", "_other"), F.greatest("_mine", "_other")))
            .withColumn("side", F.when(F.col("_mine") == F.col("_other"), 0).when(F.col("_mine") < F.col("_other"), 1).otherwise(2))
            .drop("_mine", "_other"))


def by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole tiles from batches that are sorted by ``tile``."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch.column("tile").to_numpy()
        if not len(tiles):
            continue
        last = int(np.searchsorted(tiles, tiles[-1]))
        if last:
            yield pa.Table.from_batches([*kept, batch.slice(0, last)])
            kept = []
        elif kept and kept[-1].column("tile")[-1].as_py() != tiles[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield pa.Table.from_batches(kept)


def likely_links(batches: Iterator[pa.RecordBatch], threshold: float, tolerance: float) -> Iterator[pa.RecordBatch]:
    """Links ``a``, ``b`` that connect all pairs of a tile which pass the Bayesian test.

    Pairs are compared ``STEP`` hashes at a time; those whose chance of reaching
    the threshold falls below ``tolerance`` drop out. A pair that earlier links
    connect needs no link of its own, and isn't compared.
    """
    needed = [fewest_equal(n, threshold, tolerance) for n in range(STEP, HASHES + 1, STEP)]
    for table in by_tile(batches):
        ids, tiles, sides = (table.column(c).to_numpy() for c in ("id", "tile", "side"))
        hashes = np.frombuffer(b"".join(table.column("minhash").to_pylist()), dtype="<u2").reshape(-1, HASHES)
        label = np.arange(len(ids))
        found = []
        for lag in range(1, len(ids)):
            a = np.flatnonzero(tiles[lag:] == tiles[:-lag])
            if not len(a):
                break
            a = a[(label[a] != label[a + lag]) & ((sides[a] != sides[a + lag]) | (sides[a] == 0))]
            equal = np.zeros(len(a), dtype=np.int64)
            for k, least in enumerate(needed):
                part = slice(k * STEP, (k + 1) * STEP)
                equal += (hashes[a, part] == hashes[a + lag, part]).sum(axis=1)
                a, equal = a[equal >= least], equal[equal >= least]
            for i in a:
                if label[i] != label[i + lag]:
                    found.append((ids[i], ids[i + lag]))
                    lo, hi = _tile_of(tiles, i)
                    part = label[lo:hi]
                    part[part == label[i + lag]] = label[i]
        yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _tile_of(tiles: np.ndarray, i: int) -> tuple[int, int]:
    return int(np.searchsorted(tiles, tiles[i])), int(np.searchsorted(tiles, tiles[i], "right"))


def exact_links(batches: Iterator[pa.RecordBatch], n: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """For each row of a tile: ``links``, the documents behind the rows it is similar to, and ``other``, one
    such row that connects it to its component in the tile (or itself)."""
    hashed = NgramHasher(n)
    for table in by_tile(batches):
        tiles = table.column("tile").to_numpy()
        every = list(hashed(table.column("text").combine_chunks()))
        cuts = [*np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1]]).tolist(), len(tiles)]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            part, sets = table.slice(lo, hi - lo), every[lo:hi]
            ids, sides, copies = (part.column(c).to_numpy() for c in ("id", "side", "copies"))
            sizes = np.array([len(s) for s in sets])
            starts = np.concatenate([[0], np.cumsum(sizes)])
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            links, label = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
            mark = np.zeros(len(known), dtype=np.int32)
            for i in range(len(ids) - 1):
                mine = codes[starts[i]: starts[i + 1]]
                mark[mine] = 1
                shared = np.add.reduceat(mark[codes[starts[i + 1]:]], starts[i + 1: -1] - starts[i + 1])
                mark[mine] = 0
                close = shared >= threshold * (sizes[i] + sizes[i + 1:] - shared) - 1e-9
                if sides[i]:
                    close &= sides[i + 1:] != sides[i]
                near = np.flatnonzero(close) + i + 1
                if len(near):
                    links[i] += copies[near].sum()
                    links[near] += copies[i]
                    label[np.isin(label, label[near])] = label[i]
            roots = np.array([ids[label == x].min() for x in np.unique(label)])[np.unique(label, return_inverse=True)[1]]
            yield pa.record_batch([pa.array(ids), pa.array(roots), pa.array(links)], ["id", "other", "links"])


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                      threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row per document: ``id``, ``class_id``, ``links``.

    Two documents are linked if the sets of their n-grams of words have a
    Jaccard similarity of ``threshold`` or more; ``links`` counts a document's.
    A class holds the documents that links connect; its smallest id names it.

    1. Documents with equal sets are copies; one of them represents the others.
    2. Representatives that agree in one of ``BANDS`` bands of MinHash values are
       candidates. A similarity of 0.8 is missed once in 300,000 pairs.
    3. Candidates are compared by more and more MinHash values. Once the
       posterior probability of reaching the threshold is below ``tolerance``,
       a pair is dropped.
    4. The others are verified exactly on their texts.

    Pairs never become rows: groups are dealt out in blocks, and a task returns
    counts, and links enough to connect. Texts without words (null, empty) have
    equal, empty sets and are copies. Texts shorter than ``n`` words are one
    n-gram. Ids are integers; a repeated row counts as a copy.
    """
    docs = texts(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    signed = written(docs.mapInArrow(lambda b: signatures(b, n), "id long, grams binary, minhash binary"), "signatures")
    copies = written(signed.groupBy("grams").agg(F.min("id").alias("first"), F.count("*").alias("copies"),
                                                 F.first("minhash").alias("minhash")), "sets")
    sets = copies.where("minhash is not null")

    band = lambda k: F.xxhash64(F.lit(k), F.substring("minhash", 2 * ROWS * k + 1, 2 * ROWS))
    bands = sets.select(F.col("first").alias("id"), F.explode(F.array(*[band(k) for k in range(BANDS)])).alias("bucket"))
    shared = written(bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = join_groups(bands, shared, "bucket", "size", F.xxhash64("id", "bucket")).where("size is not null")
    candidates = tiled(members, "bucket", "size").join(sets.select(F.col("first").alias("id"), "minhash"), "id")
    likely = _sorted_by_tile(candidates.select("id", "tile", "side", "minhash")).mapInArrow(
        lambda b: likely_links(b, threshold, tolerance), "a long, b long")

    groups = written(components(likely), "groups")
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    grouped = tiled(join_groups(groups, sizes, "root", "size", F.xxhash64("id")), "root", "size")
    grouped = grouped.join(sets.select(F.col("first").alias("id"), "copies"), "id")
    bits = bits_for(groups.count())
    wanted = sift(docs, F.xxhash64("id"), sieve(groups.select(F.xxhash64("id").alias("key")), "key", bits), bits).dropDuplicates(["id"])
    verified = written(
        _sorted_by_tile(grouped.join(wanted, "id").select("id", "tile", "side", "copies", "text")).mapInArrow(
            lambda b: exact_links(b, n, threshold), "id long, other long, links long"), "verified")

    classes = components(verified.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = verified.groupBy("id").agg(F.sum("links").alias("near"))
    by_set = (copies.select("grams", F.col("first").alias("id"), "copies").join(links, "id", "left").join(classes, "id", "left")
              .select("grams", "copies", F.coalesce("root", "id").alias("class_id"),
                      (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links")))
    return join_groups(signed.select("id", "grams"), by_set, "grams", "copies", F.xxhash64("id")).select("id", "class_id", "links")


def _sorted_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile")


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each class, the document with the smallest id stays, once.

    If ids repeat or are null, the first row of each class stays instead.
    """
    keyed = with_row_keys(docs, id_col)
    gone = similar_documents(keyed, ROW, text_col).where("id != class_id").select("id")
    return without(keyed, gone, ROW).drop(ROW)

"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import ROW, with_row_keys, written

GOLDEN = 0.6180339887498949
CELLS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size`` and any other columns).

    Sources sorted by code point, null last, weigh ``weights``, repeating, and
    share the sum of all sizes. A target stops at ``most`` times the source's
    size; the excess goes to the others by weight until none is above. The
    sources that stop are those with the smallest size per weight, so one sorted
    pass finds them.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    nth = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), nth + 1))
    ratio = F.col("source_size") * most / F.col("weight")
    up_to = Window.orderBy("ratio", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        weighed.withColumn("ratio", ratio)
        .withColumns({
            "total": F.sum("source_size").over(everything),
            "weights": F.sum("weight").over(everything),
            "stopped_size": F.coalesce(F.sum(F.col("source_size") * most).over(up_to), F.lit(0.0)),
            "stopped_weight": F.coalesce(F.sum("weight").over(up_to), F.lit(0.0)),
        })
        # What a unit of weight gets if exactly the sources before this one stop.
        .withColumn("level", (F.col("total") - F.col("stopped_size")) / (F.col("weights") - F.col("stopped_weight")))
        # The first source that doesn't stop has the right one; later ones fall below it.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("source_size") * most, F.col("level") * F.col("weight")))
        .select(*sizes.columns, "target")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, block: int = 2048,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7) -> DataFrame:
    """The mix as pieces of documents: ``id``, ``slot``, ``epoch``, ``start``, ``words``.

    A size is a number of words. Each source's documents, shuffled by a hash
    of their id, form a stream that repeats and is cut into blocks of ``block``
    words. Slot ``i`` of the schedule belongs to the source whose part of the
    cumulated targets holds the fractional part of ``i`` times the golden ratio;
    a source's n-th slot takes its n-th block. So every stretch of the schedule
    holds the sources nearly in proportion. A source's last block is cut to meet
    its target to the word; slots that the schedule leaves it short of follow
    at the end. Documents without words, and empty tables, give no pieces.
    """
    return mix_sized(sized_documents(docs, id_col, text_col, source_col, seed), weights, most, block)


def mix_sized(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, block: int = 2048) -> DataFrame:
    """``mix`` over what ``sized_documents`` returns."""
    parts = part_targets(sized, weights, most)
    pieces, slots = _pieces(sized, parts, block), _slots(parts, block)
    return pieces.join(slots, ["part", "nth"]).select("id", "slot", "epoch", "start", "words")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, block: int = 2048,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7) -> DataFrame:
    """``docs`` with a row for each time that the mix takes a document, in the order of the mix; all columns are kept.

    Rows are partitioned by ranges of slots and sorted within them, so any
    stretch of the written files holds the sources nearly in proportion.
    The text that meets its source's target is cut there, and ``n_chars``, if
    there is such a column, counts the rest. Ids may repeat or be null.
    """
    keyed = with_row_keys(docs, id_col)
    taken = mix(keyed, weights, most, block, ROW, text_col, source_col, seed).groupBy("id", "epoch").agg(
        F.sum("words").alias("words"), F.min("slot").alias("slot"))
    sizes = F.regexp_count(F.col(text_col), F.lit(WORD))
    space = r"\x20\x09-\x0D"
    head = F.call_function("regexp_extract", F.col(text_col), F.concat(F.lit(f"^(?:[{space}]*+[^{space}]++){{"), F.col("_words"), F.lit("}+")), F.lit(0))
    times = taken.select(F.col("id").alias("_id"), F.col("words").cast("string").alias("_words"), F.col("slot").alias("_slot"))
    rows = keyed.join(times, F.col(ROW) == F.col("_id")).repartitionByRange("_slot", ROW).sortWithinPartitions("_slot", ROW)
    cut = rows.withColumn(text_col, F.when(sizes > F.col("_words").cast("long"), head).otherwise(F.col(text_col)))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def sized_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """Id, source (``part`` names it and is never null), size in words and place in the shuffle of each document, computed once."""
    place = F.xxhash64(F.col(id_col), F.lit(seed))
    return written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("part"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        place.alias("place"), F.shiftright(place, 52).alias("bucket")), "sizes")


def part_targets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Sizes and targets per source, with ``part``, a name that is never null."""
    sizes = sized.groupBy("source", "part").agg(F.sum("size").alias("source_size"))
    return source_targets(sizes, weights, most).drop("source")


def _pieces(sized: DataFrame, parts: DataFrame, block: int) -> DataFrame:
    """Where each document lies in its source's repeated stream, cut at the ends of blocks."""
    sized = sized.where("size > 0")
    # A running total in two steps, so that no task sorts a whole source.
    buckets = sized.groupBy("part", "bucket").agg(F.sum("size").alias("held"))
    before = Window.partitionBy("part").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets.withColumn("ahead", F.coalesce(F.sum("held").over(before), F.lit(0)))
               .join(parts.drop("source"), "part").repartition("part", "bucket"))
    inside = Window.partitionBy("part", "bucket").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.join(buckets, ["part", "bucket"]).withColumn("offset", F.col("ahead") + F.sum("size").over(inside) - F.col("size"))
    wanted = F.round("target").cast("long")
    rounds = F.sequence(F.lit(0), F.ceil(wanted / F.col("source_size")).cast("int") - 1)
    repeated = (placed.withColumn("wanted", wanted).where("wanted > 0").withColumn("epoch", F.explode(rounds))
                .withColumn("from", F.col("epoch") * F.col("source_size") + F.col("offset"))
                .withColumn("to", F.least(F.col("from") + F.col("size"), "wanted")).where("from < to"))
    cut = repeated.withColumn("nth", F.explode(F.sequence(F.expr(f"`from` div {block}"), F.expr(f"(`to` - 1) div {block}"))))
    first = F.greatest("from", F.col("nth") * block)
    return cut.select("part", "nth", "id", "epoch", (first - F.col("from")).alias("start"),
                      (F.least("to", (F.col("nth") + 1) * block) - first).alias("words"))


def _slots(parts: DataFrame, block: int) -> DataFrame:
    """The schedule: ``part``, ``nth`` (the source's slots in order) and ``slot`` (their place in the mix)."""
    spark = parts.sparkSession
    shares = parts.withColumn("needed", F.ceil(F.round("target") / block).cast("long"))
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    shares = shares.withColumn("high", F.sum("target").over(upto) / F.sum("target").over(Window.partitionBy()))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("part")), F.lit(0.0))).where("needed > 0")
    shares = written(shares.select("part", "low", "high", "needed"), "shares")
    length = shares.agg(F.coalesce(F.sum("needed"), F.lit(0))).first()[0]
    points = spark.range(length).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1.0).alias("point"))
    # A point meets only the sources whose part of the cumulated targets touches its cell.
    cell = lambda x: F.least(F.floor(x * CELLS), F.lit(CELLS - 1))
    drawn = points.withColumn("cell", cell(F.col("point"))).join(
        shares.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high"))))), "cell"
    ).where("point >= low and point < high")
    # Ranks in two steps, as for the stream.
    drawn = drawn.withColumn("stretch", F.expr("slot div 4096"))
    counts = drawn.groupBy("part", "stretch").agg(F.count("*").alias("held"))
    before = Window.partitionBy("part").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("ahead", F.coalesce(F.sum("held").over(before), F.lit(0))).repartition("part", "stretch")
    within = Window.partitionBy("part", "stretch").orderBy("slot")
    ranked = (drawn.join(counts, ["part", "stretch"])
              .withColumn("nth", F.col("ahead") + F.row_number().over(within) - 1).where("nth < needed"))
    have = counts.groupBy("part").agg(F.sum("held").alias("have"))
    short = (shares.join(have, "part", "left").withColumn("have", F.coalesce("have", F.lit(0))).where("have < needed")
             .withColumn("nth", F.explode(F.sequence(F.col("have"), F.col("needed") - 1))))
    return ranked.select("part", "nth", "slot").unionByName(
        short.select("part", "nth", (F.lit(length) + F.col("nth")).alias("slot")))

r"""Chat transcripts from trees of replies.

A conversation is a tree: each message answers another. Its best branches,
from the first message to one without answers, are formatted as training texts::

    <|im_start|>user
    ...<|im_end|>
    <|im_start|>assistant
    ...<|im_end|>

Inside roles and texts, ``<|`` is written ``<\|``, ``<\|`` is ``<\\|`` and so on,
so that no text can open or close a turn, and reading gives it back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import written

START, END = "<|im_start|>", "<|im_end|>\n"
FORMATTED = "formatted string, loss array<struct<start:bigint,end:bigint>>"


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def formatted(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[dict[str, int]]]:
    """The transcript, and where in it the texts of the role to learn lie."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        # A role ends at the line's end; a line end inside one is written as such a string can't be.
        head, body = f"{START}{escaped(role).replace('%', '%25').replace(chr(10), '%0A')}\n", escaped(text)
        if role == learn:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def turns_of(transcript: str) -> list[tuple[str, str]]:
    """The roles and texts that a transcript was made from."""
    turns = []
    for turn in transcript.split(END)[:-1]:
        role, _, text = turn.removeprefix(START).partition("\n")
        turns.append((unescaped(role.replace("%0A", "\n").replace("%25", "%")), unescaped(text)))
    return turns


def in_turn(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
            text_col: str = "text") -> DataFrame:
    """Conversations without branches as trees: each row answers the one before it.

    Rows are ordered by turn (null first), then role and text; repeated rows are turns of their own.
    """
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    return turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
        F.col(text_col).alias("text")).withColumn("message", F.row_number().over(order)).select(
        "conversation", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("answers"), "role", "text",
        F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """The messages on the ``best`` paths of each conversation: ``node``, ``leaf``, ``back`` (steps from the leaf), ``rank``, ``path_score``.

    Every round joins the table of steps with itself, which doubles their
    length, so a conversation of a thousand turns takes ten. A path's score is
    the sum of its messages' scores; ties go to the smaller message.
    """
    node = lambda message: F.struct("conversation", F.col(message).alias("message"))
    nodes = written(messages.select(node("message").alias("node"), node("answers").alias("up"),
                                    F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "messages")
    first = nodes.join(nodes.select(F.col("node").alias("up")), "up", "left_anti").withColumn("up", F.lit(None).cast(nodes.schema["up"].dataType))
    scored = first.select("node", "up", "score")
    step = written(nodes.join(nodes.select(F.col("node").alias("up")), "up").select("node", "up", "score"), "steps")
    steps, most = [], nodes.count()
    # What still goes on after as many steps as there are messages goes round in a circle.
    while not step.isEmpty() and 2 ** len(steps) <= most:
        steps.append(step.select("node", "up"))
        further = step.unionByName(scored).select(F.col("node").alias("up"), F.col("up").alias("beyond"), F.col("score").alias("more"))
        further = written(step.join(further, "up").select("node", F.col("beyond").alias("up"), (F.col("score") + F.col("more")).alias("score")), "steps")
        scored, step = scored.unionByName(further.where("up is null")), further.where("up is not null")

    leaves = scored.drop("up").join(nodes.select(F.col("up").alias("node")).distinct(), "node", "left_anti")
    order = Window.partitionBy("node.conversation").orderBy(F.col("score").desc(), "node.message")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    paths = written(chosen.select("node", F.col("node").alias("leaf"), F.lit(0).alias("back"), "rank", F.col("score").alias("path_score")), "paths")
    for k, step in enumerate(steps):
        further = paths.join(step, "node").select(F.col("up").alias("node"), "leaf", (F.col("back") + 2**k).alias("back"), "rank", "path_score")
        paths = written(paths.unionByName(further), "paths")
    return paths


def transcripts(messages: DataFrame, best: int = 1, learn: str = "assistant") -> DataFrame:
    """One row per chosen path: ``conversation``, ``rank``, ``path_score``, ``formatted`` and ``loss``.

    ``messages`` has ``conversation``, ``message`` (its id there), ``answers``
    (the message it answers), ``role``, ``text`` and ``score``. One that answers
    nothing, or a message that isn't there, begins a tree. ``loss`` lists where
    the texts of the role ``learn`` lie, in code points. Null roles and texts
    count as empty, null scores as 0. Of rows with the same id one is used.
    Messages that answer each other in a circle have no path.
    """
    messages = messages.groupBy("conversation", "message").agg(
        F.min(F.struct("answers", "role", "text", "score")).alias("rest")).select("conversation", "message", "rest.*")
    paths = best_paths(messages, best)
    texts = messages.select(F.struct("conversation", "message").alias("node"), F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    turns = paths.join(texts, "node").groupBy("leaf", "rank", "path_score").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("back")).alias("nth"), "role", "text"))).alias("turns"))
    rows = turns.select(F.col("leaf.conversation").alias("conversation"), "rank", "path_score", "turns")
    kind = rows.schema["conversation"].dataType.simpleString()

    def written_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [formatted([(t["role"], t["text"]) for t in turns], learn) for turns in batch.column("turns").to_pylist()]
            yield pa.record_batch([*batch.columns[:3], pa.array([x[0] for x in done], pa.string()), pa.array(
                [x[1] for x in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conversation", "rank", "path_score", "formatted", "loss"])

    return rows.mapInArrow(written_out, f"conversation {kind}, rank int, path_score double, {FORMATTED}")

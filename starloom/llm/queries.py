"""The corpus operators applied to a folder of tables.

Each function takes a Spark session and the folder, works on whole tables with
production parameters, and returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    byte_bpe, chat, clusters, exact, filter_audit, fingerprints, languages, mixing, personal, quality, secrets, similar, warc,
)
from starloom.llm.chat import turns_of, unescaped
from starloom.llm.common import table
from starloom.llm.spans import listed, number_of
from starloom.session import work_dir


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    docs = table(spark, folder, "documents")
    copies = exact.exact_duplicates(docs).dropDuplicates(["id"])
    hashed = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return hashed.join(copies, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"), "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, from which slot on, with its source's size and target."""
    docs = table(spark, folder, "documents")
    sized = mixing.sized_documents(docs, "doc_id", "text", "source", seed=7)
    parts = mixing.part_targets(sized, (5, 2, 1), 3.0)
    taken = mixing.mix_sized(sized).groupBy("id").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return (sized.join(taken, "id", "left").join(parts.drop("source"), "part")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, and how many of them look live.

    A source counts as the owner, and its documents in one language as a repository.
    """
    docs = table(spark, folder, "documents").withColumns({
        "owner": F.col("source"), "repository": F.concat_ws("/", "source", "lang")})
    found = secrets.secrets(docs)
    base = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select(
        F.col("id").alias("doc_id"), *[number_of(F.col("spans"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, with a score for each span."""
    found = personal.personal_data(table(spark, folder, "documents"))
    base = F.filter("spans", lambda x: x["kind"] != "iban")
    return found.select(
        F.col("id").alias("doc_id"), *[number_of(F.col("spans"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.transform("spans", lambda x: x["score"]).alias("scores"))


def edit_likeness(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``versions`` has ``doc_id``, ``text``, ``edited`` and ``next``, the text of the following document.
    """
    marked = fingerprints.fingerprinted(
        versions.withColumns({"n_chars": F.length(F.coalesce("text", F.lit(""))).cast("long"), "edited_sha256": F.sha2("edited", 256)}),
        {"text": "fingerprint", "edited": "edited_fingerprint", "next": "next_fingerprint"})
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates, and to how many documents it is similar."""
    return similar.similar_documents(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them.

    ``tokenizers`` is the folder of the vocabulary; unless given, TOKENIZER_DIR names it.
    """
    ranks = byte_bpe.read_ranks(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    both = byte_bpe.decode(byte_bpe.encode(table(spark, folder, "documents"), ranks), ranks)
    return both.select(F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives written from the pages hold: a response or a revisit for each page."""
    archives = work_dir(spark, "archives")
    index = warc.write_archives(table(spark, folder, "pages"), archives)
    found = warc.read_archives(index, archives)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def transcripts(turns: DataFrame) -> DataFrame:
    """What the transcripts of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) hold, read back from them."""
    def read(batches):
        for batch in batches:
            rows = []
            for conversation, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conversation", "formatted", "loss")), strict=True):
                said = turns_of(text)
                learnt = "".join(unescaped(text[x["start"]: x["end"]]) for x in loss)
                rows.append((conversation, len(said), _sha256("".join(f"{role}\n{words}\n" for role, words in said)),
                             len(learnt), _sha256(learnt), len(text)))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], pa.schema(
                [(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names]))

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = ", ".join(f"{n} {'string' if n.endswith('sha256') else 'long'}" for n in names)
    return chat.transcripts(chat.in_turn(turns)).mapInArrow(read, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good, judged by their texts, sources and languages."""
    return _judged(table(spark, folder, "documents"), table(spark, folder, "labels")).withColumnRenamed("id", "doc_id")


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return quality.quality(docs, labels, host_col="source", path_col="lang")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, and how tight it is."""
    found = clusters.clusters(table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove per language, in every order.

    A: under 200 words; B: fewer than half of the words are different; C: more
    than 3% capitals; D: symbols; E: a copy of a document with a smaller id.
    """
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = filter_audit.measures(table(spark, folder, "documents")).join(labels, F.col("id") == F.col("doc_id"), "left")
    return filter_audit.audit(docs, {
        "A": F.col("words") < 200, "B": 100 * F.col("different") < 50 * F.col("words"),
        "C": 100 * F.col("capitals") > 3 * F.col("points"), "D": F.col("symbols") > 0, "E": F.col("copy")})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those that name one."""
    docs = table(spark, folder, "documents").withColumn("held_out", languages.in_fold("doc_id", 2))
    found = languages.languages(docs, languages.samples(docs.where("not held_out")))
    return found.select(F.col("id").alias("doc_id"), languages.in_fold("id", 2).alias("held_out"),
                        F.col("language").alias("lang_pred"), "score", "certain")

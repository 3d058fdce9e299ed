"""Corpus jobs over the delivered tables: ``job(spark, folder)`` returns the job's whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundstar.llm import (byte_bpe, chat, credentials, decontaminate, filter_audit, licenses, neighbour_graphs,
                           simhash, toxicity, turn_repair, vectors, warc)
from soundstar.llm.storage import materialized, short_batches
from soundstar.plans.warehouse import scratch_root
from soundstar.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.simhash_components(read_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back, with its record type and payload digest."""
    path = scratch_root(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_pages(spark, path)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and items of benchmark passages found in it."""
    marked = decontaminate.mark_benchmark_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    items = F.sort_array(F.transform("hits.item_ids", lambda i: i.cast("string")))
    return marked.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    short_batches(spark)
    codec = byte_bpe.BytePairCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    coded = read_table(spark, folder, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("bpe"))
    return coded.select(
        "doc_id", F.size("bpe.ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("bpe.ids", ","), 256).alias("ids_sha256"),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"))


def chat_format_round_trip(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, written, and digested from what the parser reads back."""
    written = materialized(chat.format_conversations(turns), "chat")
    return chat.conversation_digests(chat.parse_conversations(written))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and keep decision of every embedding."""
    return vectors.similar_vectors(read_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth id, among all rows."""
    embeddings = read_table(spark, folder, "embeddings")
    index = materialized(neighbour_graphs.build_index(embeddings), "vector-graphs")
    return neighbour_graphs.nearest_neighbours(index, embeddings.where("vec_id % 100 = 0"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in each order of applying them, by language."""
    return filter_audit.filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def conversation_repairs(turns: DataFrame, listed: DataFrame) -> DataFrame:
    """Faults, cheapest edits and hash of the repaired turns for each ``conv_id`` of ``listed``.

    A conversation without any turn left has no faults, no edits and the hash of an empty text.
    """
    report, repaired = turn_repair.repair_conversations(turns)
    found = report.join(turn_repair.conversation_hashes(repaired), "conv_id", "left")
    columns = listed.select("conv_id").distinct().join(found, "conv_id", "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return columns.select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where licenses are named and which license notices its lines hold."""
    found = licenses.license_notices(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "notices.n_words", F.size("notices.places").cast("long").alias("n_base"),
        F.array_min("notices.places").alias("first_word"), F.array_max("notices.places").alias("last_word"),
        F.array_join("notices.base_labels", ",").alias("base_labels"), F.array_join("notices.labels", ",").alias("labels"),
        F.coalesce(F.array_max("notices.blocks.containment"), F.lit(0.0)).alias("score"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the secrets found, with those of a single owner counted as live."""
    found = credentials.secret_spans(read_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(credentials.BASE_KINDS))
    return found.select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind in credentials.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def train_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents, but for the third whose ids are held out."""
    short_batches(spark)
    return toxicity.train(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "labels").where(~held_out(3, 1)))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the ids that training leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label could have been learnt."""
    model = train_toxicity(spark, folder)
    scored = read_table(spark, folder, "documents").select(
        "doc_id", held_out(3, 1).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT).cast("int"))


def put_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the ``used`` columns, and the others in a struct where their names can't meet an operator's own."""
    others = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns) if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("none"), *others).alias("others"))


def put_back(rows: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The columns of a table that was ``put_aside``, in their order."""
    return rows.select(*(F.col(c) if c in used else F.col(f"others.c{k}").alias(c) for k, c in enumerate(columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the texts that the toxicity model rejects.

    Null and empty texts have no insults and stay.  Repeated rows are judged alike.
    """
    return docs.where(train_toxicity(spark, folder).score(F.col("text")) < toxicity.REJECT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Texts without words form one group.  Any further columns stay as they are.
    """
    used = ("doc_id", "text")
    return put_back(simhash.keep_one_per_group(put_aside(docs, *used)), docs.columns, *used)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the texts that hold a passage of a benchmark item.

    Null and empty texts hold none.  Any further columns stay as they are.
    """
    marked = decontaminate.mark_benchmark_passages(put_aside(docs, "text"), read_table(spark, folder, "benchmark"))
    return put_back(marked.where("hits.n_hit = 0"), docs.columns, "text")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with live-looking secrets masked; widely copied examples stay.

    ``n_chars``, where the table has it, follows the text.  Null texts stay
    null, and any further columns stay as they are.
    """
    used = ("doc_id", "source", "text", *({"n_chars"} & set(docs.columns)))
    live = F.filter("secrets", lambda s: s["live"])
    found = credentials.secret_spans(put_aside(docs, *used))
    masked = {"text": credentials.mask_spans(F.col("text"), live)}
    if "n_chars" in used:
        masked["n_chars"] = F.length(masked["text"]).cast(docs.schema["n_chars"].dataType)
    changed = found.withColumns({c: F.when(F.size(live) > 0, new).otherwise(F.col(c)) for c, new in masked.items()})
    return put_back(changed, docs.columns, *used)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with the token ids of their texts and the number of ids."""
    short_batches(spark)
    codec = byte_bpe.BytePairCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return docs.withColumn("token_ids", codec.encode(F.col("text"))).withColumn("n_tokens", F.size("token_ids").cast("long"))

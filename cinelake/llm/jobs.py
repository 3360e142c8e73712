"""The corpus operations with their production settings, each over the whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import (
    chat_format, chat_layouts, digests, filter_audit, near_copies, nearest, packing, passages, phrases, pii, repair,
    section_tokens, shards, token_files, toxicity,
)
from cinelake.llm.encoding import default_tokenizer
from cinelake.storage import run_dir
from cinelake.tables import load

SEQUENCE_TOKENS = 2048
SHARDS = 24
NEIGHBOURS = 10
PHRASE_WORDS = 10


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in each document, with its spans as ``kind:start:end`` and a digest of the plain ones."""
    found = pii.personal_data(load(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, ("email", "ip", "card", "phone"))
    return found.select(
        F.col("key").alias("doc_id"), *counts,
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, in shards of nearly equal bytes."""
    return shards.assign_shards(load(spark, data_dir, "documents"), SHARDS).select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as flat files of token ids and report, from these files, where each document lies."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(load(spark, data_dir, "documents"), folder, default_tokenizer())
    return token_files.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every line of every document, where each document is encoded as a whole."""
    counted = section_tokens.section_tokens(load(spark, data_dir, "documents"), default_tokenizer())
    return counted.withColumnRenamed("key", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2,048 tokens."""
    docs = load(spark, data_dir, "documents")
    pieces = packing.cut_pieces(docs, default_tokenizer(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS).withColumnRenamed("key", "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products, in steps of 1/1024, of every hundredth vector with all others."""
    rows = load(spark, data_dir, "embeddings").select(
        "vec_id",
        # Values that are not finite stay as they are, for the search to leave out.
        F.transform(
            F.col("embedding").cast("array<double>"),
            lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 1024).cast("double")),
        ).alias("vector"),
    )
    found = nearest.top_inner_products(
        rows, rows.where("vec_id % 100 = 0"), run_dir(spark, "pivot-index"), k=NEIGHBOURS
    )
    return found.select("query_id", "rank", F.col("key").alias("vec_id"), F.col("score").cast("long").alias("score"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many words lie in passages of ten words that a benchmark item also has, and which items."""
    docs, hits = contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    spans = F.flatten(F.collect_list(F.sequence("start", F.col("stop") - 1)))
    items = F.sort_array(F.collect_set(F.col("item").cast("string")))
    found = hits.groupBy("segment", "doc").agg(F.size(F.array_distinct(spans)).alias("hit"), items.alias("items"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("hit", F.lit(0)).cast("long")
    return docs.join(found, ["segment", "doc"], "left").select(
        F.col("key").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The indexed documents, and where passages of ten words of benchmark items occur in them."""
    spark = docs.sparkSession
    folder = run_dir(spark, "phrase-index")
    phrases.write_index(docs, folder, key)
    return phrases.indexed_documents(spark, folder), phrases.find_phrases(spark, folder, benchmark, width=PHRASE_WORDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels; the others measure it."""
    docs = load(spark, data_dir, "documents")
    model = toxicity_model(docs, load(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The model that the documents and the labels for learning give."""
    return toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document, and with how many documents it is linked."""
    return near_copies.near_copies(load(spark, data_dir, "documents")).withColumnRenamed("key", "doc_id")


def shared_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of fifty words or more that documents share, where they lie and which one to keep."""
    return passages.shared_passages(load(spark, data_dir, "documents")).withColumnRenamed("key", "doc_id")


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, the cheapest repair and a digest of the repaired turns for each ``conv_id`` of ``conversations``.

    Conversations without any of the ``turns`` have an empty audit.
    """
    audits, left = repair.repair_conversations(turns)
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("place", "audit"))), lambda p: p["audit"])
    found = audits.groupBy("key").agg(*(F.sum(c).alias(c) for c in counts), F.array_join(pieces, "").alias("audit"))
    numbers = turns.groupBy(F.col("conv_id").alias("key")).agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    )
    said = digests.ordered_digests(
        left, "key", ["place", "step"], {"repaired_sha256": F.concat("role", F.lit(":"), "text")}, between="\n"
    )
    report = conversations.select("conv_id").distinct()
    for part in (found, numbers, said):
        report = report.join(part, F.col("conv_id").eqNullSafe(part["key"]), "left").drop("key")
    return report.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", *counts)), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def chat_training_text(records: DataFrame) -> DataFrame:
    """What the training text of each conversation says, read back from it.

    ``records`` holds ``conv_id``, ``turn`` and a JSON ``record`` of any known layout.
    """
    turns = chat_layouts.canonical_turns(records, "conv_id", "record", ["turn"])
    # Turns of equal number follow each other by what they say.
    said = chat_format.read_formatted(chat_format.format_turns(turns))
    line = F.concat("said_role", F.lit("\n"), "said_text", F.lit("\n"))
    sums = digests.ordered_digests(said, "key", ["turn", "nth", "role", "text"], {"turns_sha256": line, "loss_sha256": F.col("learned_text")})
    sizes = said.groupBy("key").agg(
        F.count("*").alias("n_turns"), F.coalesce(F.sum(F.length("learned_text")), F.lit(0)).alias("loss_chars"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    return sizes.join(sums.withColumnRenamed("key", "k"), F.col("key").eqNullSafe(F.col("k"))).select(
        F.col("key").alias("conv_id"), "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source of the documents, in all 120 orders.

    A: under 50 words.  B: words repeat too much.  C: too many capitals.  D: signs
    of markup or code.  E: a copy of an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    seen = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(seen == "", F.array().cast("array<string>")).otherwise(F.split(seen, r"[\x20\x09-\x0D]+"))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "source", F.sha2(text, 256).alias("digest"), (F.size(words) < 50).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 65 * F.size(words)).alias("B"),
        (100 * capitals > 5 * F.length(text)).alias("C"), text.rlike(r"[#$%&*|]").alias("D"),
    )
    marked = filter_audit.later_copies(docs, "doc_id", "digest").join(load(spark, data_dir, "labels"), "doc_id", "left")
    return filter_audit.filter_audit(
        marked, {**{f: F.col(f) for f in "ABCD"}, "E": F.col("is_copy")}, F.coalesce("source", F.lit("")),
        {"good": F.col("quality"), "toxic": F.col("toxic")},
    )

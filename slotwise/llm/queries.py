"""Jobs over the tables of a corpus folder: one table ``<name>.parquet`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import bpe, chat, chat_repair, exact_dedup, mixing, quality_lines, secret_scan, simhash, site_style
from slotwise.llm import top_products as top
from slotwise.llm import toxicity as tox
from slotwise.llm import warc, word_runs
from slotwise.llm.words import ascii_lower, filled
from slotwise.session import new_run_dir

SHINGLE_WORDS, MAX_BITS = 4, 4
FOLDS = 5
VECTOR_SCALE, QUERY_STEP, N_BEST = 256, 50, 5


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The main text of every page."""
    return site_style.main_text(table(spark, corpus_dir, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of those of known forms."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(table(spark, corpus_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), count("random"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them."""
    ids = docs.select("doc_id", bpe.encode(F.col("text"), tokenizer_file()).alias("ids"))
    return ids.withColumn("decoded", bpe.decode(F.col("ids"), tokenizer_file())).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document encoded and decoded."""
    return token_digests(table(spark, corpus_dir, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted from rows of ``conv_id``, ``turn``, ``role`` and ``text``, and
    what can be read back from the transcripts."""
    chats = chat.format_chats(turns.withColumn("parts", chat.text_part(F.col("text"))))
    read = chats.select("conv_id", "transcript", chat.read_turns(F.col("transcript")).alias("turns"),
                        chat.loss_text(F.col("transcript"), F.col("loss_spans")).alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("transcript").cast("long").alias("formatted_chars"))


def repaired_chats(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of conversations from rows of ``conv_id``, ``turn``, ``role``
    and ``text``, with a digest of the repaired turns."""
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return chat_repair.repair_conversations(turns).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(written, 256).alias("repaired_sha256"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    return mixing.mix_sources(table(spark, corpus_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_copy_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_copies(table(spark, corpus_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def page_archives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All pages written to archives in the shared folder, and the records read back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(table(spark, corpus_dir, "pages"), path)
    return warc.read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def line_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    cleaned = quality_lines.clean_lines(table(spark, corpus_dir, "documents"))
    return cleaned.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")])


def held_out(doc_id: Column) -> Column:
    """Whether a document is held out of training, for measuring what was learned."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> tox.ToxicityModel:
    labels = table(spark, corpus_dir, "labels").where(~held_out(F.col("doc_id")))
    return tox.train_toxicity(docs, labels)


def toxic_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """A toxicity score for every document, with the number of offending sentences."""
    docs = table(spark, corpus_dir, "documents")
    model = toxicity_model(spark, docs, corpus_dir)
    return docs.select("doc_id", tox.toxicity(F.col("text"), model).alias("t")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "t.score",
        (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
        F.size("t.sentences").alias("n_toxic_sentences"))


def exact_copy_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The document that stays of each group of equal texts, with every text's digest."""
    docs = table(spark, corpus_dir, "documents").select(
        "doc_id", "text", F.sha2(ascii_lower(filled(F.col("text"))), 256).alias("text_sha256"))
    return exact_dedup.exact_copies(docs, carried=("text_sha256",))


def best_products(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The highest inner products of every ``QUERY_STEP``-th vector with all others."""
    vectors = table(spark, corpus_dir, "embeddings").select(
        F.col("vec_id").alias("id"), top.scaled(F.col("embedding"), VECTOR_SCALE).alias("vector"))
    return top.top_products(vectors.where(F.col("id") % QUERY_STEP == 0), vectors, N_BEST)


def word_run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one with the most periods, and
    digests of all runs and of the text without their repeats."""
    def joined(run: Column) -> Column:
        return F.concat_ws(",", *[run[f].cast("string") for f in ("start", "length", "period")])

    # Of runs with as many periods, the one that starts first, then the one with the smaller period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("back"), (-r["period"]).alias("short"),
        r["length"].alias("length"))))
    return word_runs.periodic_runs(docs.select("doc_id", "text")).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.back")).alias("start"), "best.length", (-F.col("best.short")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.short")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(joined(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))

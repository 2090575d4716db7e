"""The text operators applied to whole tables, as jobs of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rollcall.llm import codec, language, near_duplicates as duplicates, packing, personal_data, phrases, quality, quality_model, secret_scan, topk, token_counts as counting

TOKEN_LIMIT = 1024
#: Documents with a lower score count as poor.
GOOD_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = counting.token_counts(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encode_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = codec.encode_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.packed_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    docs = table(spark, data_dir, "documents")
    judged = docs.select("doc_id", quality.verdict(F.col("text"), F.col("lang")).alias("verdict"))
    counts = [F.col(f"verdict.measures.{c}").alias(c)
              for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (judged.select("doc_id", *counts, F.col("verdict.failed_rules").alias("failed_rules"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"),
                    (~base_failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows nearest to every fiftieth vector, by inner product over all rows."""
    return topk.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["by_pattern"])
    counts = [count_kind(base, kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    counts = [count_kind(base, known.kind) for known in secret_scan.KNOWN]
    return found.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return duplicates.near_duplicates(table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language of the documents."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = quality_model.learn(quality_model.learning_sample(docs, labels.where(~held_out)))
    return quality_model.quality_scores(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))

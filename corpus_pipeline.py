"""A corpus from raw documents to packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which
is written and read again as the next stage's ``docs``.  All stages but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rollcall.llm import language, near_duplicates as duplicates, packing, quality, secret_scan
from rollcall.llm.queries import table, tokenizer_file
from rollcall.llm.storage import written


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a letter, with the predicted language as ``lang``.

    A label stays as it is when nothing could be learned about its language.
    Null texts go; repeated rows stay, each with its own prediction.  An empty
    table stays empty.
    """
    model = language.learn(docs)
    # Columns travel under names of their own: the prediction adds some, too.
    inner = {c: "text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)}
    found = language.identify(docs.select(*[docs[f"`{c}`"].alias(n) for c, n in inner.items()]), model, tuple(inner.values()))
    label = F.col(inner["lang"])
    unlearned = F.when(~label.isin(model.langs if model else []), label)
    lang = F.coalesce(unlearned, F.nullif("lang_pred", F.lit(language.UNKNOWN)))
    return found.where(language.has_letter(F.col("text"))).select(
        *[(lang if c == "lang" else F.col(n)).alias(c) for c, n in inner.items()])


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break no quality rule.

    Null and empty texts have too few words and go; repeated rows share their
    verdict.  An empty table stays empty.
    """
    return quality.kept(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate class.

    Null texts count as empty ones, which are copies of each other.  Rows that
    repeat an id and its text leave one.  An empty table stays empty.
    """
    classes = duplicates.near_duplicates(docs)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("_first"))
    # Rows that repeat an id and its text are copies as well.
    return (docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
            .dropDuplicates(["doc_id", "text"]).select(*docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark.

    Null texts stay null and every row stays, repeated ones too.  An empty
    table stays empty.
    """
    spans = "_spans_of_secrets"
    found = secret_scan.find_secrets(docs, name=spans)
    return (found.withColumn("text", secret_scan.redacted(F.col("text"), F.col(spans)))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens.

    A null text is an empty document; repeated rows are packed each; an empty
    table gives no pieces.
    """
    return packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)

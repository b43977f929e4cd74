"""Preprocess raw documents into packed training sequences.

The pipeline filters out toxic and unknown-language documents, removes near duplicates, replaces
PII, and packs the remaining text into sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. Its output is
materialized to Parquet, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from curbhouse.llm import language, near_duplicates, packing, pii, toxicity
from curbhouse.llm.inputs import (
    WORD_TOKENIZER,
    read_documents,
    read_labels,
    get_surrogate_secret,
    tokenizer_path,
)
from curbhouse.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents classified as toxic.

    Null and empty texts are kept. Nothing is dropped if the labels lack toxic or clean examples.
    """
    model = toxicity.fit_toxicity_model(docs, read_labels(spark, sf_dir))
    return toxicity.filter_non_toxic(docs, model)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the declared languages and drop documents that match none.

    Null texts and texts without letters are dropped. A null ``lang`` does not exclude a document
    and is left null.
    """
    return language.filter_known_languages(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near copies, keeping the lowest id in each cluster."""
    return near_duplicates.deduplicate_documents(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the text with surrogates and recompute ``n_chars``. No rows are dropped."""
    pseudonymized_df = pii.replace_personal_data(
        docs, get_surrogate_secret(spark), card_likes=True
    )
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each segment's token ids and boundary record.

    A null or empty text produces only the end-of-document token.
    """
    return packing.with_checksums(
        packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a corpus directory.

    Texts are read in full and extra columns are preserved until packing. Empty input produces
    empty output.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Job entry points for the corpus operators. Each takes a Spark session and a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, octet_length, sha2, size

from curbhouse.functions.records import named
from curbhouse.llm import (
    fingerprints,
    language,
    near_duplicates,
    packing,
    pii,
    sentence_pieces,
    sharding,
    token_counts,
    top_k,
    toxicity,
)
from curbhouse.llm.inputs import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_documents,
    read_embeddings,
    read_labels,
    get_surrogate_secret,
    tokenizer_path,
)
from curbhouse.llm.training import assign_fold
from curbhouse.sources.store import Store


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbors of each embedding whose id is a multiple of ``query_every``."""
    vectors = top_k.quantize(read_embeddings(spark, source))
    return top_k.top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.find_duplicate_clusters(read_documents(spark, source))


def sentence_piece_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return hashes of the token ids and decoded text."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizers)
    encoded = sentence_pieces.encode(read_documents(spark, source), model_path)
    return sentence_pieces.decode(encoded, model_path).select(
        "doc_id",
        *named(
            n_tokens=size("ids").cast("long"),
            ids_sha256=sha2(array_join(col("ids").cast("array<string>"), ","), 256),
            decoded_sha256=sha2("text", 256),
        ),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return the boundary records with their checksums."""
    pieces = packing.pack_documents(
        read_documents(spark, source), tokenizer_path(WORD_TOKENIZER, tokenizers)
    )
    return packing.with_checksums(pieces).drop("tokens")


def unigram_token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizers)
    counts = token_counts.with_token_counts(read_documents(spark, source), model_path)
    return counts.select("doc_id", "n_tokens")


def sharded_documents(
    spark: SparkSession, source: str, target: str | None = None, shard_count: int = 64
) -> DataFrame:
    """Publish the documents partitioned by shard, then read back their shard assignments."""
    sharded = sharding.with_shards(
        read_documents(spark, source), sharding.shard_names(shard_count)
    )
    published = sharding.write_shards(sharded, Store.at(spark, target)).read(
        sharding.SHARDED_TABLE
    )
    return published.select(
        "doc_id", "shard", "slot", octet_length("text").alias("text_bytes")
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the corpus."""
    documents = read_documents(spark, source).withColumn(
        "held_out", assign_fold(4) == 2
    )
    model = language.fit_language_model(documents.filter(~col("held_out")))
    predictions = language.with_language(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute a fingerprint for every document, independent of paragraph order."""
    fingerprinted = fingerprints.with_fingerprints(read_documents(spark, source))
    return fingerprinted.select("doc_id", "fingerprint")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's toxicity with a model trained on 80% of the labels."""
    documents = read_documents(spark, source)
    is_held_out = assign_fold(5) == 0
    model = toxicity.fit_toxicity_model(
        documents, read_labels(spark, source).filter(~is_held_out)
    )
    scored = toxicity.with_toxicity(documents, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def pseudonymized_documents(
    spark: SparkSession, source: str, key: str | None = None
) -> DataFrame:
    """Replace the PII in every document with surrogates and report the kinds replaced."""
    documents = read_documents(spark, source).select("doc_id", "text")
    key = key or get_surrogate_secret(spark)
    pseudonymized = pii.replace_personal_data(
        documents, key, report_as="kinds", card_likes=True
    )
    return pseudonymized.withColumn("n_replaced", size("kinds"))

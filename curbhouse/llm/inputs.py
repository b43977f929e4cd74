"""Inputs for the built-in jobs: corpus tables, tokenizer files and the surrogate secret."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from curbhouse.sources.folders import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.curbhouse.surrogates.secret"
DEMO_KEY = "for trials only"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(corpus_dir, "documents"))


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels table: ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents."""
    return spark.read.parquet(table_path(corpus_dir, "labels"))


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(corpus_dir, "embeddings"))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file. Executors receive its content by broadcast.
    """
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret, or warn and fall back to a public demo key."""
    secret = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret:
        warning = "%s is not set, so anyone can test a guess against the surrogates"
        logging.getLogger(__name__).warning(warning, SURROGATE_KEY_SETTING)
    return secret or DEMO_KEY

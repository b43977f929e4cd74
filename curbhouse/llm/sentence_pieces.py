"""SentencePiece encoding and decoding. Encoding uses a lookup table of deduplicated chunks.

Pieces never cross a word-boundary marker, so a text's token ids are the concatenated ids of its
marked words. Each distinct marked word is tokenized once per corpus, on the shard it hashes to,
and its ids are joined back to the texts by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from curbhouse.llm.blocks import BlockSizes, store_in_blocks
from curbhouse.llm.messages import KeyCounts
from curbhouse.llm.piece_model import PieceModel
from curbhouse.llm.words import EncodedWords
from curbhouse.llm.workers import ship_library, text_or_empty


def encode(
    documents: DataFrame, model_path: str, sizes: BlockSizes = BlockSizes()
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, matching SentencePiece without BOS or EOS.

    Null or empty texts produce no ids, and long texts are never truncated. Duplicate rows and null
    document ids are kept. If the model's pieces can cross markers, each text is a single chunk.
    """
    model = documents.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))

    def split_into_chunks(texts: pa.Array) -> tuple[EncodedWords, KeyCounts]:
        chunks = model.value.chunks(texts)
        return chunks, KeyCounts(
            chunks.distinct, np.ones(len(chunks.distinct), np.int8)
        )

    def tokenize_chunks(chunks: KeyCounts) -> pa.Array:
        return model.value.segment(chunks.distinct)

    def join_by_position(
        batch: pa.RecordBatch, chunks: EncodedWords, ids: pa.Array
    ) -> pa.Table:
        return pa.table({"doc_id": batch["doc_id"], "ids": chunks.spell_out(ids)})

    texts = documents.select("doc_id", text_or_empty())
    blocks = store_in_blocks(texts, sizes, lambda texts: model.value.normalize(texts))
    schema = StructType([texts.schema["doc_id"]]).add("ids", ArrayType(IntegerType()))
    return blocks.look_up(
        split_into_chunks, tokenize_chunks, join_by_position, schema.toNullable()
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column. Null ids are ignored."""
    ship_library(encoded.sparkSession)
    model = encoded.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = model.value.processor.decode
        for batch in batches:
            id_lists = (
                ids.values.drop_null() if ids.is_valid else [] for ids in batch["ids"]
            )
            texts = [decode_ids(ids.to_numpy()) if len(ids) else "" for ids in id_lists]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    df = encoded.drop("text")
    return df.mapInArrow(
        decode_batches, StructType(list(df.schema)).add("text", "string")
    )

"""Pack tokenized documents into training sequences by concatenating and chunking.

All documents form one token stream, split every ``sequence_length`` tokens, so only the last
sequence needs padding. The first pass records each document's offset within its partition. Prefix
sums of the partition totals convert that to a global offset, and the second pass splits documents
at sequence boundaries. Token data is never shuffled.

Token ids are stored in ``tokens`` as little-endian uint32, the format a data loader memory-maps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.types import StructType

from curbhouse.functions.numbers import integer_divide
from curbhouse.functions.records import named, make_struct
from curbhouse.llm.arrays import string_array
from curbhouse.llm.word_tokenizer import WordTokenizer
from curbhouse.llm.workers import ship_library, slices, text_or_empty, text_sizes
from curbhouse.scratch import materialize

SEQUENCE_LENGTH = 2048
END_ID = 1
ID_BYTES = 4


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    A segment's ``tokens`` holds ``length`` of the document's ``doc_tokens`` ids, from index
    ``start``. It is placed at ``offset`` in sequence ``sequence_id``. Documents are packed in input
    partition and row order, so sort or shuffle them first to control the order.

    Every row is a document, including duplicates and rows with a null id. Each ends with
    ``eos_id``, the only token for a null or empty text. Long texts span multiple sequences.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenized = materialize(_tokenize_in_partitions(documents, tokenizer_path, eos_id))

    # One row per partition keeps both the unpartitioned window and the broadcast small.
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    running_total = F.sum("total").over(Window.orderBy("part"))
    partition_offsets = totals.select(
        "part", (running_total - col("total")).alias("base")
    )

    doc_start = col("base") + col("within_part")
    # Taking the length of tokens here makes Spark fetch them once per document, not per segment.
    doc_end = doc_start + integer_divide(F.length("tokens"), ID_BYTES)
    sequence_ids = sequence(
        *(integer_divide(pos, sequence_length) for pos in (doc_start, doc_end - 1))
    )
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    segment_end = least(doc_end, sequence_start + sequence_length)
    start = segment_start - doc_start
    length = segment_end - segment_start
    return (
        tokenized.join(broadcast(partition_offsets), "part")
        .withColumn("sequence_id", explode_outer(sequence_ids))
        .select(
            "doc_id",
            *named(start=start, length=length),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            substring("tokens", ID_BYTES * start + 1, ID_BYTES * length).alias(
                "tokens"
            ),
        )
    )


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so readers can verify each segment's token ids."""
    return segments.select(
        "doc_id",
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``tokens`` and ``boundaries`` for attention masks."""
    boundary = struct("offset", "length", "doc_id", "start")
    sorted_segments = sort_array(
        collect_list(make_struct(boundary=boundary, tokens=col("tokens")))
    )
    tokens = aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded = call_function("rpad", tokens, lit(ID_BYTES * sequence_length), padding)
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select("sequence_id", *named(tokens=padded, boundaries=col("pieces.boundary")))
    )


def _tokenize_in_partitions(
    documents: DataFrame, tokenizer_path: str, eos_id: int
) -> DataFrame:
    """Return each document's token ids, partition id and token offset within the partition."""
    ship_library(documents.sparkSession)
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        WordTokenizer.load(tokenizer_path)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            for rows in map(batch.__getitem__, slices(text_sizes(batch["text"]))):
                ids = tokenizer.value.encode(rows["text"])
                lengths = ids.value_lengths().to_numpy().astype(np.int64) + 1
                stream = np.insert(
                    ids.values.to_numpy(), ids.offsets.to_numpy()[1:], eos_id
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "tokens": string_array(ID_BYTES * lengths, stream).view(
                            pa.binary()
                        ),
                        "doc_tokens": lengths,
                        "part": np.full(len(lengths), partition_id),
                        "within_part": token_offset + np.cumsum(lengths) - lengths,
                    }
                )
                token_offset += lengths.sum()

    texts = documents.select("doc_id", text_or_empty())
    new_fields = StructType.fromDDL(
        "tokens binary, doc_tokens long, part long, within_part long"
    )
    return texts.mapInArrow(
        tokenize, StructType([texts.schema["doc_id"], *new_fields]).toNullable()
    )

"""Join every word or shingle to a corpus-wide lookup table without exploding them into rows.

Texts are stored in blocks of a few megabytes, and keys are hash-partitioned into as many shards.
Each block sends its distinct keys as one packed request row per shard. The shards respond to all
blocks, and each block matches the responses to its keys by position, so the text is never shuffled.

With very many blocks, the request rows would become tiny and a hot key would overload its shard.
Each block or shard therefore exchanges rows with at most about ``fan_out`` peers. If there are more
shards than that, intermediate relays merge and forward the requests of a group of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbhouse.llm import messages
from curbhouse.llm.arrays import mix64
from curbhouse.llm.messages import MESSAGE_SCHEMA, KeyCounts
from curbhouse.llm.workers import ship_library, text_sizes
from curbhouse.scratch import materialize_in_buckets

Parsed = TypeVar("Parsed")


@dataclass(frozen=True)
class BlockSizes:
    """Tuning options that do not affect results. A task needs about 15x ``text_bytes`` of memory.

    Each block is a file, so for a very large corpus use the largest blocks that fit worker memory.
    """

    text_bytes: int = 8 << 20
    fan_out: int = 1024


@dataclass(frozen=True)
class Blocks:
    """Materialized ``rows`` with ``block`` ids. Keys take ``steps`` hops of fan-out ``spread``."""

    rows: DataFrame
    row_count: int
    spread: int
    steps: int

    def look_up(
        self,
        parse: Callable[[pa.Array], tuple[Parsed, KeyCounts]],
        resolve: Callable[[KeyCounts], pa.Array],
        finalize: Callable[[pa.RecordBatch, Parsed, pa.Array], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Look up the keys of each block and build output rows from their values.

        ``parse`` parses a block's texts and extracts their distinct keys. ``resolve`` receives each
        key of the corpus once, with its counts summed, and returns its value. ``finalize`` builds
        the output from a block's rows, the parsed data, and the values in key order.
        """
        fan_out = self.spread
        num_groups = self.spread ** (self.steps - 1)

        def build_block_requests(block: pa.Table) -> pa.Table:
            _, keys = parse(block["text"].combine_chunks())
            sender = block["block"][0].as_py()
            group_id = int(mix64(np.uint64([sender]))[0]) % num_groups
            return messages.build_requests(keys, sender, group_id * fan_out, fan_out)

        def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            (batch,) = block.combine_chunks().to_batches()
            parsed, keys = parse(batch["text"])
            values = (
                messages.values(keys, responses, fan_out)
                if len(responses)
                else resolve(keys)
            )
            return finalize(batch, parsed, values)

        requests = (
            self.rows.select("block", "text")
            .groupBy("block")
            .applyInArrow(build_block_requests, MESSAGE_SCHEMA)
        )
        responses = self._answers(requests, resolve, step=1).groupBy("sender")
        return (
            self.rows.groupBy("block")
            .cogroup(responses)
            .applyInArrow(apply_responses, schema)
        )

    def _answers(
        self, requests: DataFrame, resolve: Callable[[KeyCounts], pa.Array], step: int
    ) -> DataFrame:
        """Return the responses to ``requests``, relaying them through any remaining steps.

        Each receiver serves one group of blocks for one hash range. Its id has one digit per step:
        the last ``step`` digits identify the range and the rest identify the group, so each step
        narrows the range and widens the group.
        """
        next_range_count = self.spread ** (step + 1)

        def resolve_requests(incoming: pa.Table) -> pa.Table:
            return messages.build_responses(incoming, resolve)

        def relay_requests(incoming: pa.Table) -> pa.Table:
            relay_id = incoming["receiver"][0].as_py()
            first_receiver = relay_id - relay_id % next_range_count
            return messages.build_requests(
                messages.merged(incoming), relay_id, first_receiver, next_range_count
            )

        def relay_responses(incoming: pa.Table, responses: pa.Table) -> pa.Table:
            return messages.build_responses(
                incoming,
                lambda keys: messages.values(keys, responses, next_range_count),
            )

        by_receiver = requests.groupBy("receiver")
        if step == self.steps:
            return by_receiver.applyInArrow(resolve_requests, MESSAGE_SCHEMA)
        next_responses = self._answers(
            by_receiver.applyInArrow(relay_requests, MESSAGE_SCHEMA), resolve, step + 1
        )
        return by_receiver.cogroup(next_responses.groupBy("sender")).applyInArrow(
            relay_responses, MESSAGE_SCHEMA
        )


def store_in_blocks(
    df: DataFrame,
    sizes: BlockSizes,
    preprocess: Callable[[pa.Array], pa.Array] = lambda texts: texts,
) -> Blocks:
    """Split each partition into blocks and materialize them. ``text`` must be non-null.

    ``preprocess`` transforms the texts before they are written.
    """

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        byte_offset = 0
        for batch in batches:
            texts = preprocess(batch["text"])
            lengths = text_sizes(texts)
            block_ids = (
                first_block_id
                + (byte_offset + np.cumsum(lengths) - lengths) // sizes.text_bytes
            )
            byte_offset += lengths.sum()
            batch = batch.set_column(
                batch.schema.get_field_index("text"), "text", texts
            )
            yield batch.append_column("size", lengths).append_column("block", block_ids)

    ship_library(df.sparkSession)
    schema = StructType(list(df.schema)).add("size", "long").add("block", "long")
    materialized = materialize_in_buckets(
        df.mapInArrow(assign_block_ids, schema.toNullable()), "block"
    )
    row_count, total_bytes = materialized.agg(F.count("*"), F.sum("size")).first()
    num_shards = ceil((total_bytes or 1) / sizes.text_bytes)
    steps = next(steps for steps in count(1) if sizes.fan_out**steps >= num_shards)
    return Blocks(
        materialized.drop("size"), row_count, ceil(num_shards ** (1 / steps)), steps
    )

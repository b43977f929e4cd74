"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.support import create_dataframe

SYLLABLES = {
    "north": "ka ki ku ta ti tu ssa lla nen mä yö".split(),
    "south": "bo be ra ro gi ge zio ne che dell".split(),
    "east": "ча ща ров ски не по да ли ём".split(),
}


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    """Generate sentences of random pseudo-words."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([""] * 7 + ["."])
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "   leading and  double   spaces ",
    " " * 40 + "indented\tline\r\nand the next\n",
    "▁literal▁ ▁▁markers▁",
    "NUL \x00, \x1c separators \x85  　 and ﻿�",
    "é ́ É İstanbul ΟΔΟΣ ß ﬁ J̌",
    "日本語のテキスト 🍩🍩 👩‍👩‍👧 𐍈𐍈",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "It's 1234.5, they'll say: 'twas x_y-z!!",
    "x" * 5000,
    generate_text(Random(1), 30_000),
]

# Also covers a duplicate row, the same text under another id, a null id, and the max and min ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, "the same row twice"),
    (50, "the same row twice"),
    (51, "the same row twice"),
    (None, "a text without an id"),
    (2**63 - 1, "the last id"),
    (-(2**63), "the first id"),
]

# Names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = """
    block shard slot size row row_id key digest text_id component class_id ids tokens start length
    offset part base score predicted rejected lang_pred verdict draw toxic word fingerprint n_tokens
    kind kinds entity pattern new surrogate place rank query_id column""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_dataframe(spark, "doc_id long, text string", list(rows)).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_unigram_model(
    output_dir: Path,
    scores: dict[str, float],
    byte_fallback: bool,
    user_pieces: Sequence[str] = (),
) -> str:
    """Write a SentencePiece model with exactly this vocabulary. It collapses repeated spaces."""
    model = ModelProto()
    piece_types = ModelProto.SentencePiece
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for piece in user_pieces:
        model.pieces.add(piece=piece, type=piece_types.USER_DEFINED)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    (output_dir / "unigram.model").write_bytes(model.SerializeToString())
    return str(output_dir / "unigram.model")

"""SentencePiece model wrapper that splits text into chunks that can be tokenized independently."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from curbhouse.llm.arrays import (
    to_string_list,
    list_array,
    lengths_to_offsets,
    string_array,
    string_bytes,
)
from curbhouse.llm.words import EncodedWords
from curbhouse.llm.workers import slices, text_sizes

MARKER = "▁"


@dataclass
class PieceModel:
    """A serialized ``.model`` file. Normalized text uses spaces in place of whitespace markers."""

    content: bytes

    @classmethod
    def load(cls, path: str) -> PieceModel:
        return cls(Path(path).read_bytes())

    @cached_property
    def spec(self) -> ModelProto:
        return ModelProto.FromString(self.content)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def splits_at_markers(self) -> bool:
        """True if no piece or run of unknown characters can cross a word boundary."""
        pieces = {entry.piece for entry in self.spec.pieces}
        return MARKER in pieces and not any(
            MARKER in piece.lstrip(MARKER) for piece in pieces
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the normalization that the model performs before segmentation."""
        normalize = self.processor.normalize
        normalized = [
            normalize(text).replace(MARKER, " ") for text in to_string_list(texts)
        ]
        return pa.array(normalized, pa.string())

    def chunks(self, normalized: pa.Array) -> EncodedWords:
        """Split texts into words with leading markers, unless pieces can cross word boundaries."""
        lengths, content = string_bytes(normalized)
        text_offsets = lengths_to_offsets(lengths)
        is_start = np.zeros(len(content) + 1, bool)
        if self.splits_at_markers:
            is_marker = content == ord(" ")
            is_start[1:-1] = is_marker[1:] & ~is_marker[:-1]
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        counts = np.diff(np.searchsorted(starts, text_offsets))
        return EncodedWords.of(
            list_array(counts, string_array(np.diff(starts), content))
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk as a list of token ids."""
        encode = self._verbatim_processor.encode
        ids = (
            encode(to_string_list(chunks[span]), num_threads=1)
            for span in slices(text_sizes(chunks))
        )
        return pa.chunked_array(ids, pa.list_(pa.int32())).combine_chunks()

    @cached_property
    def _verbatim_processor(self) -> SentencePieceProcessor:
        """A processor with normalization disabled, since text must not be normalized twice."""
        spec = ModelProto.FromString(self.content)
        spec.normalizer_spec.precompiled_charsmap = b""
        spec.normalizer_spec.add_dummy_prefix = False
        spec.normalizer_spec.remove_extra_whitespaces = False
        return SentencePieceProcessor(model_proto=spec.SerializeToString())

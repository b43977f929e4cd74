"""Sentence-level toxicity scoring with a string-kernel support vector machine (SVM).

Scores are max-pooled from words to sentences and from sentences to documents, so benign text cannot
dilute a toxic word. This is the multiple-instance SVM of Andrews et al., "Support vector machines
for multiple-instance learning" (2002), where the top-scoring word is the sentence's witness.

Labels may apply to single sentences or whole documents. Every sentence in a non-toxic text is a
negative example. In a toxic text, only the few sentences with the most indicative words are
positive. Spark selects the positives and, on each pass, mines hard negatives: the non-toxic words
that the current model scores highest. Kernel landmarks are drawn from both sets.

The kernel is robust to letter insertions and deletions. Non-letter characters within a word are
ignored, and a word spelled out as single letters is merged into one token.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    posexplode,
    split,
    struct,
    xxhash64,
)

from curbhouse.frames.basics import top_per_group
from curbhouse.functions.records import named
from curbhouse.llm.arrays import (
    to_string_list,
    change_mask,
    list_array,
    lengths_to_run_ids,
)
from curbhouse.llm.string_kernel import Landmarks
from curbhouse.llm.training import sample_per_label
from curbhouse.llm.words import WordCache, EncodedWords
from curbhouse.llm.workers import make_text_udf
from curbhouse.scratch import materialize

# Longer tokens are split into multiple words.
MAX_WORD_LENGTH = 64
MIN_SPELLED_OUT_LETTERS = 4

# A sentence on the SVM margin scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0
_SENTENCE_END = r"(?<=[.!?])\s+|\n"
_TOXIC_SENTENCES_PER_TEXT = 3
_CLEAN_WORDS_PER_PASS = 3000


@dataclass
class ToxicityModel:
    """Kernel SVM where a word's margin is ``kernel(word, landmarks) @ coefficients + bias``."""

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        margins = self._remembered_margins(words.distinct).to_numpy()[words.codes]
        max_margins = np.full(len(texts), -np.inf)
        has_words = words.counts > 0
        max_margins[has_words] = np.maximum.reduceat(
            margins, words.offsets[:-1][has_words]
        )
        return pa.array((1 + np.tanh(_SCORE_SLOPE * max_margins / 2)) / 2)

    def margins(self, words: pa.Array) -> pa.Array:
        """Return each word's margin, rounded to be independent of summation order in a batch."""
        sums = [
            rows @ self.coefficients
            for rows in self._kernel.kernel_rows(to_string_list(words))
        ]
        return pa.array((np.concatenate([np.empty(0), *sums]) + self.bias).round(9))

    @cached_property
    def _kernel(self) -> Landmarks:
        return Landmarks(self.landmarks)

    @cached_property
    def _remembered_margins(self) -> WordCache:
        return WordCache(self.margins)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 6000,
    num_landmarks: int = 512,
    num_passes: int = 3,
    cost: float = 3.0,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Up to ``sample_size`` texts are sampled per label and then deduplicated. A document with both
    labels is treated as toxic. If no word separates the classes, the model predicts non-toxic for
    every text.
    """
    spark = documents.sparkSession
    sample = _labelled_sample(documents, labels, sample_size)
    vocabulary = materialize(
        sample.select("toxic", explode(_distinct_words(sample, "text")).alias("word"))
        .groupBy("word")
        .agg(*named(in_toxic=count_if("toxic"), in_clean=count_if(~col("toxic"))))
    )
    indicators = _find_toxic_indicators(sample, vocabulary)
    if not indicators:
        return ToxicityModel([], np.empty(0), -1.0)

    top_indicators = list(indicators)[: num_landmarks // 2]
    positives = indicators | _generate_obfuscations(
        {word: indicators[word] for word in top_indicators}
    )
    model, negatives = (
        ToxicityModel(top_indicators, np.ones(len(top_indicators)), 0.0),
        {},
    )
    negative_landmarks: list[str] = []
    for _ in range(num_passes):
        margin = make_text_udf(spark, model, ToxicityModel.margins, "double")("word")
        clean_words = vocabulary.filter(col("in_clean") > 0).withColumn(
            "margin", margin
        )
        hard_negatives = clean_words.orderBy(desc("margin"), "word").head(
            _CLEAN_WORDS_PER_PASS
        )
        negatives |= {row.word: np.sqrt(row.in_clean) for row in hard_negatives}
        candidates = [
            row.word for row in hard_negatives if row.word not in model.landmarks
        ]
        negative_landmarks += candidates[: num_landmarks // 2 // num_passes]
        kernel = Landmarks(top_indicators + negative_landmarks)
        model = ToxicityModel(kernel.words, *kernel.fit(positives, negatives, cost))
    return model


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0) columns.

    Only ``text`` is read, without truncation, and no rows are dropped. Null or blank text scores 0.
    """
    score = _predict_toxicity(documents, model)
    return documents.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def filter_non_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that :func:`with_toxicity` classifies as non-toxic, unchanged."""
    return documents.filter(_predict_toxicity(documents, model) < 0.5)


def _predict_toxicity(documents: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(documents.sparkSession, model, ToxicityModel.score, "double")(
        "text"
    )


def _labelled_sample(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") > 0).alias("toxic")
    )
    sampled_labels = sample_per_label(
        doc_labels.dropna(), "toxic", "doc_id", sample_size
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return materialize(texts.select("toxic", "text").distinct())


def _find_toxic_indicators(
    sample: DataFrame, vocabulary: DataFrame
) -> dict[str, float]:
    """Map each toxic witness word to the number of texts it is a witness in, most frequent first.

    A word is indicative if the smoothed toxic rate of the texts containing it is more than 45% of
    the way from the base rate to 1. Words that are always outranked by the same top word are
    excluded, which removes the rare words shared by a group of near-duplicates.
    """
    base_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    toxic_rate = (col("in_toxic") + 2 * base_rate) / (
        col("in_toxic") + col("in_clean") + 2
    )
    indicative_words = vocabulary.select("word", toxic_rate.alias("evidence")).filter(
        col("evidence") > base_rate + 0.45 * (1 - base_rate)
    )
    sentences = sample.filter("toxic").select(
        xxhash64("text").alias("text_key"),
        posexplode(split("text", _SENTENCE_END)).alias("sentence_no", "sentence"),
    )
    words = explode(_distinct_words(sentences, "sentence")).alias("word")
    candidates = (
        sentences.select("text_key", "sentence_no", words)
        .join(indicative_words, "word")
        .groupBy("text_key", "sentence_no")
        .agg(F.max(struct("evidence", "word")).alias("witness"))
        .select("text_key", "witness.*")
        .distinct()
    )
    order_by = [desc("evidence"), desc("word")]
    top_word = first("word").over(Window.partitionBy("text_key").orderBy(*order_by))
    witnesses = (
        top_per_group(candidates, ["text_key"], order_by, _TOXIC_SENTENCES_PER_TEXT)
        .withColumn("leader", top_word)
        .groupBy("word")
        .agg(
            count("*").alias("texts"),
            ((F.min("place") == 1) | (F.min("leader") != F.max("leader"))).alias(
                "stands_alone"
            ),
        )
        .filter("stands_alone")
    )
    witness_counts = witnesses.select("word", "texts").collect()
    return dict(sorted(witness_counts, key=lambda row: (-row.texts, row.word)))


def _generate_obfuscations(indicators: dict[str, float]) -> dict[str, float]:
    """Augment the training words with variants that have ``*`` inserted at each inner position."""
    return {
        f"{word[:position]}*{word[position:]}": min(text_count / 8, 2)
        for word, text_count in indicators.items()
        for position in range(1, len(word))
    }


def _distinct_words(df: DataFrame, column: str) -> Column:
    def tokenize(_: None, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        return list_array(words.counts, words.distinct.take(words.codes))

    return array_distinct(
        make_text_udf(df.sparkSession, None, tokenize, "array<string>")(column)
    )


def _words(texts: pa.Array) -> EncodedWords:
    """Tokenize into lowercase, letter-only words. A spelled-out word replaces its first letter."""
    tokens = EncodedWords.split(pc.utf8_lower(texts))
    if pc.utf8_length(tokens.distinct).to_numpy().max(initial=0) > MAX_WORD_LENGTH:
        return _words(
            pc.replace_substring_regex(texts, rf"\S{{{MAX_WORD_LENGTH}}}", r"\0 ")
        )

    letters = pc.replace_substring_regex(tokens.distinct, r"[^\pL\pM]+", "")
    is_single_letter = (pc.utf8_length(letters).to_numpy() == 1)[tokens.codes]
    starts = np.flatnonzero(
        change_mask(is_single_letter, lengths_to_run_ids(tokens.counts))
    )
    ends = np.append(starts, len(is_single_letter))[1:]
    is_spelled_out = is_single_letter[starts] & (
        ends - starts >= MIN_SPELLED_OUT_LETTERS
    )
    codes, spelled_out = tokens.codes.copy(), []
    for start, end in zip(starts[is_spelled_out], ends[is_spelled_out]):
        for chunk_start in range(start, end, MAX_WORD_LENGTH):
            codes[chunk_start] = len(letters) + len(spelled_out)
            chunk = tokens.codes[chunk_start : min(chunk_start + MAX_WORD_LENGTH, end)]
            spelled_out.append("".join(to_string_list(letters.take(chunk))))
    merged = pa.concat_arrays(
        [letters, pa.array(spelled_out, letters.type)]
    ).dictionary_encode()
    return EncodedWords(
        merged.dictionary, merged.indices.to_numpy()[codes], tokens.offsets
    )

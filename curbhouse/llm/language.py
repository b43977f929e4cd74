"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is an L2-normalized TF-IDF vector of character n-grams. Each language is clustered so that
its scripts or styles get separate centroids, and a text is assigned the language of the centroid
with the highest cosine similarity. It is rejected if it is much further from that centroid than
the language's training texts of similar length.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from curbhouse.errors import JobError
from curbhouse.frames.basics import median_per_group
from curbhouse.llm.arrays import to_string_list, code_points
from curbhouse.llm.training import sample_per_label
from curbhouse.llm.workers import ship_library, make_text_udf

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
DIMENSION_BITS = 15
DIMENSIONS = 1 << DIMENSION_BITS

# Limits the size of the broadcast model, which takes 128 KiB per centroid.
MAX_CENTROIDS = 1024

_KMEANS_ITERATIONS = 8
_VECTOR_SCHEMA = "lang string, draw long, ngrams array<int>, weights array<float>"
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": "string",
        "score": "double",
        "rejected": "bool",
        "size_class": "int32",
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier. ``centroids`` has one column per entry in ``languages``.

    ``radii`` holds the cosine distance threshold for rejection, by language and size class.
    The size class of a text is the bit length of its n-gram count.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: dict[str, dict[int, float]] = field(default_factory=dict)

    def judge(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(self._judge_one, to_string_list(texts))), _PREDICTION_TYPE
        )

    def _judge_one(self, text: str) -> tuple[str, float, bool, int]:
        ngrams, counts = _ngram_counts(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0, not len(ngrams), 0
        cosines = _normalized_tfidf(ngrams, counts, self.idf) @ self.centroids.take(
            ngrams, axis=0
        )
        language = self.languages[cosines.argmax()]
        score = min(float(cosines.max()), 1.0)
        size_class = int(counts.sum()).bit_length()
        return (
            language,
            score,
            1 - score >= self._radius(language, size_class),
            size_class,
        )

    def _radius(self, language: str, size_class: int) -> float:
        """Return the rejection radius, extrapolating from the nearest size class if unseen.

        Extrapolation relies on a short text's cosine growing with the square root of its length.
        """
        radii = self.radii.get(language, {size_class: 1.0})
        nearest = min(
            radii, key=lambda candidate: (abs(candidate - size_class), candidate)
        )
        return 1 - (1 - radii[nearest]) * 2 ** min((size_class - nearest) / 2, 0)


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_size: int = 1000,
    min_cosine_ratio: float = 0.4,
) -> LanguageModel:
    """Fit a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Centroids are fitted on at most ``sample_size`` distinct texts per language. Document
    frequencies and rejection radii use all training rows: a text is rejected unless it reaches
    ``min_cosine_ratio`` times the median cosine of similar-length texts in its language.
    """
    ship_library(labelled.sparkSession)
    labelled = labelled.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    if (
        labelled.select("lang").distinct().count() * centroids_per_language
        > MAX_CENTROIDS
    ):
        raise JobError(
            f"These languages would need more than {MAX_CENTROIDS} centroids"
        )
    idf = _inverse_document_frequencies(labelled)
    keyed = labelled.withColumn("draw", xxhash64("text"))
    sampled_keys = sample_per_label(keyed, "lang", "draw", sample_size)
    sample = keyed.join(broadcast(sampled_keys), ["lang", "draw"]).distinct()
    model = LanguageModel(idf, *_fit_centroids(sample, idf, centroids_per_language))

    # Round the scores to limit the size of the histograms used to compute the medians.
    scored = labelled.select("lang", _predict_language(labelled, model)).select(
        "lang", "verdict.*"
    )
    cosines = scored.select("lang", "size_class", F.round("score", 3).alias("cosine"))
    radii: dict[str, dict[int, float]] = {}
    for row in median_per_group(cosines, ["lang", "size_class"], "cosine").collect():
        radii.setdefault(row.lang, {})[row.size_class] = (
            1 - min_cosine_ratio * row.median
        )
    return replace(model, radii=radii)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (``lang_pred``), its cosine ``score`` and a ``rejected`` flag.

    Reads only ``text``, without truncation, and keeps every row. Null texts and texts without
    letters get ``und`` with a score of 0 and are rejected. Ties are broken by language name. A
    model with no languages predicts ``und`` for every text and rejects only those without letters.
    """
    prediction = _predict_language(documents, model)
    new_columns = {
        name: prediction[name] for name in ("lang_pred", "score", "rejected")
    }
    return documents.withColumns(new_columns)


def filter_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that :func:`with_language` does not reject, unchanged."""
    return documents.where(~_predict_language(documents, model)["rejected"])


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    return_type = from_arrow_type(_PREDICTION_TYPE).simpleString()
    predict_udf = make_text_udf(
        documents.sparkSession, model, LanguageModel.judge, return_type
    )
    return predict_udf("text").alias("verdict")


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hashed n-gram.

    Each task accumulates document frequencies in one array, with the document count at the end.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for text in batch["text"]:
                doc_counts[_ngram_counts(text.as_py())[0]] += 1
        nonzero = np.flatnonzero(doc_counts)
        yield pa.record_batch({"ngram": nonzero, "documents": doc_counts[nonzero]})

    partials = labelled.select("text").mapInArrow(
        count_documents, "ngram long, documents long"
    )
    totals = (
        partials.groupBy("ngram").agg(F.sum("documents").alias("documents")).toArrow()
    )
    doc_counts = np.zeros(DIMENSIONS + 1)
    doc_counts[totals["ngram"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, k: int
) -> tuple[list[str], np.ndarray]:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngram_counts = [_ngram_counts(text.as_py()) for text in batch["text"]]
            ngrams = [ngrams.astype(np.int32) for ngrams, _ in ngram_counts]
            weights = [_normalized_tfidf(*pair, idf) for pair in ngram_counts]
            columns = {"ngrams": ngrams, "weights": weights}
            yield pa.record_batch(
                {"lang": batch["lang"], "draw": batch["draw"], **columns}
            )

    def cluster_language(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        vectors = [
            (ngrams.values.to_numpy(), weights.values.to_numpy())
            for ngrams, weights in zip(group["ngrams"], group["weights"])
        ]
        lang_centroids = list(_spherical_k_means(vectors, k).T)
        return pa.table(
            {"lang": group["lang"][: len(lang_centroids)], "centroid": lang_centroids}
        )

    centroid_table = (
        sample.mapInArrow(vectorize, _VECTOR_SCHEMA)
        .groupBy("lang")
        .applyInArrow(cluster_language, "lang string, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        pc.list_flatten(centroid_table["centroid"]).to_numpy().reshape(-1, DIMENSIONS)
    )
    return centroid_table["lang"].to_pylist(), np.ascontiguousarray(centroids.T)


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Return up to ``k`` unit-length centroids as columns, initialized from the first vectors.

    Clusters with less than a quarter of an even share of the vectors are dropped. They likely hold
    mislabelled or mixed-language texts, so their centroids would match texts in other languages.
    """
    labels = np.full(len(vectors), -1)
    labels[:k] = np.arange(min(k, len(vectors)))
    for _ in range(_KMEANS_ITERATIONS):
        sizes = np.bincount(labels[labels >= 0])
        sums = np.zeros((DIMENSIONS, len(sizes)), np.float32)
        for (ngrams, weights), label in zip(vectors, labels):
            if label >= 0:
                sums[ngrams, label] += weights
        sums = sums.compress(4 * k * sizes >= sizes.sum(), axis=1)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=0), np.finfo(np.float32).tiny
        )
        labels = np.array(
            [(weights @ centroids[ngrams]).argmax() for ngrams, weights in vectors]
        )
    return centroids


def _normalized_tfidf(
    ngrams: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(ngrams)
    return weights / np.sqrt(weights @ weights)


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams and their counts, both empty if there are no letters."""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.intp), np.empty(0, np.int64)
    chars = _folded_code_points().take(code_points(f" {text} "))
    is_letter = chars != ord(" ")
    chars = chars[is_letter | np.append(is_letter[1:], True)]

    hashes = np.zeros(len(chars), np.uint32)
    counts = 0
    for length in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[: len(chars) - length] + chars[length:]) * np.uint32(
            0x9E3779B1
        )
        counts += np.bincount(
            hashes >> np.uint32(32 - DIMENSION_BITS), minlength=DIMENSIONS
        )
    ngrams = np.flatnonzero(counts > 0)
    return ngrams, counts.take(ngrams)


@cache
def _folded_code_points() -> np.ndarray:
    """Build a lookup table that lowercases letters and marks and maps the rest to a space."""
    folded = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for character in map(chr, range(0x40000)):
        if unicodedata.category(character)[0] in "LM":
            folded[ord(character)] = ord(character.lower()[0])
    return folded

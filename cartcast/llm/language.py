"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import to_code_points, hash_ngrams, iter_text_slices
from cartcast.llm.examples import SampleLimits, sample_training_data
from cartcast.llm.frames import map_texts, distribute_library, sanitize_utf8
from cartcast.llm.logistic import Ftrl, LinearModel, softmax
from cartcast.llm.sparse import SparseRows

UNDETERMINED_LANGUAGE = "und"
FEATURE_BITS = 17
NGRAM_SIZES = (1, 2, 3)
# Every Nth example of each language is held out from training to calibrate the scores.
CALIBRATION_STRIDE = 5
TEMPERATURE_GRID = np.geomspace(0.02, 50, 201)


def count_ngrams(texts: pa.Array) -> SparseRows:
    code_points = to_code_points(pc.utf8_lower(texts))
    return SparseRows.of_counts(
        [hash_ngrams(code_points, n) for n in NGRAM_SIZES], FEATURE_BITS
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts.with_values(
        (1 + np.log(counts.values)) * idf.take(counts.features.values)
    ).normalised()


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    linear: LinearModel
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely `language` of each text and its calibrated probability as `score`."""
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            logits = self.linear.logits(tf_idf(count_ngrams(texts), self.idf))
            probs[:, 1:] = softmax(logits / self.temperature) * has_letter[:, None]
        predicted = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted, pa.array(probs.max(axis=1))], ["language", "score"]
        )


def compute_idf(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Compute the smoothed IDF of each hashed n-gram over all `docs`. Each task emits at most one count per n-gram."""
    n_features = 1 << FEATURE_BITS

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last entry holds the total document count.
        doc_freq = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch[0]):
                np.add.at(doc_freq, count_ngrams(texts).features.values, 1)
                doc_freq[-1] += len(texts)
        features = np.flatnonzero(doc_freq)
        yield pa.record_batch({"feature": features, "n_docs": doc_freq[features]})

    distribute_library(docs.sparkSession)
    partials = docs.select(sanitize_utf8(text_col).alias("text")).mapInArrow(
        count_docs, "feature long, n_docs long"
    )
    totals = partials.groupBy("feature").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    doc_freq = np.zeros(n_features + 1)
    doc_freq[totals["feature"].to_numpy()] = totals["n_docs"].to_numpy()
    return (1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))).astype(np.float32)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss, or 1 if `logits` is empty.

    Targets are smoothed as in Platt scaling. Otherwise, a perfectly classified holdout set would drive the temperature
    towards zero.
    """
    if not logits.size:
        return 1.0
    n_rows, n_classes = targets.shape
    smoothed = (n_rows * targets + 1) / (n_rows + n_classes)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(
            smoothed * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        )

    return float(min(TEMPERATURE_GRID, key=log_loss))


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    optimiser: Ftrl = Ftrl(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on the documents with a non-null language.

    The IDF is computed over all labelled documents, and the weights are fitted on a sample capped by `limits`.
    A uniform class prior is assumed. Rows with a null ID contribute to the IDF but are not sampled.
    """
    labelled = docs.filter(F.col(lang_col).isNotNull())
    idf = compute_idf(labelled, text_col)
    labels = labelled.select(id_col, F.col(lang_col).cast("string"))
    examples = sample_training_data(
        labelled.select(id_col, text_col),
        labels,
        lambda t: tf_idf(count_ngrams(t), idf),
        limits,
    )

    languages, label_indices = np.unique(examples.labels, return_inverse=True)
    targets = np.eye(len(languages))[label_indices]
    calibration_mask = (targets.cumsum(axis=0) * targets).sum(
        axis=1
    ) % CALIBRATION_STRIDE == 0
    linear = optimiser.fit(
        examples.rows, targets, len(idf), row_weights=1.0 - calibration_mask
    )
    logits = linear.logits(examples.rows.take(np.flatnonzero(calibration_mask)))
    return LanguageModel(
        languages.tolist(),
        idf,
        linear,
        fit_temperature(logits, targets[calibration_mask]),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language as `lang_pred` and its probability as `lang_score`, without a shuffle.

    Texts that are null or contain no letters get "und" with a score of 0, as do all texts if the model has no
    languages. Ties are broken alphabetically.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        docs,
        text_col,
        lambda texts: broadcast_model.value.predict(texts),
        "language string, score double",
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )

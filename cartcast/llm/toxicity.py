"""Toxicity scoring using positive-unlabelled (PU) learning on confirmed toxic documents and unlabelled text.

Moderation labels toxic text but rarely clean text. Unlabelled text is a mixture of both, so the risk on clean text can
be estimated as the risk on unlabelled text minus the toxic class's contribution. Overfitting drives that estimate below
zero; whenever it is negative, its gradient is reversed (Kiryo et al., "Positive-unlabeled learning with non-negative
risk estimator", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    hash_spans,
    find_token_spans,
    to_utf8_bytes,
)
from cartcast.llm.examples import SampleLimits, sample_training_data
from cartcast.llm.frames import map_texts
from cartcast.llm.logistic import LinearModel, sigmoid
from cartcast.llm.sparse import SparseRows

FEATURE_BITS = 20
# Word prefixes of these byte lengths are added as stems, so inflected and compound forms share a weight.
STEM_BYTES = (4, 6)
# Counts are divided by sqrt(word count + PIVOT_WORDS), then rescaled so the factor is 1 for a text of TYPICAL_WORDS.
PIVOT_WORDS = 50
TYPICAL_WORDS = 150
# Cap on one document's contribution to a feature's count during feature selection.
MAX_EVIDENCE = 3
# Log-odds assigned to every text when there are no toxic or no unlabelled training examples.
DEFAULT_LOGIT = -10.0


def word_features(texts: pa.Array) -> SparseRows:
    """Return hashed word and stem counts. Square-root length scaling limits dilution of toxic passages in long texts."""
    text = to_utf8_bytes(pc.utf8_lower(texts))
    starts, sizes = find_token_spans(text)
    hash_arrays = [
        RaggedArray(hash_spans(text.values, starts.values, sizes), starts.offsets)
    ]
    for size in STEM_BYTES:
        long_words = np.flatnonzero(sizes > size)
        stems = (
            hash_spans(
                text.values, starts.values[long_words], np.full(len(long_words), size)
            )
            * GOLDEN_RATIO_64
        )
        hash_arrays.append(
            RaggedArray(stems, np.searchsorted(long_words, starts.offsets))
        )
    counts = SparseRows.of_counts(hash_arrays, FEATURE_BITS)
    scales = np.sqrt(
        (TYPICAL_WORDS + PIVOT_WORDS) / (starts.sizes + PIVOT_WORDS)
    ).astype(np.float32)
    return counts.with_values(counts.values * np.repeat(scales, counts.features.sizes))


@dataclass(frozen=True)
class NonNegativePuLearner:
    """Minimises the non-negative PU risk with sigmoid loss, using Adam.

    The toxic class is weighted by `toxic_weight`; at its true, low prevalence the best model would often flag nothing.
    Only features that recur in toxic text, `min_excess` standard deviations more often than expected, are selected.
    Weights are non-negative, so benign words cannot offset toxic ones. The `l1` penalty is divided by the square root
    of the number of toxic rows.
    """

    toxic_weight: float = 0.5
    min_excess: float = 2.5
    l1: float = 0.001
    steps: int = 300
    rate: float = 0.1

    def fit(self, rows: SparseRows, is_toxic: np.ndarray, prior: float) -> LinearModel:
        weights = np.zeros((1 << FEATURE_BITS, 1), np.float32)
        if is_toxic.all() or not is_toxic.any():
            return LinearModel(weights, np.array([DEFAULT_LOGIT]))
        selected = self._telling_features(rows, is_toxic)
        index_map = np.full(len(weights), -1, np.int32)
        index_map[selected] = np.arange(len(selected))
        rows = rows.renumbered(index_map)

        # The last parameter is the intercept.
        params, moment1, moment2 = np.zeros((3, len(selected) + 1))
        for step in range(1, self.steps + 1):
            logit_grads = self.risk_slopes(
                rows.dot(params[:-1, None])[:, 0] + params[-1], is_toxic, prior
            )
            weight_grads = rows.feature_sums(
                logit_grads, len(selected)
            ) + self.l1 / np.sqrt(is_toxic.sum())
            gradient = np.append(weight_grads, logit_grads.sum())
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.99 * moment2 + 0.01 * gradient**2
            params -= (
                self.rate
                * moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
            )
            params[:-1] = np.maximum(params[:-1], 0)
        weights[selected, 0] = params[:-1]
        return LinearModel(weights, params[-1:])

    def risk_slopes(
        self, logits: np.ndarray, is_toxic: np.ndarray, prior: float
    ) -> np.ndarray:
        """Return the risk gradient for each row's logit, negating the clean-class term when its risk is negative."""
        scores = sigmoid(logits)
        pos_weights = is_toxic / is_toxic.sum()
        neg_weights = (~is_toxic / (~is_toxic).sum() - prior * pos_weights) / (
            1 - prior
        )
        sign = 1 if neg_weights @ scores >= 0 else -1
        return (
            (
                (1 - self.toxic_weight) * sign * neg_weights
                - self.toxic_weight * pos_weights
            )
            * scores
            * (1 - scores)
        )

    def _telling_features(self, rows: SparseRows, is_toxic: np.ndarray) -> np.ndarray:
        features = rows.features.values
        toxic_mask = np.repeat(is_toxic, rows.features.sizes)
        clipped_counts = np.minimum(rows.values, MAX_EVIDENCE)
        totals = np.bincount(features, clipped_counts)
        toxic_totals = np.bincount(
            features[toxic_mask], clipped_counts[toxic_mask], len(totals)
        )
        base_rate = toxic_totals.sum() / max(totals.sum(), 1)
        is_significant = (
            toxic_totals - 1
            > base_rate * totals
            + self.min_excess * np.sqrt(totals * base_rate * (1 - base_rate))
        )
        return np.flatnonzero(
            is_significant
            & (np.bincount(features[toxic_mask], minlength=len(totals)) > 1)
        )


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    limits: SampleLimits = SampleLimits(),
    learner: NonNegativePuLearner = NonNegativePuLearner(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LinearModel:
    """Train with the documents in `toxic_ids` as confirmed positives and all `docs` as the unlabelled set.

    `prior` is the estimated toxic fraction of `docs`. Each set gets half of the sampling budget in `limits`. Rows with
    a null id are excluded from training. With no confirmed positives, the model scores every text close to 0.
    """
    if not 0 <= prior < 1:
        raise ValueError(f"prior must be at least 0 and below 1, got {prior}")
    labels_df = toxic_ids.select(id_col, F.lit(1)).union(docs.select(id_col, F.lit(0)))
    examples = sample_training_data(
        docs.select(id_col, text_col), labels_df, word_features, limits
    )
    return learner.fit(examples.rows, examples.labels == 1, prior)


def with_toxicity_score(
    docs: DataFrame,
    model: LinearModel,
    text_col: str = "text",
    score_col: str = "toxicity",
) -> DataFrame:
    """Add a toxicity score between 0 and 1, where 0.5 or higher is considered toxic.

    Null, empty and wordless texts get the model's minimum score. Requires no shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model_bc.value.logits(word_features(texts))[:, 0]))

    return docs.withColumn(score_col, map_texts(docs, text_col, score, "double"))

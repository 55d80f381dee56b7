"""Document quality scoring using logistic regression on hashed word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import (
    RaggedArray,
    hash_spans,
    hash_ngrams,
    mix64,
    find_token_spans,
    to_utf8_bytes,
)
from cartcast.llm.examples import SampleLimits, sample_training_data
from cartcast.llm.frames import map_texts
from cartcast.llm.logistic import Ftrl, LinearModel, sigmoid
from cartcast.llm.sparse import SparseRows

FEATURE_BITS = 20
NGRAM_SIZES = (1, 2)
# Character class of each byte: 1 for lowercase or non-ASCII, 2 for uppercase, 3 for a digit and 0 otherwise.
BYTE_SHAPES = np.array(
    [
        1 if c > "\x7f" or c.islower() else 2 if c.isupper() else 3 * c.isdigit()
        for c in map(chr, range(256))
    ],
    np.uint8,
)
SHAPE_HASHES = mix64(np.arange(1, 33, dtype=np.uint64))


def ngram_features(texts: pa.Array) -> SparseRows:
    """Return L2-normalised counts of hashed word unigrams and bigrams.

    Case is preserved and runs of punctuation count as words, since both help identify low-quality text. Word shape
    features encode the class of each word's first and last character, and whether it repeats the previous word. They
    let the model generalise to words not seen in training.
    """
    text = to_utf8_bytes(texts)
    starts, sizes = find_token_spans(text, punctuation=True)
    word_hashes = hash_spans(text.values, starts.values, sizes)
    is_repeat = np.zeros(len(word_hashes) + 1, np.uint8)
    is_repeat[1:-1] = word_hashes[1:] == word_hashes[:-1]
    is_repeat[starts.offsets] = 0
    first_class, last_class = (
        BYTE_SHAPES.take(text.values[pos])
        for pos in (starts.values, starts.values + sizes - 1)
    )
    shape_hashes = SHAPE_HASHES.take(
        is_repeat[:-1] << 4 | first_class << 2 | last_class
    )
    ngrams = [
        hash_ngrams(RaggedArray(hashes, starts.offsets), n)
        for hashes in (word_hashes, shape_hashes)
        for n in NGRAM_SIZES
    ]
    return SparseRows.of_counts(ngrams, FEATURE_BITS).normalised()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    learner: Ftrl = Ftrl(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> LinearModel:
    """Train on a sample, capped by `limits`, of the documents that `labels` marks as good (1) or bad (0).

    Both classes are sampled equally and reweighted to their true proportions, so scores are probabilities. Rows with
    a null id or label are excluded from training. With no training examples, the model scores every text 0.5.
    """
    labels_df = labels.select(id_col, F.col(label_col).cast("int"))
    examples = sample_training_data(
        docs.select(id_col, text_col), labels_df, ngram_features, limits
    )
    targets = (examples.labels == 1).astype(float)[:, None]
    return learner.fit(
        examples.rows, targets, 1 << FEATURE_BITS, examples.balancing_weights()
    )


def with_quality_score(
    docs: DataFrame,
    model: LinearModel,
    text_col: str = "text",
    score_col: str = "quality",
) -> DataFrame:
    """Add the probability that each text is high quality, using one sparse dot product per document and no shuffle.

    Null and empty texts have no features, so their score depends only on the intercept.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model_bc.value.logits(ngram_features(texts))[:, 0]))

    return docs.withColumn(score_col, map_texts(docs, text_col, score, "double"))

"""Tests for the toxicity, quality and language classifiers, evaluated on held-out documents."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartcast.llm import jobs
from cartcast.llm.arrays import RaggedArray
from cartcast.llm.examples import SampleLimits, sample_training_data
from cartcast.llm.language import (
    fit_temperature,
    fit_language_model,
    compute_idf,
    count_ngrams,
    with_language,
)
from cartcast.llm.logistic import Ftrl, sigmoid, softmax
from cartcast.llm.quality import fit_quality_model, with_quality_score
from cartcast.llm.sparse import SparseRows
from cartcast.llm.toxicity import (
    NonNegativePuLearner,
    fit_toxicity_model,
    with_toxicity_score,
    word_features,
)
from tests.compare import assert_tables_equal, create_df
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    insulting,
    prose,
    with_clashing_columns,
)

LANGUAGE_DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def junk(rng, n_words):
    words = prose(rng, n_words).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * n_words)]
    )


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    dense = rng.random((30, 6)) * (rng.random((30, 6)) < 0.5)
    labels = dense[:, 0] > dense[:, 1]
    sparse = SparseRows(
        RaggedArray.of_sizes(dense.nonzero()[1], (dense > 0).sum(axis=1)),
        dense[dense > 0],
    )
    learner = Ftrl(rate=0.5, smoothing=1.0, l1=0.8, l2=0.2, epochs=1, min_updates=0)

    z, n = [0.0] * 7, [0.0] * 7

    def get_weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.8
            else (math.copysign(0.8, z[i]) - z[i]) / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
        )

    for row in np.random.default_rng(learner.seed).permutation(30):
        x = [*dense[row], 1.0]
        w = [get_weight(i) for i in range(7)]
        error = 1 / (1 + math.exp(-np.dot(x, w))) - labels[row]
        for i, gradient in enumerate(error * np.array(x)):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * w[i]
            )
            n[i] += gradient**2
    model = learner.fit(sparse, labels[:, None] * 1.0, 6)
    assert [*model.weights[:, 0], *model.intercepts] == pytest.approx(
        [get_weight(i) for i in range(7)]
    )
    assert 0 < np.count_nonzero(model.weights) < 6


@pytest.mark.parametrize(("toxic_logit", "direction"), [(0.5, 1), (6.0, -1)])
def test_clean_risk_gradient_is_prior_corrected_and_reversed_for_negative_risk(
    toxic_logit, direction
):
    logits = np.array([toxic_logit, 1.0, -1.0, -1.5, -0.5])
    is_toxic = np.arange(5) < 2
    prior = 0.35

    def clean_risk(z):
        return (sigmoid(z[2:]).mean() - prior * sigmoid(z[:2]).mean()) / (1 - prior)

    def objective(z):
        return 0.5 * sigmoid(-z[:2]).mean() + 0.5 * direction * clean_risk(z)

    assert np.sign(clean_risk(logits)) == direction
    numerical_gradient = [
        (objective(logits + step) - objective(logits - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert NonNegativePuLearner().risk_slopes(logits, is_toxic, prior) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    assert fit_temperature(
        4 * logits, rng.multinomial(1, softmax(logits))
    ) == pytest.approx(4, rel=0.1)


def test_sampling_respects_limits_and_keeps_rare_labels_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    docs = documents(
        spark,
        [(doc_id, prose(rng, 20)) for doc_id in range(2000)] + [(0, "again")] * 1000,
    )
    labels = docs.selectExpr("doc_id", "int(doc_id >= 1990) AS label")
    sample = sample_training_data(
        docs, labels, word_features, SampleLimits(max_rows=100)
    )
    assert sample.labels.sum() == 10 and 25 < len(sample.labels) <= 100
    assert np.average(
        sample.labels, weights=sample.balancing_weights()
    ) == pytest.approx(10 / 3000)
    capped = sample_training_data(
        docs.repartition(5),
        labels,
        word_features,
        SampleLimits(max_rows=100, max_values=500),
    )
    assert 400 < len(capped.rows.values) <= 500
    assert np.array_equal(
        capped.rows.features.values,
        sample.rows.features.values[: len(capped.rows.values)],
    )


def test_toxicity_model_learns_from_few_positives_without_negative_labels(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, (prose if doc_id % 8 else insulting)(rng, rng.randint(20, 200)))
        for doc_id in range(1600)
    ]
    positives_df = documents(
        spark,
        [*rows[:1200:24], rows[0], (None, None), (10**9, "not among the documents")],
    )
    model = fit_toxicity_model(
        with_clashing_columns(documents(spark, rows[:1200] + EDGE_CASE_ROWS)),
        positives_df,
        prior=1 / 8,
    )

    toxic_suffix_text = " ".join([prose(rng, 4000), *corpora.TOXIC_WORDS * 20])
    test_df = with_clashing_columns(
        documents(
            spark,
            [
                *rows[1200:],
                (0, toxic_suffix_text),
                *EDGE_CASE_ROWS,
                (1, corpora.make_long_text()),
            ],
        )
    )
    scored = with_toxicity_score(test_df, model).toArrow()
    scores = scored["toxicity"].to_numpy()
    assert np.mean((scores[:400] >= 0.5) == (np.arange(400) % 8 == 0)) > 0.99
    assert scores[400] > 0.5 > scores[401:-1].max() and 0 <= scores[-1] <= 1
    assert scores[401] == scores[402] == scores.min() > 0
    corpora.assert_clashing_columns_kept(scored)


def test_quality_model_generalises_to_held_out_documents(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, (prose if doc_id % 5 else junk)(rng, rng.randint(20, 200)))
        for doc_id in range(600)
    ]
    label_rows = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(400)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (-1, 1),
        (-5, 1),
    ]
    labels = with_clashing_columns(
        create_df(spark, "doc_id BIGINT, quality INT", label_rows)
    )
    model = fit_quality_model(
        with_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS)), labels
    )

    test_df = with_clashing_columns(
        documents(spark, [*rows[400:], *EDGE_CASE_ROWS, (1, corpora.make_long_text())])
    )
    scored = with_quality_score(test_df, model).toArrow()
    scores = scored["quality"].to_numpy()
    assert (
        (scores[:200] >= jobs.QUALITY_THRESHOLD) == (np.arange(200) % 5 > 0)
    ).all() and scores[-1] > 0.5
    assert scores[200] == scores[201] == pytest.approx(sigmoid(model.intercepts[0]))
    corpora.assert_clashing_columns_kept(scored)


def test_identifies_languages_and_marks_texts_without_letters_undetermined(spark):
    rng = random.Random(3)
    lang_codes = list(corpora.SYLLABLES)
    rows = [
        (i, prose(rng, rng.randint(5, 60), lang_codes[i % 3]), lang_codes[i % 3])
        for i in range(450)
    ]
    edge_cases = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (-7, "123", "aa"),
        (None, "kalo", "aa"),
    ]
    model = fit_language_model(
        with_clashing_columns(
            create_df(spark, LANGUAGE_DOCS_SCHEMA, rows[:300] + edge_cases)
        )
    )
    assert model.languages == lang_codes and np.mean(model.linear.weights != 0) < 0.01

    mixed_lang_row = (1, f"{prose(rng, 2000, 'bb')} {corpora.make_long_text()}", None)
    test_df = with_clashing_columns(
        create_df(
            spark, LANGUAGE_DOCS_SCHEMA, [*rows[300:], *edge_cases, mixed_lang_row]
        )
    )
    predictions = with_language(test_df, model).toArrow()
    languages = predictions["lang_pred"].to_pylist()
    scores = predictions["lang_score"].to_pylist()
    assert (
        languages[:150] == [lang for *_, lang in rows[300:]]
        and 0.8 < min(scores[:150]) <= max(scores) < 1
    )
    assert languages[150:154] == ["und"] * 4 and scores[150:154] == [0] * 4
    assert languages[-3:] == ["und", "aa", "aa"]
    corpora.assert_clashing_columns_kept(predictions)


def test_idf_counts_duplicate_and_null_documents(spark):
    idf = compute_idf(documents(spark, [(0, "aa"), (0, "aa"), (1, "Ab"), (2, None)]))
    features = count_ngrams(pa.array(["a", "b", "c"])).features.values
    assert idf[features] == pytest.approx(
        [1 + math.log(5 / (1 + doc_freq)) for doc_freq in (3, 1, 0)]
    )


def test_models_trained_on_empty_input_return_default_scores(spark):
    empty_df = create_df(spark, f"{LANGUAGE_DOCS_SCHEMA}, quality INT", [])
    models = (
        fit_toxicity_model(empty_df, empty_df, 0.1),
        fit_quality_model(empty_df, empty_df),
        fit_language_model(empty_df),
    )

    def score_documents(docs):
        return with_language(
            with_quality_score(with_toxicity_score(docs, models[0]), models[1]),
            models[2],
        ).collect()

    (row,) = score_documents(documents(spark, [(1, "some words")]))
    assert (row.toxicity < 0.001, row.quality, row.lang_pred, row.lang_score) == (
        True,
        0.5,
        "und",
        0,
    )
    assert score_documents(empty_df) == []


@pytest.mark.parametrize(
    ("job", "label", "recall"),
    [(jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.97)],
)
def test_per_class_recall_on_held_out_documents(spark, large_shop, job, label, recall):
    pdf = (
        job(spark, large_shop)
        .join(jobs.read_table(spark, large_shop, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        len(pdf) == jobs.read_table(spark, large_shop, "documents").count()
        and pdf.score.between(0, 1).all()
    )
    held_out = pdf[pdf.held_out]
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > recall


def test_language_accuracy_on_held_out_documents(spark, medium_shop):
    docs = jobs.read_table(spark, medium_shop, "documents")
    pdf = (
        jobs.document_languages(spark, medium_shop)
        .join(docs, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (pdf.lang_pred == pdf.lang).mean() > 0.98


@pytest.mark.parametrize(
    "job", [jobs.toxicity_scores, jobs.quality_scores, jobs.document_languages]
)
def test_held_out_labels_do_not_leak_into_scores(spark, small_shop, tmp_path, job):
    id_hash = F.crc32(F.col("doc_id").cast("string"))
    label_updates = {
        name: F.when(id_hash % 5 == 0, 1 - F.col(name)).otherwise(F.col(name))
        for name in ("toxic", "quality")
    }
    doc_updates = {
        "lang": F.when(id_hash % 4 == 2, "xx").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    for name, updates in [("labels", label_updates), ("documents", doc_updates)]:
        jobs.read_table(spark, small_shop, name).withColumns(updates).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_tables_equal(job(spark, str(tmp_path)), job(spark, small_shop))

"""Jobs that rank, evaluate and export the weekly predicted probabilities from an external scorer."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.domain import USER_SKU_KEY, USER_CATE_SHOP_KEY
from cartcast.functions.arithmetic import log_score
from cartcast.jobs.calendar import PREVIOUS_CUTOFF, CURRENT_CUTOFF
from cartcast.operators import (
    bootstrap,
    evaluation,
    labels,
    scores,
    sketches,
    thresholds,
)
from cartcast.operators.category_thresholds import tune_category_thresholds
from cartcast.operators.counts import filter_by_period
from cartcast.operators.decay import DECAYED_COLUMNS
from cartcast.operators.evaluation import F_SCORE_COLUMNS, GRAINS
from cartcast.operators.joins import drop_null_keys
from cartcast.operators.scores import DEFAULT_SCORE_THRESHOLD
from cartcast.periods import Cutoff
from cartcast.plans.datasets import Datasets
from cartcast.plans.forecast import export_tuned_selection
from cartcast.sources.exports import export_scores, export_selection
from cartcast.sources.tables import ShopTables
from cartcast.storage.workspace import new_folder_path


def score_rollup(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Sum a week's predicted probabilities and purchase labels by user, category and shop."""
    tables = ShopTables.in_folder(spark, data_dir)
    label_actions = filter_by_period(tables.actions, cutoff.labels)
    return _cast_to_double(
        scores.aggregate_triple_scores(
            scores.with_purchase_label(
                _get_sku_scores(tables, cutoff), label_actions, tables.products
            )
        ),
        "score",
    )


def rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user-category-shop triple an exact, unique score rank within its week."""
    triples = scores.aggregate_triple_scores(
        ShopTables.in_folder(spark, data_dir).sku_scores, ["cutoff"]
    ).drop("n_rows")
    return _cast_to_double(scores.with_score_rank(triples, ["cutoff"]), "score")


def threshold_grid(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Return a week's candidate thresholds: the scores at 999 evenly spaced ranks."""
    triples = scores.aggregate_triple_scores(
        _get_sku_scores(ShopTables.in_folder(spark, data_dir), cutoff)
    )
    return _cast_to_double(thresholds.threshold_grid(triples), "threshold")


def approx_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the candidate thresholds for each scored week, using a quantile sketch to avoid a sort."""
    triples = scores.aggregate_triple_scores(
        ShopTables.in_folder(spark, data_dir).sku_scores, ["cutoff"]
    )
    return sketches.approximate_threshold_grid(triples, groups=["cutoff"])


def threshold_select(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = CURRENT_CUTOFF,
    threshold: Decimal = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Return the week's forecast: the triples scoring at or above `threshold`."""
    triples = scores.aggregate_triple_scores(
        _get_sku_scores(ShopTables.in_folder(spark, data_dir), cutoff)
    ).drop("n_rows")
    return _cast_to_double(triples.filter(scores.meets_threshold(threshold)), "score")


def match_predictions(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    threshold: Decimal = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Flag whether each predicted triple matches a purchase at the user-category and user-category-shop grains."""
    _, truth = _load_predictions_and_truth(spark, data_dir, cutoff)
    return evaluation.with_hit_flags(
        threshold_select(spark, data_dir, cutoff, threshold), truth
    )


def missed_purchase_reasons(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    threshold: Decimal = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Break down a week's recall loss by cause, separating thresholding from candidate generation."""
    predictions, truth = _load_predictions_and_truth(spark, data_dir, cutoff)
    return evaluation.compute_miss_reasons(
        scores.aggregate_triple_scores(predictions), truth, threshold
    )


def weighted_f_score(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    threshold: Decimal = DEFAULT_SCORE_THRESHOLD,
    distinct_truth: bool = False,
) -> DataFrame:
    """Evaluate a week's forecast at one threshold: precision and recall at both grains, and the weighted F-score."""
    metric_columns = [
        f"{metric}_{grain}"
        for grain in GRAINS
        for metric in ("n", "hits", "precision", "recall")
    ]
    metrics = evaluation.compute_weighted_f_score(
        *_load_predictions_and_truth(spark, data_dir, cutoff),
        threshold,
        distinct_truth=distinct_truth,
    )
    return metrics.select("n_truth", *metric_columns, *F_SCORE_COLUMNS)


def category_f_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    threshold: Decimal = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Evaluate a week's forecast per category to identify where it underperforms."""
    metrics = evaluation.compute_weighted_f_score(
        *_load_predictions_and_truth(spark, data_dir, cutoff), threshold, ["cate"]
    )
    active_categories = metrics.filter(
        "cate IS NOT NULL AND (n_triple > 0 OR n_truth > 0)"
    )
    return active_categories.selectExpr(
        "cate", "n_triple AS n_selected", "n_truth", *F_SCORE_COLUMNS
    )


def recency_baseline_f_score(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    threshold: float = 0.5,
) -> DataFrame:
    """Evaluate the baseline that predicts purchases from recent activity, which a useful model must outperform."""
    datasets = Datasets.in_folder(spark, data_dir)
    baseline = _build_recency_baseline(datasets, cutoff)
    metrics = evaluation.compute_weighted_f_score(
        baseline, datasets.ground_truth(cutoff), threshold
    )
    return metrics.selectExpr("n_triple AS n_selected", "n_truth", *F_SCORE_COLUMNS)


def forecast_gain_interval(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    threshold: Decimal = DEFAULT_SCORE_THRESHOLD,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the external forecast's gain over the recency baseline."""
    predictions, truth = _load_predictions_and_truth(spark, data_dir, cutoff)
    forecasts = (
        predictions,
        _build_recency_baseline(Datasets.in_folder(spark, data_dir), cutoff),
    )
    user_metrics = [
        evaluation.compute_weighted_f_score(forecast, truth, threshold, ["user_id"])
        for forecast in forecasts
    ]
    return bootstrap.bootstrap_gain_interval(*user_metrics, seed=seed)


def user_item_report(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    threshold: Decimal = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Evaluate a week's predicted user-SKU pairs with user-level and item-level precision, recall and F-scores."""
    tables = ShopTables.in_folder(spark, data_dir)
    predictions = _get_sku_scores(tables, cutoff).filter(
        F.col("pred_prob") >= F.lit(threshold)
    )
    purchases = drop_null_keys(
        labels.filter_purchases(filter_by_period(tables.actions, cutoff.labels)),
        USER_SKU_KEY,
    )
    return evaluation.build_user_item_report(predictions, purchases)


def validation_metrics(
    spark: SparkSession, data_dir: str, label_days: int = CURRENT_CUTOFF.label_days
) -> DataFrame:
    """Compute the exact AUC and log loss for each scored week."""
    return evaluation.compute_auc_and_log_loss(
        _load_labelled_predictions(spark, data_dir, label_days), ["cutoff"]
    )


def score_calibration(
    spark: SparkSession, data_dir: str, label_days: int = CURRENT_CUTOFF.label_days
) -> DataFrame:
    """Measure calibration per week, since summing probabilities into scores assumes they are calibrated."""
    return evaluation.compute_calibration(
        _load_labelled_predictions(spark, data_dir, label_days), groups=["cutoff"]
    )


def threshold_curve(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Compute a week's weighted F-score at each of its 999 candidate thresholds."""
    return _cast_to_double(
        thresholds.threshold_curve(
            thresholds.score_levels(
                *_load_predictions_and_truth(spark, data_dir, cutoff)
            )
        ),
        "threshold",
    )


def best_threshold(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Find the threshold that maximises a week's weighted F-score."""
    return _cast_to_double(
        thresholds.best_threshold(
            thresholds.score_levels(
                *_load_predictions_and_truth(spark, data_dir, cutoff)
            )
        ),
        "threshold",
    )


def category_threshold_search(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Jointly tune one threshold per category, since scores are not directly comparable across categories."""
    return _cast_to_double(
        tune_category_thresholds(*_load_predictions_and_truth(spark, data_dir, cutoff)),
        "threshold",
    )


def threshold_backtest(
    spark: SparkSession, data_dir: str, label_days: int = CURRENT_CUTOFF.label_days
) -> DataFrame:
    """Backtest each scored week at the threshold tuned on the previous week, as in production."""
    tables = ShopTables.in_folder(spark, data_dir)
    weekly_purchases = scores.assign_prediction_cutoffs(
        labels.filter_purchases(tables.actions), tables.sku_scores, label_days
    )
    truth = labels.get_purchased_triples(weekly_purchases, tables.products, "cutoff")
    weekly_metrics = thresholds.threshold_backtest(tables.sku_scores, truth, label_days)
    return _cast_to_double(weekly_metrics.drop("n_selected"), "threshold")


def score_export(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = CURRENT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all of a week's triples and log scores to CSV in rank order, and return the exported rows."""
    triples = scores.with_score_rank(
        scores.aggregate_triple_scores(
            _get_sku_scores(ShopTables.in_folder(spark, data_dir), cutoff)
        ).drop("n_rows")
    )
    log_scores = triples.withColumn("log_score", log_score("score"))
    return export_scores(
        log_scores, output_dir or new_folder_path(spark, "export"), "log_score"
    )


def threshold_selection_export(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = CURRENT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the week's triples that meet the threshold tuned on the previous week, and return the exported rows."""
    previous_predictions, truth = _load_predictions_and_truth(
        spark, data_dir, cutoff.shifted(-1)
    )
    current_predictions = _get_sku_scores(ShopTables.in_folder(spark, data_dir), cutoff)
    return export_tuned_selection(
        previous_predictions,
        truth,
        current_predictions,
        output_dir or new_folder_path(spark, "export"),
    )


def top_k_selection_export(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = CURRENT_CUTOFF,
    k: int = scores.SELECTION_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the week's top `k` triples for a fixed-size campaign, and return the exported rows."""
    top_triples = scores.top_k(
        scores.aggregate_triple_scores(
            _get_sku_scores(ShopTables.in_folder(spark, data_dir), cutoff)
        ),
        k,
    )
    return export_selection(top_triples, output_dir or new_folder_path(spark, "export"))


def _get_sku_scores(tables: ShopTables, cutoff: Cutoff) -> DataFrame:
    return scores.get_predictions_for_cutoff(tables.sku_scores, cutoff.day)


def _load_predictions_and_truth(
    spark: SparkSession, data_dir: str, cutoff: Cutoff
) -> tuple[DataFrame, DataFrame]:
    """Load the predictions for a cutoff and the ground-truth purchases in its label window."""
    tables = ShopTables.in_folder(spark, data_dir)
    return _get_sku_scores(tables, cutoff), labels.ground_truth(
        tables.actions, tables.products, cutoff.labels
    )


def _build_recency_baseline(datasets: Datasets, cutoff: Cutoff) -> DataFrame:
    """Build baseline predictions by summing each triple's time-decayed action counts."""
    return datasets.decayed_counts(cutoff).selectExpr(
        *USER_CATE_SHOP_KEY, f"{' + '.join(DECAYED_COLUMNS)} AS pred_prob"
    )


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, label_days: int
) -> DataFrame:
    """Load the predictions for all weeks with their purchase labels."""
    tables = ShopTables.in_folder(spark, data_dir)
    weekly_actions = scores.assign_prediction_cutoffs(
        tables.actions, tables.sku_scores, label_days
    )
    return scores.with_purchase_label(
        tables.sku_scores, weekly_actions, tables.products, ["cutoff"]
    )


def _cast_to_double(df: DataFrame, column: str) -> DataFrame:
    """Cast `column` to double for output only; scores are summed and compared as exact decimals."""
    return df.withColumn(column, F.expr(f"double({column})"))

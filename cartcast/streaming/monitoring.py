"""Monitors a published forecast's F-score as purchases for the forecast week arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.domain import USER_CATE_SHOP_KEY
from cartcast.functions.events import action_date
from cartcast.operators.counts import filter_by_period, sum_exprs
from cartcast.operators.evaluation import (
    F_SCORE_COLUMNS,
    GRAINS,
    with_f_scores,
    with_hit_flags,
)
from cartcast.operators.joins import stack
from cartcast.operators.labels import get_purchased_triples, filter_purchases
from cartcast.periods import Period, date_sql
from cartcast.sources.tables import ShopTables
from cartcast.storage.blocks import BlockKey, BlockStore
from cartcast.storage.files import join_path
from cartcast.storage.merge_table import MergeTable
from cartcast.streaming.live_table import LiveTable

METRIC_COLUMNS = ("n_truth", *F_SCORE_COLUMNS)


class LiveForecastScore(LiveTable):
    """Cumulative F-scores of the triples in `predictions` against the purchases in `week`, as of each midnight.

    The forecast is persisted when `path` is first used, and resumed runs keep evaluating that copy. Each purchase is
    matched against the forecast once, on arrival; the metrics are then refreshed from the stored matches.
    """

    def __init__(
        self, tables: ShopTables, path: str, predictions: DataFrame, week: Period
    ) -> None:
        super().__init__(tables, path, f"matched purchases of {week}")
        self.week = week
        self.figures = MergeTable(
            self.spark, join_path(path, "figures"), self._of_latest_batch
        )
        self.forecast = BlockStore(self.spark, self.path).table(
            BlockKey("forecast", str(week)),
            lambda: predictions.select(*USER_CATE_SHOP_KEY).distinct(),
        )
        count_exprs = [
            f"count(DISTINCT {', '.join(keys)}) AS {grain}"
            for grain, keys in GRAINS.items()
        ]
        self._sizes = self.forecast.selectExpr(*count_exprs).first()

    def relevant(self, actions: DataFrame) -> DataFrame:
        return filter_purchases(filter_by_period(super().relevant(actions), self.week))

    def summarise(self, actions: DataFrame) -> DataFrame:
        actuals = get_purchased_triples(
            actions, self.tables.products, action_date().alias("action_date")
        )
        return with_hit_flags(
            actuals.groupBy("action_date", *USER_CATE_SHOP_KEY).agg(
                F.expr("count(*) AS n_truth")
            ),
            self.forecast,
        )

    def combine(self, aggregates: DataFrame) -> DataFrame:
        hit_exprs = [F.expr(f"max(hit_{grain}) AS hit_{grain}") for grain in GRAINS]
        return aggregates.groupBy("action_date", *USER_CATE_SHOP_KEY).agg(
            *sum_exprs(["n_truth"]), *hit_exprs
        )

    def present(self, state_df: DataFrame) -> DataFrame:
        """Compute cumulative metrics from daily totals. A key counts as a hit from its first purchase date onwards."""
        first_hits = [
            state_df.filter(f"hit_{grain}")
            .groupBy(*keys)
            .agg(F.expr("min(action_date) AS action_date"))
            .selectExpr("action_date", f"1L AS hits_{grain}")
            for grain, keys in GRAINS.items()
        ]
        count_cols = ["n_truth", *[f"hits_{grain}" for grain in GRAINS]]
        initial_counts = self.spark.range(1, numPartitions=1).selectExpr(
            f"{date_sql(self.week.start)} AS action_date",
            *[f"0L AS {col_name}" for col_name in count_cols],
        )
        cumulative_counts = (
            stack(
                [initial_counts, state_df.select("action_date", "n_truth"), *first_hits]
            )
            .groupBy("action_date")
            .agg(*sum_exprs(count_cols))
            .withColumn(
                "ahead",
                F.expr(
                    f"explode(sequence(1, datediff({date_sql(self.week.end)}, action_date)))"
                ),
            )
            .groupBy(F.expr("date_add(action_date, ahead) AS as_of"))
            .agg(*sum_exprs(count_cols))
            .withColumns(
                {
                    f"n_{grain}": F.lit(self._sizes[grain]).cast("long")
                    for grain in GRAINS
                }
            )
        )
        return with_f_scores(cumulative_counts).select("as_of", *METRIC_COLUMNS)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        super().take_in(batch_df, batch_id)
        if self.figures.progress != batch_id:
            self.figures.merge(
                super().read().withColumn("batch_id", F.expr(f"{batch_id}L")),
                batch_id,
                rewrite=True,
            )

    def read(self) -> DataFrame:
        return (
            self.figures.read().drop("batch_id")
            if self.figures.exists
            else super().read()
        )

    @staticmethod
    def _of_latest_batch(metrics: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*METRIC_COLUMNS, "batch_id"), "batch_id").alias(
            "latest"
        )
        return metrics.groupBy("as_of").agg(latest).select("as_of", "latest.*")

"""Features and labels updated incrementally from the log stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.domain import USER_CATE_SHOP_KEY, TYPE_COUNT_COLUMNS
from cartcast.functions.events import action_date
from cartcast.operators.conversion import conversion_ratios
from cartcast.operators.counts import sum_exprs, count_by_type
from cartcast.operators.decay import (
    merge_decayed_counts,
    compute_running_decayed_counts,
)
from cartcast.operators.labels import (
    select_labelled_candidates,
    compute_label_evidence,
    merge_label_evidence,
)
from cartcast.operators.spreading import repartition_by_size
from cartcast.periods import Cutoff, Period, midnight_sql
from cartcast.sources.tables import ShopTables
from cartcast.streaming.live_table import LiveTable


class LiveProductConversion(LiveTable):
    """Action counts and conversion ratios per SKU, over all actions on or after `since`."""

    def __init__(self, tables: ShopTables, path: str, since: date) -> None:
        super().__init__(tables, path, f"product conversion since {since}")
        self.since = since

    def relevant(self, actions: DataFrame) -> DataFrame:
        return (
            super()
            .relevant(actions)
            .filter(f"action_time >= {midnight_sql(self.since)}")
        )

    def summarise(self, actions: DataFrame) -> DataFrame:
        return count_by_type(actions, ["sku_id"]).select(
            "*", *conversion_ratios("product")
        )

    def combine(self, aggregates: DataFrame) -> DataFrame:
        return (
            aggregates.groupBy("sku_id")
            .agg(*sum_exprs(TYPE_COUNT_COLUMNS))
            .select("*", *conversion_ratios("product"))
        )


class LiveCategoryWindows(LiveTable):
    """Action counts per category over sliding windows of `days` days, ending at each midnight."""

    def __init__(self, tables: ShopTables, path: str, days: int = 7) -> None:
        super().__init__(tables, path, f"category counts over {days} days")
        self.days = days

    def summarise(self, actions: DataFrame) -> DataFrame:
        """Count actions per window, pre-aggregating by day to avoid exploding the raw actions."""
        dated = actions.withColumn("action_date", action_date())
        daily_counts = count_by_type(
            dated, ["action_date", "cate"], self.tables.products
        )
        exploded = daily_counts.withColumn(
            "ahead", F.expr(f"explode(sequence(1, {self.days}))")
        )
        return self.combine(
            exploded.withColumn("window_end", F.expr("date_add(action_date, ahead)"))
        )

    def combine(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy("window_end", "cate").agg(
            *sum_exprs(TYPE_COUNT_COLUMNS)
        )


class LiveDecayedCounts(LiveTable):
    """Time-decayed counts per user, category and shop, as of the midnight after each key's latest action."""

    def __init__(self, tables: ShopTables, path: str) -> None:
        super().__init__(tables, path, "decayed counts")

    def summarise(self, actions: DataFrame) -> DataFrame:
        return compute_running_decayed_counts(actions, self.tables.products)

    def combine(self, aggregates: DataFrame) -> DataFrame:
        return merge_decayed_counts(repartition_by_size(aggregates, USER_CATE_SHOP_KEY))


class LiveCandidateLabels(LiveTable):
    """Labelled candidates for several cutoffs. A purchase may arrive before the action that generates its candidate."""

    def __init__(
        self, tables: ShopTables, path: str, cutoffs: Sequence[Cutoff]
    ) -> None:
        super().__init__(tables, path, f"labels for {', '.join(map(str, cutoffs))}")
        self.cutoffs = cutoffs

    def relevant(self, actions: DataFrame) -> DataFrame:
        bounds = [
            day
            for cutoff in self.cutoffs
            for day in (cutoff.candidates.start, cutoff.labels.end)
        ]
        return (
            super()
            .relevant(actions)
            .filter(
                Period(min(bounds), max(bounds)).holds_time() if bounds else "false"
            )
        )

    def summarise(self, actions: DataFrame) -> DataFrame:
        return compute_label_evidence(actions, self.tables.products, self.cutoffs)

    def combine(self, aggregates: DataFrame) -> DataFrame:
        return merge_label_evidence(aggregates)

    def present(self, state_df: DataFrame) -> DataFrame:
        return select_labelled_candidates(state_df)

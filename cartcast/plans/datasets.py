"""Build the feature blocks for a cutoff and join them into the training and scoring tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartcast.concurrency import map_concurrently, run_concurrently
from cartcast.domain import (
    USER_SKU_KEY,
    PRODUCT_ATTRIBUTES,
    REVIEW_COUNT_COLUMNS,
    USER_CATE_SHOP_KEY,
    USER_ATTRIBUTES,
    USER_CATE_KEY,
)
from cartcast.operators import conversion, counts, decay, labels, related, shares
from cartcast.operators.counts import (
    CATEGORY_LOOKBACKS,
    PAIR_LOOKBACKS,
    trailing_columns,
)
from cartcast.operators.dimensions import build_product_dimension, build_user_dimension
from cartcast.operators.joins import (
    skew_aware_left_join_all,
    stack,
    with_product_attributes_or_zero,
)
from cartcast.operators.scores import with_purchase_label
from cartcast.periods import Cutoff, Period
from cartcast.sources.schemas import CSV_COLUMNS
from cartcast.sources.tables import ShopTables
from cartcast.storage.blocks import BlockKey, BlockStore
from cartcast.storage.workspace import Scratch

DateSpec = Cutoff | Period | date

FORECAST_INPUTS = ("actions", "users", "products", "reviews")

# Feature columns that the blocks add to each candidate pair, in output order.
BLOCK_COLUMNS = (
    *trailing_columns("user_sku", PAIR_LOOKBACKS),
    *PRODUCT_ATTRIBUTES,
    *USER_ATTRIBUTES,
    *conversion.conversion_columns("user"),
    *conversion.conversion_columns("product"),
    *REVIEW_COUNT_COLUMNS,
    *conversion.REVIEW_RATE_COLUMNS,
    *trailing_columns("user_cate", CATEGORY_LOOKBACKS, with_base=True),
    *decay.DECAYED_COLUMNS,
)
MODEL_FEATURES = ("user_id", *BLOCK_COLUMNS)
CATEGORICAL_FEATURES = ("user_id", "cate", "shop_id", "brand")
NUMERIC_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in CATEGORICAL_FEATURES
)
EXTRA_FEATURES = (
    *shares.SHARE_COLUMNS,
    *trailing_columns("cate", CATEGORY_LOOKBACKS, with_base=True),
)


class Datasets:
    """Feature blocks and datasets for one set of input tables, materialized on first use and then read from the store.

    Each block is keyed by its dates, parameters and input table versions, so late-arriving actions invalidate only the
    blocks that depend on the action log. If the log is partitioned by day, as its archive is, new partitions do not
    invalidate the blocks of earlier cutoffs.
    """

    def __init__(self, tables: ShopTables, store: BlockStore | None = None) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.store = store or BlockStore(tables.spark)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Datasets:
        """Create an instance for the Parquet tables in `data_dir`, storing blocks in the session's shared directory."""
        return cls(ShopTables.in_folder(spark, data_dir))

    def key(
        self, name: str, dates: DateSpec, input_names: Sequence[str], **parameters: Any
    ) -> BlockKey:
        """Return the cache key for a block derived from the tables in `input_names`, up to the end of `dates`."""
        period = dates.labels if isinstance(dates, Cutoff) else dates
        end = period.end if isinstance(period, Period) else period
        return BlockKey(
            name,
            str(dates),
            {
                **parameters,
                "inputs": [self.tables.version(t, end) for t in input_names],
            },
        )

    def source(self, name: str) -> DataFrame:
        """Read an input table. CSV is converted to Parquet once to enable column pruning and predicate pushdown."""
        if self.tables.file_format == "parquet":
            return self.tables.read(name)
        return self.store.table(
            self.key(f"typed_{name}", date.max, [name]), lambda: self.tables.read(name)
        )

    def _block(
        self,
        name: str,
        dates: DateSpec,
        input_names: Sequence[str],
        build: Callable[..., DataFrame],
        **parameters: Any,
    ) -> DataFrame:
        """Return the stored block, calling `build` with the tables in `input_names` on a cache miss."""
        return self.store.table(
            self.key(name, dates, input_names, **parameters),
            lambda: build(*map(self.source, input_names)),
        )

    def action_window(self, period: Period) -> DataFrame:
        def build(actions: DataFrame) -> DataFrame:
            return counts.filter_by_period(actions, period).select(
                *CSV_COLUMNS["actions"].names
            )

        return self._block("action_window", period, ["actions"], build)

    def user_sku_counts(self, period: Period) -> DataFrame:
        def build(actions: DataFrame) -> DataFrame:
            return counts.count_by_type(
                counts.filter_by_period(actions, period), USER_SKU_KEY
            )

        return self._block("user_sku_counts", period, ["actions"], build)

    def user_sku_trailing(
        self, cutoff: Cutoff, lookbacks: Sequence[int] = PAIR_LOOKBACKS
    ) -> DataFrame:
        def build(actions: DataFrame) -> DataFrame:
            return counts.compute_trailing_counts(
                actions, USER_SKU_KEY, cutoff.day, lookbacks, "user_sku"
            )

        return self._block(
            "user_sku_trailing", cutoff.day, ["actions"], build, lookbacks=lookbacks
        )

    def category_trailing(
        self, cutoff: Cutoff, lookbacks: Sequence[int] = CATEGORY_LOOKBACKS
    ) -> DataFrame:
        return self._by_category(
            "category_trailing", ["cate"], "cate", cutoff.features, lookbacks
        )

    def user_category_trailing(
        self, cutoff: Cutoff, lookbacks: Sequence[int] = CATEGORY_LOOKBACKS
    ) -> DataFrame:
        return self._by_category(
            "user_category_trailing",
            USER_CATE_KEY,
            "user_cate",
            cutoff.features,
            lookbacks,
        )

    def _by_category(
        self,
        name: str,
        keys: Sequence[str],
        prefix: str,
        base_period: Period,
        lookbacks: Sequence[int],
    ) -> DataFrame:
        def build(actions: DataFrame, products: DataFrame) -> DataFrame:
            return counts.compute_trailing_counts(
                actions,
                keys,
                base_period.end,
                lookbacks,
                prefix,
                base_period.days,
                products,
            )

        return self._block(
            name, base_period, ["actions", "products"], build, lookbacks=lookbacks
        )

    def decayed_counts(self, cutoff: Cutoff) -> DataFrame:
        return self._over_period(
            decay.decayed_counts, cutoff.features, "actions", "products"
        )

    def user_conversion(self, cutoff: Cutoff) -> DataFrame:
        return self._over_period(conversion.user_conversion, cutoff.history, "actions")

    def product_conversion(self, cutoff: Cutoff) -> DataFrame:
        return self._over_period(
            conversion.product_conversion, cutoff.history, "actions"
        )

    def review_rates(self, cutoff: Cutoff) -> DataFrame:
        return self._over_period(conversion.review_rates, cutoff.features, "reviews")

    def pair_activity(self, cutoff: Cutoff) -> DataFrame:
        return self._over_period(shares.pair_activity, cutoff.features, "actions")

    def share_of_user(self, cutoff: Cutoff) -> DataFrame:
        return self._from_activity(shares.share_of_user, cutoff)

    def share_of_product(self, cutoff: Cutoff) -> DataFrame:
        return self._from_activity(shares.share_of_product, cutoff)

    def _from_activity(
        self, operator: Callable[[DataFrame], DataFrame], cutoff: Cutoff
    ) -> DataFrame:
        key = self.key(operator.__name__, cutoff.features, ["actions"])
        return self.store.table(key, lambda: operator(self.pair_activity(cutoff)))

    def _over_period(
        self, operator: Callable[..., DataFrame], period: Period, *input_names: str
    ) -> DataFrame:
        """Return the block named after `operator`, which takes the tables in `input_names` followed by `period`."""
        return self._block(
            operator.__name__,
            period,
            input_names,
            lambda *tables: operator(*tables, period),
        )

    def candidates(self, cutoff: Cutoff) -> DataFrame:
        def build(actions: DataFrame) -> DataFrame:
            return labels.candidates(actions, cutoff)

        return self._block("candidates", cutoff.candidates, ["actions"], build)

    def labelled_candidates(self, cutoff: Cutoff) -> DataFrame:
        def build(actions: DataFrame, products: DataFrame) -> DataFrame:
            return labels.labelled_candidates(actions, products, cutoff)

        input_names = ["actions", "products"]
        return self._block(
            "labelled_candidates",
            cutoff.labels,
            input_names,
            build,
            lookback=cutoff.candidate_days,
        )

    def labelled_with_products(self, cutoff: Cutoff) -> DataFrame:
        """Return labelled candidates with product attributes (0 if unknown), materialized for repeated reads."""

        def build() -> DataFrame:
            return with_product_attributes_or_zero(
                self.labelled_candidates(cutoff), self.source("products")
            )

        return self.store.table(
            self.key("labelled_with_products", cutoff, ["actions", "products"]), build
        )

    def candidate_share_features(self, cutoff: Cutoff) -> DataFrame:
        def build() -> DataFrame:
            steps = [self.labelled_candidates, self.pair_activity]
            pairs, activity = map_concurrently(
                self.spark, lambda step: step(cutoff), steps
            )
            return shares.with_share_features(pairs, activity, self.source("products"))

        return self.store.table(
            self.key("candidate_share_features", cutoff, ["actions", "products"]), build
        )

    def sku_neighbours(
        self, cutoff: Cutoff, k: int = related.NUM_NEIGHBOURS
    ) -> DataFrame:
        def build(actions: DataFrame, products: DataFrame) -> DataFrame:
            return related.find_top_neighbours(
                counts.filter_by_period(actions, cutoff.features), products, scratch, k
            )

        with Scratch(self.spark) as scratch:
            return self._block(
                "sku_neighbours", cutoff.features, ["actions", "products"], build, k=k
            )

    def related_candidates(
        self, cutoff: Cutoff, k: int = related.NUM_NEIGHBOURS
    ) -> DataFrame:
        """Return labelled pairs for the neighbours of each candidate's SKU, excluding existing candidates."""

        def build() -> DataFrame:
            base_candidates, neighbours = run_concurrently(
                self.spark,
                lambda: self.labelled_candidates(cutoff),
                lambda: self.sku_neighbours(cutoff, k),
            )
            label_actions = counts.filter_by_period(
                self.source("actions"), cutoff.labels
            )
            return with_purchase_label(
                related.related_candidates(base_candidates, neighbours),
                label_actions,
                self.source("products"),
            )

        return self.store.table(
            self.key("related_candidates", cutoff, ["actions", "products"], k=k), build
        )

    def ground_truth(self, cutoff: Cutoff) -> DataFrame:
        """Return the purchases in the cutoff's label window. They are cheap to compute, so they are not stored."""
        return labels.ground_truth(
            self.source("actions"), self.source("products"), cutoff.labels
        )

    def training_set(self, cutoff: Cutoff) -> DataFrame:
        """Return one row per candidate pair with its label and all features. Nulls become 0; infinities are kept."""
        return self._data_set("training_set", self.labelled_candidates, cutoff)

    def scoring_set(self, cutoff: Cutoff) -> DataFrame:
        """Return unlabelled candidates with the training set's features, using only data dated before the cutoff."""
        return self._data_set("scoring_set", self.candidates, cutoff)

    def extended_training_set(self, cutoff: Cutoff) -> DataFrame:
        """Return the training set plus the share and category features, which the standard model does not use."""

        def build() -> DataFrame:
            steps = [
                self.training_set,
                self.candidate_share_features,
                self.category_trailing,
            ]
            training, pair_shares, category_counts = map_concurrently(
                self.spark, lambda step: step(cutoff), steps
            )
            joined = training.join(
                pair_shares.drop("label").hint("merge"), list(USER_SKU_KEY), "left"
            )
            return _fill_nulls_with_zero(
                joined.join(category_counts, "cate", "left"),
                training.columns,
                EXTRA_FEATURES,
            )

        columns = BLOCK_COLUMNS + EXTRA_FEATURES
        return self.store.table(
            self.key("extended_training_set", cutoff, FORECAST_INPUTS, columns=columns),
            build,
        )

    def training_and_scoring_sets(self, cutoff: Cutoff) -> list[DataFrame]:
        """Concurrently build the training set at `cutoff` and the scoring set one label window later."""
        return run_concurrently(
            self.spark,
            lambda: self.training_set(cutoff),
            lambda: self.scoring_set(cutoff.shifted(1)),
        )

    def build_report(self, cutoff: Cutoff) -> DataFrame:
        """Build or resume the training set, and report each block's `n_rows` and whether it was `reused`."""
        num_built_before = len(self.store.built)
        steps = [self.training_set, self.labelled_candidates, *self.feature_blocks()]
        blocks = {step.__name__: step(cutoff) for step in steps}
        newly_built = {key.name for key in self.store.built[num_built_before:]}
        return stack(
            df.selectExpr(
                f"'{name}' AS piece",
                "count(*) AS n_rows",
                f"{name not in newly_built} AS reused",
            )
            for name, df in blocks.items()
        )

    def feature_blocks(self) -> list[Callable[[Cutoff], DataFrame]]:
        """Return the builders for the feature blocks that are joined into a dataset."""
        return [
            self.user_sku_trailing,
            self.user_category_trailing,
            self.decayed_counts,
            self.user_conversion,
            self.product_conversion,
            self.review_rates,
        ]

    def _data_set(
        self, name: str, build_candidates: Callable[[Cutoff], DataFrame], cutoff: Cutoff
    ) -> DataFrame:
        def build() -> DataFrame:
            steps = [build_candidates, *self.feature_blocks()]
            pairs, *feature_dfs = map_concurrently(
                self.spark, lambda step: step(cutoff), steps
            )
            blocks = {
                step.__name__: block for step, block in zip(steps[1:], feature_dfs)
            }
            return join_feature_blocks(
                pairs,
                users=self.source("users"),
                products=self.source("products"),
                **blocks,
            )

        return self.store.table(
            self.key(name, cutoff, FORECAST_INPUTS, columns=BLOCK_COLUMNS), build
        )


def join_feature_blocks(
    pairs: DataFrame,
    *,
    users: DataFrame,
    products: DataFrame,
    user_sku_trailing: DataFrame,
    user_category_trailing: DataFrame,
    decayed_counts: DataFrame,
    user_conversion: DataFrame,
    product_conversion: DataFrame,
    review_rates: DataFrame,
) -> DataFrame:
    """Left join the stored feature blocks to `pairs` and fill null features with 0.

    The pairs are shuffled at most once per join key, and the widest blocks are joined last to minimize shuffle size.
    Nulls are filled only after all joins: otherwise a SKU with a null category would match the counts of a real
    category with ID 0.

    The two count blocks are sparse and many times larger in memory than on disk, so merge hints stop Spark from
    broadcasting them based on file size. They stay packed during the joins so that the sorts do not spill to disk.
    """
    packed_category_counts, category_columns = counts.pack_counts(
        user_category_trailing, USER_CATE_KEY, "user_cate"
    )
    packed_pair_counts, pair_columns = counts.pack_counts(
        user_sku_trailing, USER_SKU_KEY, "user_sku"
    )
    with_user_features = skew_aware_left_join_all(
        pairs, [build_user_dimension(users), user_conversion], ["user_id"]
    )
    joined = (
        skew_aware_left_join_all(
            with_user_features,
            [build_product_dimension(products), product_conversion, review_rates],
            ["sku_id"],
        )
        .join(decayed_counts, list(USER_CATE_SHOP_KEY), "left")
        .join(packed_category_counts.hint("merge"), list(USER_CATE_KEY), "left")
        .join(packed_pair_counts.hint("merge"), list(USER_SKU_KEY), "left")
        .withColumns(category_columns | pair_columns)
    )
    return _fill_nulls_with_zero(joined, pairs.columns, BLOCK_COLUMNS)


def _fill_nulls_with_zero(
    df: DataFrame, passthrough_columns: Sequence[str], fill_columns: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *passthrough_columns,
        *[f"coalesce({name}, 0) AS {name}" for name in fill_columns],
    )

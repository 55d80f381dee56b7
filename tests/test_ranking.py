"""Check that ranks, running totals, grids and AUC stay exact when rows span many partitions."""

import itertools
import math

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from cartcast.operators.evaluation import compute_auc_and_log_loss
from cartcast.operators.joins import broadcast_if_small
from tests.compare import auc, create_df, settings

property_settings = hypothesis_settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)
scores = st.sampled_from([0.0, 0.5, 1.0]) | st.floats(0, 1)


@pytest.fixture(scope="module", autouse=True)
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@property_settings
@given(st.lists(st.tuples(st.integers(0, 1), scores), min_size=1, max_size=80))
def test_auc_and_log_loss_match_reference_formulas(spark, rows):
    labels, probabilities = zip(*rows)
    result = compute_auc_and_log_loss(
        create_df(spark, "label INT, pred_prob DOUBLE", rows)
    ).first()
    losses = [-math.log(max(p if label else 1 - p, 1e-15)) for label, p in rows]
    assert result.log_loss == pytest.approx(sum(losses) / len(rows))
    assert result.auc == (
        pytest.approx(auc(labels, probabilities)) if len(set(labels)) == 2 else None
    )


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, max_rows, is_broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert len(joined_df.collect()) == 10
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast

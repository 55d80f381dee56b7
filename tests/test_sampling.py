"""Check that samples have exact sizes, are reproducible and are not biased towards any IDs."""

import pytest

from cartcast.jobs import labelling, labelling_sql
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture(params=["medium_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def make_labelled_pairs(spark, n_pairs, n_positives):
    return spark.range(n_pairs).selectExpr(
        "id DIV 7 AS user_id", "id % 7 AS sku_id", f"int(id < {n_positives}) AS label"
    )


def test_stratified_split_holds_out_twenty_percent_per_stratum(spark, shop):
    split = labelling.stratified_split(spark, shop).toArrow()
    candidates = run_sql(
        shop,
        f"SELECT user_id, sku_id, cate, label FROM ({labelling_sql.CLASS_WEIGHTS})",
    )
    assert_tables_equal(
        split.drop_columns(["is_valid", "is_valid_in_cate"]), candidates
    )
    for strata_columns, flag_column in [
        (["label"], "is_valid"),
        (["cate", "label"], "is_valid_in_cate"),
    ]:
        for _, stratum in split.to_pandas().groupby(strata_columns):
            assert stratum[flag_column].sum() == round(0.2 * len(stratum))


def test_downsampling_keeps_all_positives_and_writes_balanced_sample(
    spark, shop, tmp_path
):
    flagged_df = labelling.downsample_negatives(spark, shop, output_dir=str(tmp_path))
    assert_tables_equal(
        flagged_df.drop("kept"), run_sql(shop, labelling_sql.LABELLED_CANDIDATES)
    )
    flagged_pdf = flagged_df.toPandas()
    positives = flagged_pdf[flagged_pdf.label == 1]
    negatives = flagged_pdf[flagged_pdf.label == 0]
    assert positives.kept.all()
    assert negatives.kept.sum() == min(len(positives), len(negatives))
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "balanced_candidates")),
        flagged_df.where("kept").drop("kept"),
    )

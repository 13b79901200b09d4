"""Test that the Bloom filter identifies rows unaffected by late keys without shuffling them."""

from tallygrid.operators.joins import with_bloom_filter_flag
from tests.tables import get_shuffled_columns


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large, capsys
):
    df = spark.range(50_000).selectExpr("int(nullif(id, 7)) AS key", "id AS payload")
    flagged = with_bloom_filter_flag(
        df, spark.range(0, 50_000, 10).toDF("key"), ["key"]
    )
    assert not any(
        "payload" in columns for columns in get_shuffled_columns(flagged, capsys)
    )
    total, true_positives, false_positives = flagged.selectExpr(
        "count(may_match)",
        "count_if(may_match AND payload % 10 = 0)",
        "count_if(may_match AND payload % 10 != 0)",
    ).first()
    assert (total, true_positives) == (50_000, 5_000)
    assert false_positives < 50

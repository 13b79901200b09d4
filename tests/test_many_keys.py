"""Test that deduplication scales its partition count with the input and tolerates hot keys."""

from pyspark.sql.functions import spark_partition_id

from tallygrid.operators.dedupe import keep_last, keep_last_repartitioned
from tests.tables import collect_sorted_rows, get_shuffled_columns


def test_keys_per_partition_are_bounded(spark, as_if_large, capsys):
    df = spark.range(30_000).selectExpr(
        "id AS row_no", "IF(id % 3 = 0, NULL, id % 10000) AS area", "id % 2 AS year"
    )
    keys = ["area", "year"]
    deduplicated = keep_last_repartitioned(
        df, keys, deal_by=["area"], rows_per_task=500
    )
    assert len(get_shuffled_columns(deduplicated, capsys)) == 2
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(keep_last(df, keys))
    assert max(
        collect_sorted_rows(deduplicated.groupBy(spark_partition_id()).count(), "count")
    ) <= (500,)

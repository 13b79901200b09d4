"""Test that the number of area profiles per task stays bounded as the input grows."""

from threading import current_thread, main_thread

from tallygrid.analytics.profiles import Profiles
from tests.tables import collect_sorted_rows


def make_scores_df(spark, num_areas: int, num_distinct_profiles: int):
    return spark.range(2 * num_areas).selectExpr(
        "id DIV 2 AS area_code",
        "string(id % 2) AS category_id",
        f"double(id % {2 * num_distinct_profiles}) AS score",
    )


def test_profiles_per_task_are_bounded(spark):
    areas = Profiles.from_scores(
        make_scores_df(spark, 3000, 3000), rows_per_task=250
    ).areas
    assert max(
        collect_sorted_rows(areas.groupBy("_metadata.file_name").count(), "count")
    ) <= (200,)
    actual = {row.area_code: list(row.profile) for row in areas.collect()}
    assert actual == {code: [2 * code, 2 * code + 1] for code in range(3000)}


def test_capped_distinct_count_avoids_deduplicating_all_profiles(spark, monkeypatch):
    profiles = Profiles.from_scores(make_scores_df(spark, 3000, 1000))
    df_class = type(profiles.areas)
    distinct_counts = []
    original_distinct = df_class.distinct

    def distinct_spy(df):
        if current_thread() is main_thread():
            distinct_counts.append(original_distinct(df).count())
        return original_distinct(df)

    monkeypatch.setattr(df_class, "distinct", distinct_spy)
    assert profiles.distinct_count(up_to=6) == 6
    assert max(distinct_counts) <= 256
    assert profiles.distinct_count(up_to=2000) == 1000

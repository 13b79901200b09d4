"""Test that bitmap packing is lossless and that null-valued fact rows are shuffled as bitmaps."""

from pyspark.sql.functions import isnull

from tallygrid.operators.folding import pack_bitmaps, unpack_bitmaps
from tallygrid.sources.releases import ReleaseFolder
from tallygrid.warehouse.contents import read_fact_with_business_keys
from tests.tables import make_df, collect_sorted_rows, get_shuffled_columns


def test_bitmap_round_trip_preserves_duplicates_nulls_and_extreme_values(spark):
    rows = [("a", year, None) for year in (-(2**63), -1, 0, 1, 29, 31, 32, 2**63 - 1)]
    rows += [
        (None, 3, None),
        (None, 3, None),
        (None, 4, None),
        ("a", 2, 1.5),
        ("a", 3, 1.5),
    ]
    df = make_df(spark, "area string, year long, value double", rows)
    packed_df = pack_bitmaps(df, "year", where=isnull("value"))
    assert packed_df.count() == len(rows) - 3
    assert collect_sorted_rows(
        unpack_bitmaps(packed_df, "year"), *df.columns
    ) == collect_sorted_rows(df)


def test_packs_null_valued_facts_before_area_join(spark, tmp_path, as_if_large, capsys):
    fact_rows = [(1, 1, 1, None), (2, 1, 1, None), (3, 1, 1, 2.0)]
    key_ddl = "dim_year_id long, dim_indicator_id long, dim_location_id long"
    tables = {
        "fact": make_df(spark, f"{key_ddl}, value double", fact_rows),
        "dim_year": spark.range(1, 4).selectExpr("id", "string(2017 + id) AS year"),
        "dim_area": make_df(spark, "id long, area_code string", [(1, "07")]),
        "dim_indicator": make_df(spark, "id long, indicator_code string", [(1, "NET")]),
    }
    with ReleaseFolder(spark, str(tmp_path)).publishing() as release:
        release.write_all(tables)
    fact_df = read_fact_with_business_keys(release)
    assert any("_bits" in columns for columns in get_shuffled_columns(fact_df, capsys))
    assert collect_sorted_rows(fact_df) == [
        ("07", "NET", str(2017 + row[0]), *row) for row in fact_rows
    ]

"""End-to-end load tests, from CSV sheets to the published fact, with hand-computed results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygrid.cli import EXIT_REFUSED, main
from tallygrid.conventions import EMPTY_ATTRIBUTE_PLACEHOLDER, SHEET_YEARS
from tallygrid.plans.dimensions import (
    load_dim_indicator,
    load_dim_year,
    refresh_dimensions,
)
from tallygrid.plans.loads import strict_load_gate
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import ReleaseFolder
from tallygrid.sources.schemas import DIM_INDICATOR, COLUMN_ALIASES, LayoutError
from tallygrid.warehouse.facts import FACTS
from tallygrid.warehouse.inputs import read_stored_dimensions
from tallygrid.warehouse.load import run_load
from tests.tables import (
    AREA_HEADER,
    read_csv_rows,
    make_records,
    collect_sorted_rows,
    write_files,
    write_tables,
)

SHEET_HEADER = "Province,Indicator ID,2018,2019,2020,2021,2022,2023\n"
INDICATOR_HEADER = (
    "Indicator_Code,Unit,Threshold Grade A,Threshold Grade B,Threshold Grade C,Area_ID,Area_Type,"
    "Indicator_Name,Category_ID,Category,Sub_Category_ID,Sub_Category\n"
)
INPUTS = {
    "masters/master_area.csv": AREA_HEADER
    + "0,National,Country,,\n1,Alpha,Province,West,R1\n12.0,Beta,Province,West,R1\n31,Gamma,,,\n",
    "masters/master_income.csv": "Provinsi,Tingkat_Pendapatan,ID_Pendapatan\nAlpha,Low,L\n",
    "masters/master_year.csv": "Year,Notes\n"
    + "".join(f"{y}.0,\n" for y in range(2018, 2025)),
    "masters/master_indicator.csv": INDICATOR_HEADER
    + "NET,%,40,20,10,T1\nTWR,Count,2000,,100\nPAY,Rupiah\nDEV,Average,2.5,2,1.5\n",
    "sheets/a_cleaned.csv": SHEET_HEADER
    + 'National,NET,"30,5"\nAlpha,NET,10,"20,0"\nBeta,NET,20,40\nGamma,NET,50,-\n',
    "sheets/b_cleaned.csv": "Indicator ID,Extra,Province,2019,2018,2020,2021,2022,2023\n"
    + 'TWR,x,Alpha,-,1.234\nTWR,x,Beta,,"2,500"\nPAY,x,Alpha,,150000\n',
    "sheets/c_raw.csv": SHEET_HEADER + "Alpha,NET,99\n",
}

# Year, indicator and area id, value, and the measure in the graded, percentile and quantile facts.
EXPECTED_NON_NULL_CELLS = [
    (1, 1, 1, 30.5, None, None, None),
    (1, 1, 2, 10.0, "D", 0.0, "D"),
    (1, 1, 3, 20.0, "C", 25.0, "D"),
    (1, 1, 4, 50.0, "A", 100.0, "A"),
    (1, 2, 2, 1234.0, "C", 0.0, "D"),
    (1, 2, 3, 2500.0, "A", 100.0, "A"),
    (1, 3, 2, 150000.0, "D", None, "D"),
    (2, 1, 2, 20.0, "C", 25.0, "D"),
    (2, 1, 3, 40.0, "B", 75.0, "A"),
]
MEASURE_COLUMN_INDEX = {"graded": 4, "percentile": 5, "quantile-graded": 6}
GRID_SIZE = 4 * 4 * 7


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return Path(write_files(tmp_path_factory.mktemp("load"), INPUTS))


@pytest.fixture(scope="module")
def loads(spark, root):
    """Run an initial load for each fact type. The inputs are valid, so strict mode also passes."""

    def make_load_task(kind):
        paths = (str(root / name) for name in ("sheets", "masters", kind))
        return lambda: run_load(
            spark, *paths, fact=FACTS[kind], strict=kind == "graded"
        )

    return dict(zip(FACTS, run_concurrently(spark, *map(make_load_task, FACTS))))


def run_load_command(
    sources: Path, masters: Path, warehouse: Path, *options: str
) -> int:
    path_args = [
        f"--sources={sources}",
        f"--masters={masters}",
        f"--warehouse={warehouse}",
    ]
    return main(["load", *path_args, *options])


@pytest.mark.parametrize("kind", FACTS)
def test_fact_has_expected_values_and_measures(loads, kind):
    fact = loads[kind].release.read("fact")
    expected = [
        (*cell[:4], cell[MEASURE_COLUMN_INDEX[kind]])
        for cell in EXPECTED_NON_NULL_CELLS
    ]
    assert collect_sorted_rows(fact.where("value IS NOT NULL")) == expected
    assert fact.count() == (len(expected) if kind == "percentile" else GRID_SIZE)


def test_graded_load_stages_panel_and_writes_sorted_fact(loads):
    release = loads["graded"].release
    panel = collect_sorted_rows(
        release.read("panel"), "area_code", "area_name", "value"
    )
    assert ("00", "National", 30.5) in panel
    files = sorted(Path(release.path("fact")).glob("*.parquet"))
    stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        (row["value"] is None, row["value"], row["dim_indicator_id"])
        for row in stored_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_percentile_load_exports_thresholds_and_renames_attributes(loads):
    release = loads["percentile"].release
    report = {
        row["indicator_code"]: [
            float(row[f"computed_grade_{grade}"] or "nan") for grade in "abc"
        ]
        for row in read_csv_rows(release.path("threshold_report"))
    }
    assert report["NET"] == pytest.approx([36, 24, 20])
    assert report["TWR"] == pytest.approx([2120.2, 1930.3, 1740.4])
    assert report["DEV"] == pytest.approx([float("nan")] * 3, nan_ok=True)
    assert collect_sorted_rows(
        release.read("dim_indicator"), "id", "indicator_area_id"
    )[0] == (1, "T1")


def test_subsequent_load_preserves_ids_and_quarantines_rejected_data(
    spark, root, loads, tmp_path
):
    changes = {
        "masters/master_area.csv": AREA_HEADER
        + "7,Delta\n1,Alpha,Town\n12,Beta\n,Lost\n",
        "sheets/d_cleaned.csv": SHEET_HEADER
        + "Alpha,NET,12%,45\nDelta,PAY,1.500.000\n",
    }
    write_files(tmp_path, INPUTS | changes)
    warehouse = root / "percentile"
    options = ["--unit", "Rupiah=WHOLE_NUMBER"]
    assert (
        run_load_command(tmp_path / "sheets", tmp_path / "masters", warehouse, *options)
        == 0
    )

    release = ReleaseFolder(spark, str(warehouse)).latest()
    assert collect_sorted_rows(
        release.read("dim_area"), "id", "area_code", "area_type"
    ) == [
        (1, "00", "Country"),
        (2, "01", "Town"),
        (3, "12", EMPTY_ATTRIBUTE_PLACEHOLDER),
        (4, "31", EMPTY_ATTRIBUTE_PLACEHOLDER),
        (5, "07", EMPTY_ATTRIBUTE_PLACEHOLDER),
    ]
    assert collect_sorted_rows(release.read("dim_indicator"), "id", "area_type_id")[
        0
    ] == (1, "T1")
    assert collect_sorted_rows(
        release.read("quarantined_master_area"), "area_name"
    ) == [("Lost",)]
    rejected = collect_sorted_rows(
        release.read("quarantined_cells"), "raw_cell", "reason"
    )
    assert rejected == [("12%", "bad_number")]
    assert collect_sorted_rows(
        release.read("quarantined_rows"), "province", "reason"
    ) == [
        ("Alpha", "superseded"),
        ("Gamma", "unknown_area"),
        ("National", "unknown_area"),
    ]
    fact = collect_sorted_rows(release.read("fact"))
    assert {
        (1, 1, 2, None, None),
        (2, 1, 2, 45.0, "A"),
        (1, 3, 5, 1_500_000.0, "D"),
    } <= set(fact)


def test_dimensions_are_imported_from_sheets_with_column_aliases(spark, tmp_path):
    header = ",".join(COLUMN_ALIASES.get(name, name) for name in DIM_INDICATOR.headers)
    folder = write_files(
        tmp_path / "old", {"dim_indicator.csv": f"{header}\n7.0,NET,,,,,,T1,,%\n"}
    )
    warehouse = ReleaseFolder(spark, str(tmp_path / "warehouse"))
    dimensions = read_stored_dimensions(warehouse, folder)
    assert collect_sorted_rows(dimensions["indicator"], "id", "area_type_id") == [
        (7, "T1")
    ]
    assert dimensions["area"].isEmpty()
    with pytest.raises(LayoutError, match="holds no dimension"):
        read_stored_dimensions(warehouse, str(tmp_path / "mistyped"))


def test_retired_indicator_preserves_attributes_with_column_aliases(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        dim_indicator=make_records("indicator_code area_type_id", ("OLD", "T1")),
    )
    path = tmp_path / "dim_indicator.parquet"
    pq.write_table(pq.read_table(path).rename_columns(COLUMN_ALIASES), path)
    assert collect_sorted_rows(load_dim_indicator(spark, folder), "area_type_id") == [
        ("T1",)
    ]


def test_dimension_refresh_preserves_ids_and_custom_columns(spark, tmp_path):
    sheets = {name.removeprefix("masters/"): text for name, text in INPUTS.items()} | {
        "master_year.csv": "Year,Notes,Wave no.,Clerk\n2018,a,W1,x\n2019,b,,x\n",
        "dim_year.csv": "id,year,Wave no.,current\n4,2018.0,old,yes\n",
        "dim_location.csv": "id,Kode,Nama,c3,c4,c5,c6,c7\n9,12.0,Old Beta,,,,,\n",
    }
    folder = write_files(tmp_path / "in", sheets)
    output = str(tmp_path / "out")
    for _ in range(2):
        attributes = refresh_dimensions(spark, folder, output)
        assert collect_sorted_rows(
            attributes.where("dimension = 'year'").drop("dimension")
        ) == [
            (4, "Wave no.", "W1"),
            (4, "current", "yes"),
            (5, "Wave no.", EMPTY_ATTRIBUTE_PLACEHOLDER),
            (5, "current", None),
        ]
        names = collect_sorted_rows(
            attributes.where("attribute_name = 'area_name'"), "id", "attribute_text"
        )
        assert names == [(9, "Beta"), (10, "National"), (11, "Alpha"), (12, "Gamma")]

    write_files(tmp_path / "in", {"dim_location.csv": "id,Kode,Nama\n"})
    with pytest.raises(
        LayoutError, match="sheet dim_location has 3 columns instead of 8"
    ):
        refresh_dimensions(spark, folder)


def test_strict_load_with_violation_does_not_write_warehouse(
    spark, root, tmp_path, capsys
):
    write_files(tmp_path, {"sheets/a_cleaned.csv": SHEET_HEADER + "alpha,NET,1\n"})
    options = ["--strict", f"--report={tmp_path / 'report'}"]
    exit_code = run_load_command(
        tmp_path / "sheets", root / "masters", tmp_path / "warehouse", *options
    )
    assert exit_code == EXIT_REFUSED
    assert ReleaseFolder(spark, str(tmp_path / "report")).read("findings").count() == 1
    assert '"offending_key":"alpha"' in capsys.readouterr().out
    assert not (tmp_path / "warehouse").exists()


def test_strict_load_gate_publishes_valid_inputs_and_reports_violations(
    spark, odd_dir, tmp_path
):
    row = {
        "sheet_name": "a_cleaned",
        "province": "Alder",
        "indicator_id": "NET",
        "y2018": "1,5",
    }
    clean_dir = write_tables(
        tmp_path / "clean",
        source_rows=[row],
        master_area=make_records("id area_name", (1, "Alder")),
        master_indicator=make_records("indicator_code unit", ("NET", "%")),
        master_year=[{"year": year} for year in SHEET_YEARS],
    )
    warehouse = str(tmp_path / "warehouse")
    report = str(tmp_path / "report")
    passed = strict_load_gate(spark, clean_dir, warehouse, report).collect()
    assert [row[1:] for row in passed] == [(0, True, True)] * 6

    failed = strict_load_gate(spark, odd_dir, warehouse, report).collect()
    assert not any(row.published for row in failed)
    findings = ReleaseFolder(spark, report).read("findings")
    assert findings.count() == sum(row.violations for row in failed)
    assert collect_sorted_rows(ReleaseFolder(spark, warehouse).read("fact"), "value")[
        :2
    ] == [(1.5,), (None,)]
    assert len(list(Path(warehouse).glob("0*"))) == 1


def test_upsert_updates_inserts_retains_and_is_idempotent(spark, tmp_path):
    existing = [
        (1, 2019, "old"),
        (2, 2017, None),
        (3, 2020, "census"),
        (9, 2018, "base"),
    ]
    master = [(2018, "base"), (2019, "draft"), (2021, "x"), (2020, None), (2022, "z")]
    master += [(2019, "final"), (2021, "y"), (None, "keyless")]
    folder = write_tables(
        tmp_path / "in",
        dim_year=make_records("id year note", *existing),
        master_year=make_records("year notes", *master),
    )
    for _ in range(2):
        assert collect_sorted_rows(
            load_dim_year(spark, folder, str(tmp_path / "out"))
        ) == [
            (1, "2019", "final"),
            (2, "2017", None),
            (3, "2020", EMPTY_ATTRIBUTE_PLACEHOLDER),
            (9, "2018", "base"),
            (10, "2022", "z"),
            (11, "2021", "y"),
        ]


def test_cli_lists_jobs_and_publishes_report(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "check_grid_keys" in capsys.readouterr().out
    assert (
        main(["run", "check_grid_keys", f"--data={odd_dir}", f"--output={tmp_path}"])
        == 0
    )
    assert ReleaseFolder(spark, str(tmp_path)).read("check_grid_keys").count() > 0
    assert main(["run", "check_grid_keys", f"--data={tmp_path}"]) == EXIT_REFUSED

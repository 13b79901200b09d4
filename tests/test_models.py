"""Test fitted models against NumPy reference solutions and check held-out accuracy."""

import random

import numpy as np
import pandas as pd
import pytest

from tallygrid.analytics.imputation import estimate_cells
from tallygrid.analytics.income_model import FOLD_COUNT, IncomeModel, fit_income_model
from tallygrid.analytics.profiles import Profiles, compute_pca_index, segment_areas
from tallygrid.analytics.year_effects import compute_coverage_adjusted_means
from tallygrid.plans import models
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import ReleaseFolder
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.staged import area_cells
from tests.comparison import load_expected_table
from tests.tables import make_df, make_records, collect_sorted_rows, write_tables

CELL_SCHEMA = "area_code long, indicator_code string, year int, value double"
SCORE_SCHEMA = "area_code long, category_id string, score double"


def expected_profiles(folder: str) -> pd.DataFrame:
    scores = load_expected_table("area_scorecard", folder).to_pandas()
    return scores.pivot_table(index="area_code", columns="category_id", values="score")


def test_adjusted_means_match_least_squares_with_area_fixed_effects(spark, odd_dir):
    actual = models.adjusted_year_means(spark, odd_dir).toPandas()
    cells = load_expected_table("area_cells", odd_dir).to_pandas()
    assert len(actual) == cells.groupby(["indicator_code", "year"]).ngroups
    for code, group in cells.groupby("indicator_code"):
        area_dummies = pd.get_dummies(group["area_code"])
        year_dummies = pd.get_dummies(group["year"])
        effects = np.linalg.lstsq(
            np.hstack([area_dummies, year_dummies]) * 1.0, group["value"], rcond=None
        )[0]
        area_effects, year_effects = np.split(effects, [area_dummies.shape[1]])
        means = actual[actual["indicator_code"] == code].sort_values("year")
        np.testing.assert_allclose(
            means["adjusted_mean"], year_effects + area_effects.mean()
        )
        np.testing.assert_allclose(
            means["plain_mean"], group.groupby("year")["value"].mean()
        )
        np.testing.assert_array_equal(means["cell_count"], group.groupby("year").size())


def test_years_without_common_areas_have_no_adjusted_mean(spark):
    cells = [
        (1, "apart", 1, 1.0),
        (1, "apart", 2, 2.0),
        (2, "apart", 3, 9.0),
        (1, "one", 1, 4.0),
    ]
    cells += [(1, "chain", 1, 0.0), (1, "chain", 2, 1.0)]
    cells += [(2, "chain", 2, 11.0), (2, "chain", 3, 12.0)]
    means = compute_coverage_adjusted_means(make_df(spark, CELL_SCHEMA, cells))
    adjusted = [
        row[2]
        for row in collect_sorted_rows(means, "indicator_code", "year", "adjusted_mean")
    ]
    assert adjusted == pytest.approx([None, None, None, 5.0, 6.0, 7.0, 4.0])


def test_area_index_matches_first_principal_component(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    index = (
        models.principal_area_index(spark, folder, str(tmp_path))
        .sort("area_code")
        .toPandas()
    )
    profiles = expected_profiles(folder)
    weights = np.linalg.eigh(profiles.fillna(50).cov())[1][:, -1]
    weights *= np.sign(weights.sum())
    np.testing.assert_allclose(index["area_index"], profiles.fillna(50) @ weights)
    np.testing.assert_array_equal(index["category_count"], profiles.count(axis=1))
    published_weights = dict(
        collect_sorted_rows(ReleaseFolder(spark, str(tmp_path)).read("weights"))
    )
    assert published_weights == pytest.approx(dict(zip(profiles.columns, weights)))


def test_clustering_converges_near_best_cost_of_random_restarts(
    spark, data_root, tmp_path
):
    folder = str(data_root / "sf0.001")
    areas = (
        models.cluster_area_profiles(spark, folder, str(tmp_path))
        .sort("area_code")
        .toPandas()
    )
    points = expected_profiles(folder).fillna(50).to_numpy()
    segment = areas["segment"].to_numpy()

    def compute_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_kmeans_cost(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(30):
            labels = compute_distances(labels).argmin(axis=1)
        return (compute_distances(labels).min(axis=1) ** 2).sum()

    assert set(segment) == {1, 2, 3, 4, 5}
    assigned_distances = compute_distances(segment)[np.arange(len(points)), segment - 1]
    np.testing.assert_allclose(areas["centre_distance"], assigned_distances)
    assert np.mean(compute_distances(segment).argmin(axis=1) == segment - 1) >= 0.98
    assert (assigned_distances**2).sum() <= 1.1 * min(
        map(compute_kmeans_cost, range(200))
    )
    sizes = (
        ReleaseFolder(spark, str(tmp_path))
        .read("segments")
        .select("segment", "area_count")
    )
    assert dict(sizes.collect()) == areas["segment"].value_counts().to_dict()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_profiles_each_get_their_own_segment(spark, distinct):
    scores = [(area, "C1", 10.0 + min(area, distinct - 1) * 1e-3) for area in range(40)]
    profiles = Profiles.from_scores(make_df(spark, SCORE_SCHEMA, scores))
    areas = segment_areas(profiles)[0].collect()
    assert len({area.segment for area in areas}) == distinct
    assert max(area.centre_distance for area in areas) < 1e-9
    assert (compute_pca_index(profiles)[0].first().area_index is None) == (
        distinct == 1
    )


def test_income_model_beats_majority_baseline_before_and_after_reload(
    spark, data_root, tmp_path
):
    folder = str(data_root / "sf0.01")
    predictions = models.predict_income_level(spark, folder, str(tmp_path)).toPandas()
    assert predictions["predicted_level"].notna().all()
    labelled = predictions.dropna().set_index("area_code")
    accuracy = (labelled["known_level"] == labelled["predicted_level"]).mean()
    baseline_accuracy = labelled["known_level"].value_counts(normalize=True).max()
    assert accuracy >= baseline_accuracy + 0.1

    release = ReleaseFolder(spark, str(tmp_path)).latest()
    reported_metrics = release.read("accuracy").first()
    assert reported_metrics == pytest.approx(
        (len(labelled), accuracy, baseline_accuracy)
    )
    rescored = IncomeModel.load(release).predict(
        area_cells(Tables(spark, folder).staged_panel)
    )
    levels = rescored.toPandas().set_index("area_code")["predicted_level"]
    assert (levels[labelled.index] == labelled["known_level"]).mean() >= accuracy


def test_area_label_does_not_leak_into_its_prediction(spark):
    cells = [(area, "X", 2018, float(area)) for area in range(1, 30)] + [
        (30, "X", 2018, 1e3)
    ]

    def predict(known_level: str | None) -> str:
        levels = [(area, area, "L" if area < 15 else "UM") for area in range(1, 30)]
        schema = "id long, area_code long, income_level_code string"
        dim_area = make_df(spark, schema, [*levels, (30, 30, known_level)])
        _, predictions = fit_income_model(make_df(spark, CELL_SCHEMA, cells), dim_area)
        return predictions.where("area_code = 30").first().predicted_level

    assert run_concurrently(spark, lambda: predict("H"), lambda: predict(None)) == [
        "UM",
        "UM",
    ]


def test_income_model_has_one_feature_per_indicator_and_handles_single_fold(spark):
    single_fold = (
        spark.range(1, 200).where(f"pmod(xxhash64(id), {FOLD_COUNT}) = 0").limit(12)
    )
    areas = [area for (area,) in single_fold.collect()]
    cells = [
        (area, f"X{n}", 2018, float(area * n % 7)) for area in areas for n in range(100)
    ]
    labels = [(area, area, "H" if area == areas[0] else "L") for area in areas]
    dim_area = make_df(
        spark, "id long, area_code long, income_level_code string", labels
    )
    model, predictions = fit_income_model(make_df(spark, CELL_SCHEMA, cells), dim_area)
    assert sorted(row.feature for row in model.scales.collect()) == list(range(1, 101))
    assert model.classifier.numFeatures == 101
    assert [row.predicted_level for row in predictions.collect()] == ["L"] * 12


def test_profiles_support_thousands_of_categories(spark):
    scores = [(area, f"C{n}", float(area)) for area in (1, 2) for n in range(5000)]
    areas, _ = segment_areas(
        Profiles.from_scores(make_df(spark, SCORE_SCHEMA, scores)), attempts=1
    )
    assert len({area.segment for area in areas.collect()}) == 2


@pytest.mark.parametrize("levels", [["L"], ["H"], ["LM", "H"], [None]])
def test_predicts_only_observed_levels_with_constant_features(spark, tmp_path, levels):
    constant_rows = [(area, "X", 2018, 5.0) for area in range(1, 15)]
    cells = make_records("area_code indicator_code year value", *constant_rows)
    areas = [
        {"area_code": a, "income_level_code": levels[a % len(levels)]}
        for a in range(1, 11)
    ]
    folder = write_tables(tmp_path, staged_panel=cells, dim_area=areas)
    predictions = models.predict_income_level(spark, folder).collect()
    predicted = [row.predicted_level for row in predictions]
    assert len(predicted) == 14 and set(predicted) <= set(levels)


def test_imputation_halves_median_baseline_error(spark, data_root, tmp_path):
    cells = models.impute_missing_values(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    ).toPandas()
    for _, group in cells.groupby("indicator_code"):
        observed = group["known_value"]
        assert observed.count() >= 20
        assert group["estimate"].between(observed.min(), observed.max()).all()
        baseline_error = (observed - observed.median()).abs().median()
        assert (group["estimate"] - observed).abs().median() <= baseline_error / 2
    imputed_panel = (
        ReleaseFolder(spark, str(tmp_path)).read("completed_panel").toPandas()
    )
    assert imputed_panel["value"].notna().all()
    assert imputed_panel["is_estimated"].sum() == cells["known_value"].isna().sum() > 0


def test_cell_value_does_not_leak_into_its_estimate(spark):
    rng = random.Random(1)
    keys = [
        (area, code, year)
        for area in range(1, 13)
        for code in "XY"
        for year in range(3)
    ]
    keys += [(1, "one area", year) for year in range(25)] + [(13, "Y", 0), (13, "Y", 1)]
    base_values = {key: rng.uniform(1, 99) for key in keys}
    target_keys = [(1, "one area", 0), (13, "X", 0), (13, "Y", 1)]

    def compute_estimates(overrides: dict) -> dict:
        cells = [
            (*key, value)
            for key, value in (base_values | {target_keys[1]: 5.0} | overrides).items()
        ]
        estimated = estimate_cells(make_df(spark, CELL_SCHEMA, cells)).collect()
        return {row[:3]: row.estimate for row in estimated}

    variants = [{}, *({key: -1e12} for key in target_keys)]
    before, *after = run_concurrently(
        spark, *(lambda v=variant: compute_estimates(v) for variant in variants)
    )
    for key, perturbed in zip(target_keys, after):
        assert perturbed[key] == pytest.approx(before[key], rel=1e-12)

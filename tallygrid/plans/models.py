"""Jobs that fit a model to the staged panel."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallygrid.analytics import imputation, income_model, profiles, year_effects
from tallygrid.analytics.comparisons import compute_category_scores
from tallygrid.functions.keys import is_aggregate_area
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import resolve_output_folder
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.staged import area_cells, get_latest_staged_rows

logger = logging.getLogger(__name__)


def adjusted_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unadjusted and coverage-adjusted mean per indicator and year.

    Poorer areas tend to start reporting later, so unadjusted means understate progress.
    """
    return year_effects.compute_coverage_adjusted_means(
        area_cells(Tables(spark, data_dir).staged_panel)
    )


def principal_area_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an index per area from category scores weighted by their first principal component.

    Publishes the `weights` table for explainability.
    """
    index_df, weights_df = profiles.compute_pca_index(
        _build_area_profiles(spark, data_dir)
    )
    with resolve_output_folder(spark, output_dir, "index").publishing() as release:
        release.write("weights", weights_df)
    return index_df


def cluster_area_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each area to one of five k-means clusters based on its category scores.

    Publishes the cluster centroids and sizes as `segments`.
    """
    assignments_df, segments_df = profiles.segment_areas(
        _build_area_profiles(spark, data_dir)
    )
    with resolve_output_folder(spark, output_dir, "segments").publishing() as release:
        release.write("segments", segments_df)
    return assignments_df


def predict_income_level(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each area's income level with a model that was not trained on that area's label.

    Publishes the model for scoring new areas, along with its `accuracy` on held-out labels.
    """
    tables = Tables(spark, data_dir)
    model, predictions_df = income_model.fit_income_model(
        area_cells(tables.staged_panel), tables.dim_area
    )
    with resolve_output_folder(
        spark, output_dir, "income-model"
    ).publishing() as release:
        saved_predictions_df, _ = run_concurrently(
            spark,
            lambda: release.write("predictions", predictions_df),
            lambda: model.save(release),
        )
        accuracy_df = release.write(
            "accuracy", income_model.compute_held_out_accuracy(saved_predictions_df)
        )
    logger.info("income model: %s", accuracy_df.first().asDict())
    return saved_predictions_df


def impute_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate every staged cell with its own value held out.

    Publishes the `completed_panel` and the imputation `errors` measured on observed cells.
    """
    cells_df = get_latest_staged_rows(
        Tables(spark, data_dir).staged_panel.where(~is_aggregate_area())
    )
    with resolve_output_folder(spark, output_dir, "imputation").publishing() as release:
        estimates_df = release.write("estimates", imputation.estimate_cells(cells_df))
        release.write_all(
            {
                "completed_panel": imputation.completed_panel(estimates_df),
                "errors": imputation.compute_imputation_errors(estimates_df),
            }
        )
    return estimates_df


def _build_area_profiles(spark: SparkSession, data_dir: str) -> profiles.Profiles:
    tables = Tables(spark, data_dir)
    scores_df = compute_category_scores(
        area_cells(tables.staged_panel), tables.dim_indicator
    )
    return profiles.Profiles.from_scores(scores_df)

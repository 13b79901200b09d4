"""Jobs that compute and analyze a panel's percentile ranks, thresholds and grades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallygrid.analytics import grading, previews
from tallygrid.conventions import CELL_KEY, DEFAULT_CONVENTIONS, Conventions
from tallygrid.functions.grades import THRESHOLD_COLUMNS
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.numbering import sorted_lookup_join
from tallygrid.operators.sizing import compute_task_count
from tallygrid.sources.releases import resolve_output_folder
from tallygrid.sources.scratch import materialize
from tallygrid.sources.tables import Tables
from tallygrid.warehouse import scoring
from tallygrid.warehouse.cells import finished_rows
from tallygrid.warehouse.masters import Axes, get_latest_rows
from tallygrid.warehouse.observations import screen_sheets
from tallygrid.warehouse.panel import build_dense_panel
from tallygrid.warehouse.staged import area_cells, is_scorable, scorable_rows


def score_panel(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return every staged row with its rank, percentile and thresholds within its indicator.

    Rows for the aggregate area and rows with a missing value or key are retained but not scored.
    """
    panel_df = Tables(spark, data_dir).staged_panel.select("row_no", *CELL_KEY, "value")
    return scoring.PanelScores(panel_df, conventions).rows(with_thresholds=True)


def score_consolidated_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dense panel from the sheets and add percentile ranks and indicator thresholds.

    Scored cells are published as `scores`, sorted by indicator, area and year, to enable file
    skipping when filtering by indicator.
    """
    tables = Tables(spark, data_dir)
    axes = Axes.read(tables)
    screening = screen_sheets(finished_rows(tables.source_rows), axes)
    panel_df = build_dense_panel(screening.series, axes)
    label_cols = ("indicator_name", "unit")
    scorable_df = materialize(panel_df.where(is_scorable()).drop(*label_cols))
    panel_scores = scoring.PanelScores(scorable_df)
    num_tasks = compute_task_count(spark, scorable_df.count())
    percentiles_df = panel_scores.rows().drop("group_size", "value_rank")
    indicators_df = lookup_join(
        panel_scores.thresholds().select(*scoring.INDICATOR_KEY, *THRESHOLD_COLUMNS),
        get_latest_rows(axes.indicator, "indicator_code").select(
            *scoring.INDICATOR_KEY, *label_cols
        ),
        scoring.INDICATOR_KEY,
    )
    sort_cols = ["indicator_code", "area_code", "year"]
    with resolve_output_folder(spark, output_dir, "scores").publishing() as release:
        sorted_df = sorted_lookup_join(
            percentiles_df, indicators_df, scoring.INDICATOR_KEY, sort_cols, num_tasks
        ).select(*panel_df.columns, "q_position", *THRESHOLD_COLUMNS)
        scores_df = release.write_all({"scores": sorted_df, **screening.quarantine})[
            "scores"
        ]
    return scores_df.unionByName(
        panel_df.where(~is_scorable()), allowMissingColumns=True
    )


def rescore_after_new_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish percentiles without and then with the latest year, and return both for earlier years.

    Years are pooled, so adding a year changes previously published percentiles.
    """
    scorable_df = _read_scorable_rows(spark, data_dir)
    latest_year = scorable_df.agg(F.max("year")).first()[0]
    output = resolve_output_folder(spark, output_dir, "scores")

    def publish_scores(df: DataFrame) -> DataFrame:
        with output.publishing() as release:
            percentiles_df = scoring.with_positions(df).select(
                "row_no", *CELL_KEY, "q_position"
            )
            return release.write("scores", percentiles_df)

    old_scores_df = publish_scores(scorable_df.where(col("year") < lit(latest_year)))
    new_scores_df = publish_scores(scorable_df).selectExpr(
        "row_no", "q_position AS new_position"
    )
    return old_scores_df.withColumnRenamed("q_position", "old_position").join(
        new_scores_df, "row_no"
    )


def approx_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's thresholds from a single-pass sketch, with at most 0.1% rank error.

    A fast preview; use `export_threshold_report` for exact thresholds.
    """
    return previews.compute_approx_thresholds(_read_scorable_rows(spark, data_dir))


def approx_percentile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each value's percentile rank to within half a point, without shuffling the panel.

    A fast preview; use `score_panel` for exact percentiles.
    """
    scorable_df = _read_scorable_rows(spark, data_dir).select(
        "row_no", "indicator_code", "value"
    )
    return previews.add_approx_percentiles(scorable_df)


def grade_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the grades from manual and computed thresholds, per indicator.

    Off-diagonal counts are the grades that would change on switching to computed thresholds.
    """
    tables = Tables(spark, data_dir)
    return grading.build_grade_crosstab(
        scorable_rows(tables.staged_panel), tables.master_indicator
    )


def threshold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-year thresholds and count the rows whose grade they would change.

    Many regraded rows mean that the pooled thresholds mostly favor later years.
    """
    return grading.compute_yearly_thresholds(_read_scorable_rows(spark, data_dir))


def distance_to_next_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cell graded below A, return the nearest better grade's threshold and the shortfall.

    Thresholds are exclusive, so a shortfall of 0 does not qualify for the better grade.
    """
    return grading.compute_grade_shortfalls(_read_graded_cells(spark, data_dir))


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between each pair of grades, per indicator.

    The transition rates show whether grades are stable or mostly noise.
    """
    return grading.count_grade_transitions(_read_graded_cells(spark, data_dir))


def persistent_low_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive years in which a series is graded D.

    This distinguishes persistent underperformance from a single bad year.
    """
    return grading.find_grade_streaks(_read_graded_cells(spark, data_dir))


def _read_scorable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorable_rows(Tables(spark, data_dir).staged_panel)


def _read_graded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return scoring.with_supplied_grades(
        area_cells(tables.staged_panel), tables.master_indicator
    )

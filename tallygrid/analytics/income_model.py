"""Predict each area's income level from its indicator values relative to other areas."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallygrid.conventions import INCOME_LEVELS
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.numbering import add_global_row_number
from tallygrid.operators.quantiles import compute_group_quantiles
from tallygrid.session import run_concurrently
from tallygrid.sources.releases import Release
from tallygrid.sources.scratch import materialize
from tallygrid.warehouse.dimensions import get_stored_attributes

FOLD_COUNT = 4


@dataclass(frozen=True)
class IncomeModel:
    """Per-indicator quartiles for robust scaling, and a classifier trained on the scaled values.

    `scales` also maps each indicator to a `feature` index; unseen indicators are ignored when
    predicting. If no area is labelled, `classifier` is None and all predictions are null.
    """

    scales: DataFrame
    classifier: LogisticRegressionModel | None

    def predict(self, cells_df: DataFrame) -> DataFrame:
        """Return (`area_code`, `predicted_level`) for every area in `cells_df`."""
        predictions_df = _predict_income_levels(
            _build_features(cells_df, self.scales), self.classifier
        )
        return predictions_df.select("area_code", "predicted_level")

    def save(self, release: Release) -> None:
        release.write("scales", self.scales)
        if self.classifier:
            self.classifier.save(release.path("classifier"))

    @classmethod
    def load(cls, release: Release) -> "IncomeModel":
        classifier = None
        if release.has("classifier"):
            classifier = LogisticRegressionModel.load(release.path("classifier"))
        return cls(release.read("scales"), classifier)


def fit_income_model(
    cells_df: DataFrame, dim_area_df: DataFrame
) -> tuple[IncomeModel, DataFrame]:
    """Return a model fitted on all labels, and out-of-fold predictions for every area.

    Predictions have the columns `area_code`, `known_level` and `predicted_level`. Areas are hashed
    into folds by code and predicted by a model trained on the other folds, so neither an area's
    label nor the presence of one can leak into its own prediction. If the other folds have no
    labels, the prediction falls back to the most frequent level among all other areas.
    """
    cells_df = materialize(cells_df)
    quartiles = {"lower": 0.25, "middle": 0.5, "upper": 0.75}
    scales_df = materialize(
        compute_group_quantiles(cells_df, ["indicator_code"], quartiles).drop("floors")
    )
    scales_df = materialize(
        add_global_row_number(scales_df, ["indicator_code"], "feature")
    )
    labels_df = (
        get_stored_attributes(dim_area_df, "area_code", "income_level_code")
        .withColumnRenamed("income_level_code", "known_level")
        .where(col("known_level").isin(*INCOME_LEVELS))
    )
    areas_df = materialize(
        lookup_join(
            _build_features(cells_df, scales_df),
            labels_df,
            ["area_code"],
            balanced=True,
        ).withColumn("fold", pmod(xxhash64("area_code"), lit(FOLD_COUNT)))
    )

    def predict_held_out_fold(fold: int) -> DataFrame:
        return _predict_income_levels(
            areas_df.where(f"fold = {fold}"),
            _train_classifier(areas_df.where(f"fold != {fold}")),
        )

    fold_jobs = [partial(predict_held_out_fold, fold) for fold in range(FOLD_COUNT)]
    classifier, *fold_predictions = run_concurrently(
        cells_df.sparkSession, partial(_train_classifier, areas_df), *fold_jobs
    )
    predictions_df = reduce(DataFrame.union, fold_predictions).withColumn(
        "counts", _count_income_levels(areas_df)
    )
    other_counts_expr = "transform(counts, c -> struct(c.count - int(c.level <=> known_level) AS n, c.level))"
    majority_level_expr = f"array_max(filter({other_counts_expr}, c -> c.n > 0)).level"
    return IncomeModel(scales_df, classifier), predictions_df.selectExpr(
        "area_code",
        "known_level",
        f"coalesce(predicted_level, {majority_level_expr}) AS predicted_level",
    )


def compute_held_out_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the accuracy on labelled areas and the majority-class baseline."""
    level_counts_df = (
        predictions_df.where("known_level IS NOT NULL")
        .groupBy("known_level")
        .agg(
            expr("count(*) AS areas"),
            expr("count_if(predicted_level = known_level) AS hits"),
        )
    )
    return level_counts_df.selectExpr(
        "coalesce(sum(areas), 0) AS labelled_count",
        "sum(hits) / sum(areas) AS accuracy",
        "max(areas) / sum(areas) AS commonest_share",
    )


def _count_income_levels(areas: DataFrame) -> Column:
    counts_df = (
        areas.where("known_level IS NOT NULL")
        .groupBy(expr("known_level AS level"))
        .count()
    )
    return counts_df.agg(collect_list(struct("level", "count"))).scalar()


def _build_features(cells_df: DataFrame, scales_df: DataFrame) -> DataFrame:
    """Build each area's vector of mean scaled values: overall (feature 0), then per indicator."""
    scaled_df = lookup_join(cells_df, scales_df, ["indicator_code"]).selectExpr(
        "area_code",
        "explode(array(0, coalesce(feature, -1))) AS feature",
        "coalesce(try_divide(value - middle, upper - lower), 0) AS deviation",
        "greatest(-2, least(2, deviation)) AS standing",
    )
    means_df = scaled_df.groupBy("area_code", "feature").agg(
        avg("standing").alias("standing")
    )
    feature_map = expr(
        "map_from_entries(collect_list(struct(feature, standing))) AS standings"
    )
    feature_array = expr(
        f"transform(sequence(0L, {scales_df.count()}), n -> nvl(standings[n], 0))"
    )
    areas_df = means_df.groupBy("area_code").agg(feature_map)
    return areas_df.select(
        "area_code", array_to_vector(feature_array).alias("features")
    )


def _train_classifier(areas: DataFrame) -> LogisticRegressionModel | None:
    label = array_position(lit(list(INCOME_LEVELS)), col("known_level")) - 1
    training_df = areas.where("known_level IS NOT NULL").withColumn("label", label)
    if training_df.isEmpty():
        return None
    estimator = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=30, tol=1e-3
    )
    return estimator.fit(training_df)


def _predict_income_levels(
    areas: DataFrame, classifier: LogisticRegressionModel | None
) -> DataFrame:
    if classifier is None:
        return areas.withColumn("predicted_level", lit(None).cast("string"))
    predicted_level = lit(list(INCOME_LEVELS))[col("prediction").cast("int")]
    return classifier.transform(areas).select(
        *areas.columns, predicted_level.alias("predicted_level")
    )

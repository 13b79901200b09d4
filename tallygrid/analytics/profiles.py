"""Per-area vectors of category scores, with a PCA index and k-means segmentation."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    expr,
    lit,
    nvl,
    pmod,
    posexplode,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from tallygrid.operators.joins import lookup_join
from tallygrid.operators.numbering import add_global_row_number
from tallygrid.operators.sizing import ROWS_PER_TASK, compute_task_count
from tallygrid.session import run_concurrently
from tallygrid.sources.scratch import materialize

# Fill value for categories in which an area has no score.
NEUTRAL_SCORE = 50.0

_HASH_BUCKETS = 256


@dataclass(frozen=True)
class Profiles:
    """Area profile vectors and the mapping from category to vector index.

    `areas` holds (`area_code`, `category_count`, `profile`), and `categories` maps each
    `category_id` to its index, `coordinate`.
    """

    areas: DataFrame
    categories: DataFrame

    @classmethod
    def from_scores(
        cls, scores_df: DataFrame, rows_per_task: int = ROWS_PER_TASK
    ) -> "Profiles":
        """Build profiles by averaging the yearly `score` per `area_code` and `category_id`.

        Each task aggregates about `rows_per_task` of these means, regardless of input size.
        """
        # Round away floating-point differences caused by summation order.
        mean_score = expr("bround(avg(score), 11) AS score")
        means_df = materialize(
            scores_df.groupBy("area_code", "category_id").agg(mean_score)
        )
        categories_df = add_global_row_number(
            means_df.select("category_id").distinct(), ["category_id"], "coordinate"
        )
        categories_df = materialize(
            categories_df.withColumn("coordinate", expr("int(coordinate - 1)"))
        )
        score_map = expr(
            "map_from_entries(collect_list(struct(coordinate, score))) AS scores"
        )
        indexed_df = lookup_join(means_df, categories_df, ["category_id"])
        if (row_count := means_df.count()) > rows_per_task:
            num_partitions = compute_task_count(
                scores_df.sparkSession, row_count, rows_per_task
            )
            indexed_df = indexed_df.repartition(num_partitions, "area_code")
        areas_df = indexed_df.groupBy("area_code").agg(score_map)
        default_scores = array_repeat(lit(NEUTRAL_SCORE), categories_df.count())
        score_array = transform(
            default_scores, lambda default, i: nvl(col("scores")[i], default)
        )
        profile = array_to_vector(score_array).alias("profile")
        category_count = expr("bigint(size(scores)) AS category_count")
        return cls(
            materialize(areas_df.select("area_code", category_count, profile)),
            categories_df,
        )

    def distinct_count(self, up_to: int) -> int:
        """Count distinct profiles, capped at `up_to`.

        The number of distinct hash buckets is a cheap lower bound, so full vectors are compared
        only when it is below `up_to`.
        """
        buckets_df = self.areas.select(pmod(xxhash64("profile"), lit(_HASH_BUCKETS)))
        if buckets_df.distinct().count() >= up_to:
            return up_to
        return self.areas.select("profile").distinct().limit(up_to).count()

    def by_category(self, df: DataFrame, column: str) -> DataFrame:
        """Explode an array column indexed by `coordinate` into one row per `category_id`."""
        exploded_df = df.select(
            *df.drop(column).columns, posexplode(column).alias("coordinate", column)
        )
        return lookup_join(exploded_df, self.categories, ["coordinate"]).drop(
            "coordinate"
        )


def compute_pca_index(profiles: Profiles) -> tuple[DataFrame, DataFrame]:
    """Return each area's `area_index` on the first principal component and each category's `weight`.

    Both are null if all profiles are identical.
    """
    weights = [None] * profiles.categories.count()
    if profiles.distinct_count(up_to=2) == 2:
        component = PCA(k=1, inputCol="profile").fit(profiles.areas).pc.toArray()[:, 0]
        weights = (component if component.sum() >= 0 else -component).tolist()
    weight_array = lit(weights).cast("array<double>")

    area_index = _array_sum(
        zip_with(vector_to_array("profile"), weight_array, lambda x, w: x * w)
    )
    weight_array_df = profiles.areas.sparkSession.range(1).select(
        weight_array.alias("weight")
    )
    weights_df = profiles.by_category(weight_array_df, "weight").select(
        "category_id", "weight"
    )
    areas_df = profiles.areas.select(
        "area_code", "category_count", area_index.alias("area_index")
    )
    return areas_df, weights_df


def segment_areas(
    profiles: Profiles, segment_count: int = 5, attempts: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Return each area's `segment` and `centre_distance`, and each segment's centroid and size.

    k-means can converge to a poor local optimum, so the best of several seeded `attempts` is kept.
    """
    distinct_count = profiles.distinct_count(up_to=segment_count + 1)
    if distinct_count < 2:
        assignments_df = profiles.areas.withColumn("segment", lit(1))
    else:
        fit_jobs = [
            partial(_fit_kmeans, profiles.areas, segment_count, distinct_count, seed)
            for seed in range(attempts)
        ]
        models = run_concurrently(profiles.areas.sparkSession, *fit_jobs)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments_df = best_model.transform(profiles.areas).withColumn(
            "segment", expr("prediction + 1")
        )

    centroids_df = materialize(
        assignments_df.groupBy("segment").agg(
            expr("count(*) AS area_count"),
            vector_to_array(Summarizer.mean(col("profile"))).alias("centre"),
        )
    )
    squared_diffs = zip_with(
        vector_to_array("profile"), "centre", lambda x, c: F.pow(x - c, 2)
    )
    areas_df = lookup_join(assignments_df, centroids_df, ["segment"]).select(
        "area_code",
        "category_count",
        "segment",
        sqrt(_array_sum(squared_diffs)).alias("centre_distance"),
    )
    centroid_map = expr(
        "map_from_entries(collect_list(struct(category_id, centre))) AS centre"
    )
    coordinates_df = profiles.by_category(centroids_df, "centre")
    return areas_df, coordinates_df.groupBy("segment", "area_count").agg(centroid_map)


def _fit_kmeans(
    areas: DataFrame, segment_count: int, distinct: int, seed: int
) -> KMeansModel:
    kmeans = KMeans(
        featuresCol="profile", k=segment_count, seed=seed, maxIter=100, tol=0.05
    )
    if distinct > segment_count:
        return kmeans.fit(areas)
    # Random init samples without replacement, so each distinct profile gets its own cluster.
    return (
        kmeans.setK(distinct)
        .setInitMode("random")
        .fit(areas.select("profile").distinct())
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)

"""Text models for daily menus: cooking style clustering and like share prediction."""

from datetime import date
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    pmod,
    stddev_pop,
    when,
)

from platewise.models.holdout import DEFAULT_CUTOFF, is_before
from platewise.operators.menus import MENU_DAY_KEYS, filter_open_menus
from platewise.operators.sizing import coalesce_to_cores
from platewise.operators.skew import lookup_join
from platewise.plans.views import read_menu_day_reviews, read_menu_log, read_menu_words
from platewise.sources.scratch import materialize

# Feature hashing keeps row and model sizes bounded as the data grows.
_NUM_TERM_BUCKETS = 2**18
_NUM_STYLE_FEATURES = 2**14
_NUM_LIKE_FEATURES = 2**16

_CLUSTERS_PER_STYLE = 4

# MLlib requires an iteration limit. This one is high enough that training runs to convergence.
_UNLIMITED_ITERATIONS = 2**31 - 1

# Number of reviews at which a restaurant or word effect is shrunk by half.
_RESTAURANT_SHRINKAGE = 50
_WORD_SHRINKAGE = 200


def menu_style_clusters(
    spark: SparkSession,
    data_dir: str,
    styles: int = 8,
    seed: int = 0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Cluster daily menus into cooking styles based on their words.

    With only one centroid per style, k-means often splits one style and combines two others, so
    extra clusters are fitted and then merged. Training runs until no centroid moves by more than
    ``tolerance``.
    """
    menu_days = materialize(
        _load_daily_menu_terms(spark, data_dir).filter(col("word_count") > 0)
    )
    if menu_days.isEmpty():
        return menu_days.select(*MENU_DAY_KEYS, "word_count", lit(0).alias("style"))
    num_clusters = styles * _CLUSTERS_PER_STYLE
    stages = [
        _build_hashing_tf(_NUM_STYLE_FEATURES),
        IDF(inputCol="features", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="direction"),
        KMeans(
            featuresCol="direction",
            k=num_clusters,
            maxIter=_UNLIMITED_ITERATIONS,
            tol=tolerance,
            seed=seed,
            solver="row",
        ),
    ]
    model = Pipeline(stages=stages).fit(coalesce_to_cores(menu_days))
    style = lit(_merge_clusters_into_styles(model.stages[-1], styles))[
        col("prediction")
    ]
    return model.transform(menu_days).select(
        *MENU_DAY_KEYS, "word_count", style.alias("style")
    )


def predict_menu_likes(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Predict the share of likes per menu day on or after the cutoff, training on earlier days.

    The baseline is the restaurant's smoothed historical share. A ridge regression on the day's
    words, weighted by review count, predicts the deviation from that baseline. Training stops when
    the relative improvement in loss falls below ``tolerance``.
    """
    menu_days = materialize(
        _load_daily_menu_terms(spark, data_dir)
        .join(read_menu_day_reviews(spark, data_dir), list(MENU_DAY_KEYS), "left")
        .fillna(0)
    )
    reviews = col("total_reviews")
    likes = col("positive_reviews")
    history = menu_days.filter(is_before("menu_date", cutoff) & (reviews > 0))
    total_likes, total_reviews = history.agg(F.sum(likes), F.sum(reviews)).first()
    global_share = total_likes / total_reviews if total_reviews else 0.5
    smoothed_share = global_share + F.sum(likes - global_share * reviews) / (
        F.sum(reviews) + _RESTAURANT_SHRINKAGE
    )
    baselines = materialize(
        history.groupBy("restaurant_name").agg(smoothed_share.alias("usual_share"))
    )

    def add_features(df: DataFrame) -> DataFrame:
        with_baseline = lookup_join(df, baselines, ["restaurant_name"], "left")
        return _build_hashing_tf(_NUM_LIKE_FEATURES).transform(
            with_baseline.fillna({"usual_share": global_share})
        )

    training = add_features(history).withColumn(
        "label", likes / reviews - col("usual_share")
    )
    holdout = add_features(menu_days.filter(~is_before("menu_date", cutoff)))
    holdout = _with_word_effect(holdout, training, tolerance)
    share = least(greatest(col("usual_share") + col("word_effect"), lit(0.0)), lit(1.0))
    return holdout.select(
        *MENU_DAY_KEYS, reviews, likes, share.alias("predicted_share")
    )


def _merge_clusters_into_styles(model: KMeansModel, styles: int) -> list[int]:
    """Map clusters to ``styles`` groups, greedily merging the pair with least information loss."""
    centroids = model.clusterCenters()
    sizes = model.summary.clusterSizes

    @cache
    def entropy(clusters: tuple[int, ...]) -> float:
        weights = sum(centroids[cluster] * sizes[cluster] for cluster in clusters)
        weights = weights[weights > 0]
        return -np.sum(weights * np.log(weights / weights.sum()))

    def information_loss(pair: tuple[tuple[int, ...], ...]) -> float:
        return entropy(pair[0] + pair[1]) - entropy(pair[0]) - entropy(pair[1])

    groups = [(cluster,) for cluster in range(len(centroids))]
    while len(groups) > styles:
        closest = min(combinations(groups, 2), key=information_loss)
        groups = [group for group in groups if group not in closest] + [
            closest[0] + closest[1]
        ]
    style_by_cluster = {
        cluster: style for style, group in enumerate(groups) for cluster in group
    }
    return [style_by_cluster[cluster] for cluster in range(len(centroids))]


def _with_word_effect(
    holdout: DataFrame, training: DataFrame, tolerance: float
) -> DataFrame:
    """Fit a ridge regression of ``label`` on ``features``; add ``word_effect`` to ``holdout``."""
    total_weight, label_stddev = training.agg(
        F.sum("total_reviews"), stddev_pop("label")
    ).first()
    if not label_stddev:
        return holdout.withColumn("word_effect", lit(0.0))
    regression = LinearRegression(
        weightCol="total_reviews",
        predictionCol="word_effect",
        # MLlib divides the loss by the total weight, and the penalty by the label's stddev.
        regParam=_WORD_SHRINKAGE * label_stddev / total_weight,
        standardization=False,
        maxIter=_UNLIMITED_ITERATIONS,
        tol=tolerance,
    )
    return regression.fit(coalesce_to_cores(training)).transform(holdout)


def _load_daily_menu_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``word_count`` and distinct hashed ``terms`` per restaurant and open menu date."""
    term = when(col("word").isNotNull(), pmod(F.hash("word"), lit(_NUM_TERM_BUCKETS)))
    # Include all open days so that a day whose menus have no words still gets a row.
    open_days = filter_open_menus(read_menu_log(spark, data_dir)).select(*MENU_DAY_KEYS)
    return (
        read_menu_words(spark, data_dir)
        .select(*MENU_DAY_KEYS, "word")
        .unionByName(open_days, allowMissingColumns=True)
        .groupBy(*MENU_DAY_KEYS)
        .agg(count("word").alias("word_count"), collect_set(term).alias("terms"))
    )


def _build_hashing_tf(num_features: int) -> HashingTF:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )

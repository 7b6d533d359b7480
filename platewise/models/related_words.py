"""Related menu words, found by clustering co-occurrence vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from platewise.operators.ranking import top_k
from platewise.operators.sizing import coalesce_to_cores
from platewise.operators.words import count_bigrams, with_lift
from platewise.plans.views import read_menu_word_lists
from platewise.sources.scratch import ScratchSpace, materialize

# Number of hash buckets for context words. Keeps vector size independent of vocabulary size.
_DIMENSIONS = 256

# Pads the start and end of each menu. Real words are never empty, so it cannot collide.
_BOUNDARY_TOKEN = ""


def related_menu_words(
    spark: SparkSession,
    data_dir: str,
    groups: int = 64,
    related: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster menu words by context so that word clouds can group similar dishes.

    Clustering uses cosine distance on the output of ``build_word_vectors``. Words are compared with
    centroids, never pairwise. Each cluster is named after its most frequent word, and
    ``related_words`` lists the most frequent other words in the same cluster.
    """
    with ScratchSpace(spark) as scratch:
        vectors = scratch.materialize(
            build_word_vectors(read_menu_word_lists(spark, data_dir))
        )
        words = materialize(_cluster_words(vectors, groups, seed).drop("features"))
    top_words = (
        top_k(words, ["group"], [desc("frequency"), "word"], related + 1, "place")
        .groupBy("group")
        .agg(sort_array(collect_list(struct("place", "word")))["word"].alias("leaders"))
    )
    # Safe to broadcast: one small row per cluster, regardless of input size.
    return words.join(broadcast(top_words), "group").select(
        "word",
        "frequency",
        col("leaders")[0].alias("group_name"),
        F.slice(array_except("leaders", array("word")), 1, related).alias(
            "related_words"
        ),
    )


def build_word_vectors(menus: DataFrame) -> DataFrame:
    """Return the ``frequency`` and ``features`` vector of each word in the ``words`` arrays.

    A word's features are the words immediately before and after it, weighted by bigram frequency
    and lift. Signed feature hashing approximately preserves the cosine similarity between vectors
    (Weinberger et al., 2009).
    """
    padded = array_append(
        array_prepend("words", _BOUNDARY_TOKEN), _BOUNDARY_TOKEN
    ).alias("words")
    bigrams = with_lift(count_bigrams(menus.select(padded)))

    def build_context_pair(word_col: str, context_col: str) -> Column:
        context_hash = xxhash64(lit(context_col), context_col)
        return struct(col(word_col).alias("word"), context_hash.alias("context"))

    context_pairs = array(
        build_context_pair("first_word", "second_word"),
        build_context_pair("second_word", "first_word"),
    )
    weight = signum("context") * log1p("frequency") * log1p("lift")
    dimensions = sequence(lit(0), lit(_DIMENSIONS - 1))
    values = transform(
        dimensions, lambda dimension: zeroifnull(col("weights")[dimension])
    )
    # Append a small constant to avoid a zero vector when a word's weights cancel out.
    features = array_to_vector(array_append(values, 1e-6))
    return (
        bigrams.select("*", inline(context_pairs))
        .filter(col("word") != _BOUNDARY_TOKEN)
        .groupBy("word", pmod("context", _DIMENSIONS).alias("dimension"))
        .agg(F.sum(weight).alias("weight"), F.sum("frequency").alias("neighbours"))
        .groupBy("word")
        .agg(
            expr("sum(neighbours) DIV 2").alias("frequency"),
            map_from_entries(collect_list(struct("dimension", "weight"))).alias(
                "weights"
            ),
        )
        .select("word", "frequency", features.alias("features"))
    )


def _cluster_words(vectors: DataFrame, groups: int, seed: int) -> DataFrame:
    if vectors.isEmpty():
        return vectors.withColumn("group", lit(0))
    # Most distinct words are typos. Weight by frequency so they don't dominate the centroids.
    weighted = vectors.withColumn("weight", sqrt("frequency"))
    kmeans = KMeans(
        k=groups,
        seed=seed,
        distanceMeasure="cosine",
        weightCol="weight",
        predictionCol="group",
    )
    return kmeans.fit(coalesce_to_cores(weighted)).transform(vectors)

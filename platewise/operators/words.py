"""Word statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, element_at, log, posexplode

from platewise.operators.ranking import top_k
from platewise.operators.skew import HotKeys, lookup_join
from platewise.sources.scratch import materialize


def count_word_frequencies(words: DataFrame) -> DataFrame:
    """Compute ``frequency`` per restaurant and word, given one row per occurrence."""
    return words.groupBy("restaurant_name", "word").agg(count("*").alias("frequency"))


def get_top_words(frequencies: DataFrame, k: int) -> DataFrame:
    """Return each restaurant's ``k`` most frequent words with their ``word_rank``.

    Ties are broken alphabetically.
    """
    return top_k(
        frequencies, ["restaurant_name"], [desc("frequency"), "word"], k, "word_rank"
    )


def get_weighted_top_words(frequencies: DataFrame, k: int) -> DataFrame:
    """Return each restaurant's top ``k`` words with ``weight`` = frequency / its max frequency."""
    max_frequency = F.max("frequency").over(Window.partitionBy("restaurant_name"))
    return get_top_words(frequencies, k).withColumn(
        "weight", col("frequency") / max_frequency
    )


def compute_tf_idf(frequencies: DataFrame) -> DataFrame:
    """Add ``restaurant_count`` and ``score`` = frequency * ln(num_restaurants / restaurant_count).

    Words that every restaurant uses would score 0 and are excluded.
    """
    frequencies = materialize(frequencies)
    num_restaurants = frequencies.select("restaurant_name").distinct().count()
    document_frequencies = (
        frequencies.groupBy("word")
        .agg(count("*").alias("restaurant_count"))
        .filter(col("restaurant_count") < num_restaurants)
    )
    score = col("frequency") * log(num_restaurants / col("restaurant_count"))
    return lookup_join(frequencies, document_frequencies, ["word"]).withColumn(
        "score", score
    )


def count_bigrams(menus: DataFrame) -> DataFrame:
    """Count adjacent (``first_word``, ``second_word``) pairs in the ``words`` arrays."""
    return (
        menus.select("words", posexplode("words").alias("position", "second_word"))
        .filter(col("position") > 0)
        .groupBy(
            element_at("words", col("position")).alias("first_word"), "second_word"
        )
        .agg(count("*").alias("frequency"))
    )


def with_lift(bigrams: DataFrame) -> DataFrame:
    """Add ``lift``: a bigram's ``frequency`` divided by that expected for independent words."""
    bigrams = materialize(bigrams)
    total = bigrams.agg(F.sum("frequency").cast("double")).scalar()
    joined = bigrams
    for column in ("first_word", "second_word"):
        marginals = bigrams.groupBy(column).agg(
            F.sum("frequency").cast("double").alias(f"_all_{column}")
        )
        joined = lookup_join(
            joined, marginals, [column], hot_keys=HotKeys(bigrams, [column])
        )
    lift = col("frequency") * total / (col("_all_first_word") * col("_all_second_word"))
    return joined.select(*bigrams.columns, lift.alias("lift"))

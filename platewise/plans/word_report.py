"""Per-restaurant menu word reports: top words, bar charts and word clouds."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from platewise.functions.text import chart_title
from platewise.operators.charts import render_bar_charts, render_word_clouds
from platewise.operators.corpus import build_corpus_parts, build_full_corpus
from platewise.operators.lexicon import Lexicon
from platewise.operators.menus import filter_open_menus
from platewise.operators.ranking import top_k
from platewise.operators.sizing import use_all_cores
from platewise.operators.words import (
    get_top_words,
    compute_tf_idf,
    get_weighted_top_words,
    count_word_frequencies,
)
from platewise.plans.ingest import MENU_LOAD
from platewise.plans.views import (
    read_lexicon,
    read_menu_log,
    read_menu_texts,
    read_menu_word_lists,
    read_menu_words,
)
from platewise.schemas import MENUS_SCHEMA
from platewise.sources.catalog import (
    ensure_schema,
    publish_view,
    read_table,
    build_select_sql,
)
from platewise.sources.inputs import resolve_input_path
from platewise.sources.scratch import resolve_output_dir
from platewise.sources.tables import StoredTable, overwrite_table

log = logging.getLogger(__name__)

# Chart title prefixes, prepended to the restaurant name.
CLOUD_TITLE = "Ravintola "
BAR_CHART_TITLE = "Most Frequent Words in Ravintola "


@dataclass(frozen=True)
class WordReport:
    """Outputs of a single run of the menu text job."""

    menus: DataFrame
    non_null_counts: dict[str, int]
    vocabulary_size: int
    top_words: DataFrame


def build_word_report(
    spark: SparkSession,
    bronze_table: str,
    lexicon: Lexicon,
    out_dir: str,
    top: int = 50,
) -> WordReport:
    """Run the menu text job on a bronze table, specified by name or path.

    Tokens and word counts are each computed once and persisted to the stored tables
    ``menus_tokenized`` and ``menu_word_frequencies``.
    """
    menus = use_all_cores(
        filter_open_menus(read_table(spark, bronze_table, MENUS_SCHEMA))
    )
    observation = Observation()
    tokenized = lexicon.with_word_list(menus, "menus_tokenized").observe(
        observation, *(count(name).alias(name) for name in MENUS_SCHEMA.names)
    )
    menus = overwrite_table(tokenized, f"{out_dir}/menus_tokenized")
    log.info("non-null values per column of the open menus: %s", observation.get)

    words = menus.select("restaurant_name", explode("menus_tokenized").alias("word"))
    frequencies = overwrite_table(
        count_word_frequencies(words), f"{out_dir}/menu_word_frequencies"
    )
    vocabulary_size = frequencies.select("word").distinct().count()
    log.info("distinct words: %d", vocabulary_size)

    title = chart_title(BAR_CHART_TITLE, "restaurant_name").alias("title")
    top_words = get_top_words(frequencies, top).select(
        "restaurant_name", title, "word_rank", "word", "frequency"
    )
    return WordReport(menus, observation.get, vocabulary_size, top_words)


def menu_word_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top: int = 50,
    bronze_table: str | None = None,
) -> DataFrame:
    """Run the full menu text job and return each restaurant's most frequent words.

    ``bronze_table`` (a catalog name or path) overrides the bronze log in ``data_dir``.
    """
    bronze = bronze_table or resolve_input_path(spark, data_dir, MENU_LOAD.target)
    lexicon = read_lexicon(spark, data_dir)
    return build_word_report(
        spark, bronze, lexicon, resolve_output_dir(spark, out_dir), top
    ).top_words


def publish_menu_report(
    spark: SparkSession,
    data_dir: str,
    bronze_table: str | None = None,
    schema: str | None = None,
    out_dir: str | None = None,
    top: int = 50,
) -> DataFrame:
    """Load menus into a catalog table, run the text job on it, and publish the results as views.

    Creates the views ``menus_tokenized``, ``menu_word_frequencies`` and ``menu_top_words`` in
    ``schema``, then queries them to return a per-restaurant summary.
    """
    schema, out_dir = ensure_schema(spark, schema, out_dir)
    bronze_table = bronze_table or f"{schema}.{MENU_LOAD.target}"
    MENU_LOAD.run(
        spark, resolve_input_path(spark, data_dir, MENU_LOAD.source), bronze_table
    )
    report = build_word_report(
        spark, bronze_table, read_lexicon(spark, data_dir), out_dir, top
    )
    overwrite_table(report.top_words, f"{out_dir}/menu_top_words")

    def publish_and_group(name: str) -> GroupedData:
        table = StoredTable(spark, f"{out_dir}/{name}")
        publish_view(spark, f"{schema}.{name}", build_select_sql(table))
        return spark.table(f"{schema}.{name}").groupBy("restaurant_name")

    menu_counts = publish_and_group("menus_tokenized").agg(
        count("*").alias("menu_count")
    )
    word_stats = publish_and_group("menu_word_frequencies").agg(
        F.sum("frequency").alias("total_words"), count("*").alias("vocabulary_size")
    )
    ranked_words = sort_array(collect_list(struct("word_rank", "word")))["word"]
    top_words = publish_and_group("menu_top_words").agg(ranked_words.alias("top_words"))
    return (
        menu_counts.join(
            word_stats.join(top_words, "restaurant_name"), "restaurant_name", "left"
        )
        .fillna(0)
        .withColumn("top_words", coalesce("top_words", array()))
    )


def menus_source_to_words(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top: int = 50
) -> DataFrame:
    """Load new menus and return the top words with their total and newly added frequencies."""
    bronze = MENU_LOAD.run_in_folder(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    )
    *prev_commits, latest_commit = bronze.commits()
    new_menus = bronze.read([latest_commit]).withColumn("is_added", lit(True))
    menus = (
        bronze.read(prev_commits)
        .withColumn("is_added", lit(False))
        .unionByName(new_menus)
    )
    frequencies = (
        read_lexicon(spark, data_dir)
        .words(use_all_cores(filter_open_menus(menus)))
        .groupBy("restaurant_name", "word")
        .agg(
            count("*").alias("frequency"), count_if("is_added").alias("added_frequency")
        )
    )
    return get_top_words(frequencies, top).select(
        "restaurant_name", "word_rank", "word", "frequency", "added_frequency"
    )


def menu_word_cloud(spark: SparkSession, data_dir: str, top: int = 200) -> DataFrame:
    """Return the words and relative weights for each restaurant's word cloud."""
    words = _get_chart_words(spark, data_dir, CLOUD_TITLE, top)
    return words.select("restaurant_name", "title", "word", "frequency", "weight")


def menu_word_cloud_pictures(
    spark: SparkSession, data_dir: str, top: int = 200
) -> DataFrame:
    """Render each restaurant's word cloud as an SVG string."""
    return render_word_clouds(_get_chart_words(spark, data_dir, CLOUD_TITLE, top))


def menu_word_bar_charts(
    spark: SparkSession, data_dir: str, top: int = 50
) -> DataFrame:
    """Render a bar chart of each restaurant's most frequent words as an SVG string."""
    return render_bar_charts(_get_chart_words(spark, data_dir, BAR_CHART_TITLE, top))


def menu_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences and the menus that contain it, per restaurant."""
    # Append each menu's distinct words to its word list so one aggregation computes both counts.
    exploded = posexplode(concat("words", array_distinct("words"))).alias(
        "position", "word"
    )
    is_occurrence = col("position") < col("length")
    return (
        read_menu_word_lists(spark, data_dir)
        .withColumn("length", size("words"))
        .select("restaurant_name", "length", exploded)
        .groupBy("restaurant_name", "word")
        .agg(
            count_if(is_occurrence).alias("frequency"),
            count_if(~is_occurrence).alias("menu_count"),
        )
    )


def restaurant_distinctive_words(
    spark: SparkSession, data_dir: str, top: int = 50
) -> DataFrame:
    """Return each restaurant's most distinctive words, ranked by TF-IDF."""
    scored = compute_tf_idf(count_word_frequencies(read_menu_words(spark, data_dir)))
    # Round so that scores differing only by floating-point error are treated as ties.
    order_by = [F.round("score", 6).desc(), "word"]
    return top_k(scored, ["restaurant_name"], order_by, top, "word_rank").select(
        "restaurant_name", "word_rank", "word", "frequency", "restaurant_count", "score"
    )


def restaurant_corpus_parts(
    spark: SparkSession, data_dir: str, menus_per_part: int = 100
) -> DataFrame:
    """Return each restaurant's menu corpus split into numbered parts of bounded size."""
    menus = filter_open_menus(read_menu_log(spark, data_dir))
    return build_corpus_parts(menus, read_lexicon(spark, data_dir), menus_per_part)


def restaurant_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each restaurant's menu words into a single string, oldest menu first.

    Spark strings are limited to 2 GB. For a larger corpus, use ``restaurant_corpus_parts``, or
    render the word cloud from ``menu_word_cloud``.
    """
    return build_full_corpus(
        read_menu_texts(spark, data_dir), read_lexicon(spark, data_dir)
    )


def _get_chart_words(
    spark: SparkSession, data_dir: str, title: str, top: int
) -> DataFrame:
    words = get_weighted_top_words(
        count_word_frequencies(read_menu_words(spark, data_dir)), top
    )
    return words.withColumn("title", chart_title(title, "restaurant_name"))

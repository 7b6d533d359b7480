"""Menu history: current versions, revisions, rotation, availability and closures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    max_by,
    median,
    size,
    sort_array,
    to_json,
)

from platewise.functions.menus import STATUSES, menu_status
from platewise.functions.text import digest
from platewise.functions.time import date_parts
from platewise.operators.latest import get_latest_per_key
from platewise.operators.menus import (
    MENU_DAY_KEYS,
    MENU_SEQUENCE_COLUMNS,
    is_complete,
    filter_open_menus,
    get_latest_daily_menus,
)
from platewise.operators.sizing import use_all_cores
from platewise.operators.timeline import build_version_timeline
from platewise.plans.views import get_hot_menu_keys, read_lexicon, read_menu_log
from platewise.schemas import MENU_VERSION_KEY
from platewise.sources.scratch import resolve_output_dir
from platewise.sources.tables import overwrite_table


def menus_current(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of each menu's latest version, with its status."""
    versions = read_menu_log(spark, data_dir).filter(is_complete(MENU_VERSION_KEY))
    order_by = ["menu_timestamp", "menu_date", "restaurant_name", "menu_raw"]
    current = get_latest_per_key(versions, ["id"], order_by).withColumn(
        "status", menu_status()
    )
    return overwrite_table(
        current, f"{resolve_output_dir(spark, out_dir)}/menus_current"
    )


def menu_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words added and removed by each edit of an open menu."""
    versions = filter_open_menus(read_menu_log(spark, data_dir)).select(
        *MENU_VERSION_KEY, "menu_raw"
    )
    hot_keys = get_hot_menu_keys(spark, data_dir, ["id"])
    # Most menus are never edited, so pair consecutive versions first and tokenize only the pairs.
    edits = (
        build_version_timeline(versions, hot_keys, "menu_timestamp", carry=["menu_raw"])
        .filter(col("previous").isNotNull())
        .withColumn("previous_raw", col("previous.menu_raw"))
    )
    lexicon = read_lexicon(spark, data_dir)
    edits = lexicon.with_word_list(edits, "before", text="previous_raw")
    return lexicon.with_word_list(edits, "after").select(
        *MENU_VERSION_KEY,
        col("previous.menu_timestamp").alias("previous_timestamp"),
        sort_array(array_except("after", "before")).alias("added_words"),
        sort_array(array_except("before", "after")).alias("removed_words"),
    )


def menu_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each restaurant repeats a menu's word set, and the median gap in days."""
    daily_menus = get_latest_per_key(
        filter_open_menus(read_menu_log(spark, data_dir)),
        MENU_DAY_KEYS,
        MENU_SEQUENCE_COLUMNS,
    )
    word_set_hash = digest(to_json(sort_array(array_distinct("words"))))
    # Skew is bounded: after deduplication, each restaurant has at most one row per calendar day.
    word_set_window = Window.partitionBy("restaurant_name", "word_set").orderBy(
        "menu_date"
    )
    return (
        read_lexicon(spark, data_dir)
        .with_word_list(use_all_cores(daily_menus))
        .filter(size("words") > 0)
        .select(*MENU_DAY_KEYS, word_set_hash.alias("word_set"))
        .repartition("restaurant_name")
        .withColumn(
            "gap", datediff("menu_date", lag("menu_date").over(word_set_window))
        )
        .groupBy("restaurant_name")
        .agg(
            count("*").alias("menu_days"),
            count("gap").alias("repeat_days"),
            median("gap").alias("median_gap_days"),
        )
    )


def menu_availability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days by menu status (open, closed, not found or missing) per restaurant and month."""
    status_counts = [
        count_if(col("status") == status).alias(f"{status}_days") for status in STATUSES
    ]
    return (
        get_latest_daily_menus(read_menu_log(spark, data_dir))
        .withColumns(date_parts("menu_date"))
        .groupBy("restaurant_name", "year", "month")
        .agg(*status_counts, count("*").alias("listed_days"))
        .withColumn("open_share", col("open_days") / col("listed_days"))
    )


def restaurant_closure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive closed days, ignoring unlisted dates such as weekends."""
    date_window = Window.partitionBy("restaurant_name").orderBy("menu_date")
    is_closed = col("status") == "closed"
    return (
        get_latest_daily_menus(read_menu_log(spark, data_dir))
        .withColumns(
            {
                # Gaps and islands: the running count of non-closed days is constant in a closure.
                "spell": count_if(~is_closed).over(date_window),
                "next_date": lead("menu_date").over(date_window),
            }
        )
        .filter(is_closed)
        .groupBy("restaurant_name", "spell")
        .agg(
            F.min("menu_date").alias("first_date"),
            F.max("menu_date").alias("last_date"),
            count("*").alias("closed_days"),
            max_by("next_date", "menu_date").alias("next_listed_date"),
        )
        .drop("spell")
    )

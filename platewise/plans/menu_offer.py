"""Monthly statistics on menu prices and diet codes, which tokenization discards.

Both jobs read the latest menu for each day, so edits and duplicates aren't double-counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, avg, col, count, count_if, explode

from platewise.functions.menus import (
    DIET_CODES,
    extract_diet_codes,
    extract_prices_in_cents,
)
from platewise.functions.time import date_parts
from platewise.operators.menus import get_latest_daily_menus
from platewise.plans.views import read_menu_log


def menu_prices_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, mean and maximum menu price, in euros, per restaurant and month."""
    return (
        _read_open_days(spark, data_dir)
        .withColumn("cents", explode(extract_prices_in_cents()))
        .groupBy("restaurant_name", "year", "month")
        .agg(
            count("*").alias("prices"),
            (F.min("cents") / 100).alias("lowest_price"),
            (avg("cents") / 100).alias("mean_price"),
            (F.max("cents") / 100).alias("highest_price"),
        )
    )


def menu_diets_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open days with a dish for each special diet, per restaurant and month."""
    diet_day_counts = [
        count_if(array_contains("codes", code)).alias(f"{diet}_days")
        for diet, code in DIET_CODES.items()
    ]
    return (
        _read_open_days(spark, data_dir)
        .withColumn("codes", extract_diet_codes())
        .groupBy("restaurant_name", "year", "month")
        .agg(count("*").alias("open_days"), *diet_day_counts)
    )


def _read_open_days(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_menus = get_latest_daily_menus(read_menu_log(spark, data_dir))
    return daily_menus.filter(col("status") == "open").withColumns(
        date_parts("menu_date")
    )

"""Per-restaurant text corpora, built by concatenating menu words in chronological order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    size,
    sort_array,
    struct,
    when,
)

from platewise.functions.time import time_slot
from platewise.operators.lexicon import Lexicon
from platewise.operators.ranking import rank_all

_INTRADAY_ORDER_COLUMNS = ("menu_timestamp", "id", "menu_raw")


def build_corpus_parts(
    menus: DataFrame, lexicon: Lexicon, menus_per_part: int
) -> DataFrame:
    """Build each restaurant's ``corpus`` and ``word_count`` in parts of ``menus_per_part`` menus.

    A task holds at most one part in memory, regardless of the restaurant's corpus size.
    """
    numbered = rank_all(
        menus, ["restaurant_name"], ["menu_date", *_INTRADAY_ORDER_COLUMNS], "number"
    )
    parts = numbered.withColumn("part", ceil(col("number") / menus_per_part))
    return _concat_in_order(
        _prepare_texts(parts, lexicon), ["restaurant_name", "part"], ["number"]
    )


def build_full_corpus(menus: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build one row per restaurant with its full ``corpus`` and ``word_count``.

    Tokenization, sorting and concatenation are parallelized by the minute each menu was saved. The
    final task for a restaurant only concatenates these pre-aggregated chunks.
    """
    minute_bucket = struct("menu_date", time_slot("menu_timestamp", 60).alias("saved"))
    texts = _prepare_texts(menus, lexicon).withColumn("minute", minute_bucket)
    chunks = _concat_in_order(
        texts, ["restaurant_name", "minute"], _INTRADAY_ORDER_COLUMNS
    )
    return _concat_in_order(chunks, ["restaurant_name"], ["minute"])


def _prepare_texts(menus: DataFrame, lexicon: Lexicon) -> DataFrame:
    columns = {"corpus": array_join("words", " "), "word_count": size("words")}
    return lexicon.with_word_list(menus).withColumns(columns)


def _concat_in_order(
    texts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    chunk = when(col("word_count") > 0, struct(*order_by, "corpus"))
    corpus = concat_ws(" ", sort_array(collect_list(chunk))["corpus"])
    return texts.groupBy(*keys).agg(
        corpus.alias("corpus"), F.sum("word_count").alias("word_count")
    )

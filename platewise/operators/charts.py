"""SVG charts of each restaurant's top words.

The input has a fixed number of words per restaurant and is already partitioned by restaurant, so
rendering reuses the partitioning from the ranking step and needs no extra shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    format_string,
    lit,
    pmod,
    regexp_replace,
    replace,
    sort_array,
    sqrt,
    struct,
    when,
)

_CHART_KEYS = ("restaurant_name", "title")

# The nested SVG is scaled to fit the page, so charts can use any coordinate range.
_PAGE_TEMPLATE = (
    '<svg xmlns="http://www.w3.org/2000/svg" width="1920" height="1080" font-family="monospace">'
    '<rect width="1920" height="1080" fill="%s"/>'
    '<text x="960" y="60" font-size="40" text-anchor="middle" fill="gray">%s</text>'
    '<svg x="40" y="100" width="1840" height="940" viewBox="%s" overflow="visible">%s</svg></svg>'
)

_CLOUD_WORD_TEMPLATE = '<tspan font-size="%s" fill="hsl(%s,70%%,80%%)">%s </tspan>'
_CLOUD_LINE_TEMPLATE = '<text y="%s" text-anchor="middle">%s</text>'
_SMALLEST_FONT, _LARGEST_FONT = 12, 100
# Aspect ratios (width / height) of a monospace character and of the word cloud.
_LETTER_SHAPE, _CLOUD_SHAPE = 0.6, 2.0

_BAR_TEMPLATE = (
    '<g transform="translate(%s) rotate(-90)" font-size="16">'
    '<rect width="%s" height="26" fill="steelblue"/>'
    '<text x="-6" y="18" text-anchor="end">%s</text><text x="%s" y="18">%s</text></g>'
)
_BAR_STEP = 32
_LONGEST_BAR = 500
_LABEL_ROOM = 240
_COUNT_ROOM = 100


def render_word_clouds(words: DataFrame) -> DataFrame:
    """Render one ``svg`` per restaurant from ``title``, ``word_rank``, ``word`` and ``weight``.

    Words fill centred lines by descending weight. Lines alternate below and above the centre.
    """
    chart_window = Window.partitionBy(*_CHART_KEYS)
    font_size = ceil(_SMALLEST_FONT + (_LARGEST_FONT - _SMALLEST_FONT) * col("weight"))
    width = ceil(_LETTER_SHAPE * font_size * (F.length("word") + 1))
    line_width = sqrt(_CLOUD_SHAPE * F.sum(width * font_size).over(chart_window))
    line_index = floor(
        (F.sum(width).over(chart_window.orderBy("word_rank")) - width) / line_width
    )
    word_svg = format_string(
        _CLOUD_WORD_TEMPLATE, font_size, pmod(F.hash("word"), 360), _escape_xml("word")
    )

    height = col("height")
    is_below = col("line") % 2 == 0
    cumulative_height = F.sum(height).over(
        Window.partitionBy(*_CHART_KEYS, is_below).orderBy("line")
    )
    top = F.min(col("baseline") - height)
    max_width = F.max("width")
    bounds = [-max_width / 2, top, max_width, F.max("baseline") - top]
    lines_svg = _concat_elements(
        format_string(_CLOUD_LINE_TEMPLATE, "baseline", "words"), col("baseline")
    )
    return (
        words.withColumn("line", line_index)
        .groupBy(*_CHART_KEYS, "line")
        .agg(
            F.max(font_size).alias("height"),
            F.sum(width).alias("width"),
            _concat_elements(word_svg, F.hash("word")).alias("words"),
        )
        .withColumn(
            "baseline",
            when(is_below, cumulative_height).otherwise(height - cumulative_height),
        )
        .groupBy(*_CHART_KEYS)
        .agg(_render_page("black", bounds, lines_svg))
    )


def render_bar_charts(words: DataFrame) -> DataFrame:
    """Like ``render_word_clouds``, but draw one bar per word, labelled with its ``frequency``."""
    length = ceil(_LONGEST_BAR * col("weight"))
    left = _BAR_STEP * (col("word_rank") - 1)
    bar_svg = format_string(
        _BAR_TEMPLATE, left, length, _escape_xml("word"), length + 6, "frequency"
    )
    top = -_LONGEST_BAR - _COUNT_ROOM
    bounds = [lit(0), lit(top), _BAR_STEP * count("*"), lit(_LABEL_ROOM - top)]
    return words.groupBy(*_CHART_KEYS).agg(
        _render_page("white", bounds, _concat_elements(bar_svg, col("word_rank")))
    )


def _render_page(background: str, bounds: list[Column], content: Column) -> Column:
    """Render a titled SVG page with ``bounds`` (left, top, width, height) as the viewBox."""
    view_box = concat_ws(" ", *bounds)
    return format_string(
        _PAGE_TEMPLATE, lit(background), _escape_xml("title"), view_box, content
    ).alias("svg")


def _concat_elements(element: Column, order_by: Column) -> Column:
    elements = collect_list(struct(order_by.alias("order"), element.alias("element")))
    return concat_ws("", sort_array(elements)["element"])


def _escape_xml(column: str) -> Column:
    """Escape a text column for use inside an XML element."""
    text = regexp_replace(column, r"[\p{Cntrl}\x{FFFE}\x{FFFF}]", " ")
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text

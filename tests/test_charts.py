"""Test that charts are well-formed SVG and contain exactly the top-ranked words."""

from itertools import pairwise
from xml.etree import ElementTree

from platewise.plans.word_report import menu_word_bar_charts, menu_word_cloud_pictures
from tests.support import run_reference_query, menu, collect_rows, write_tables


def top_words(data_dir: str, top_n: int) -> dict[str, list[tuple[str, int]]]:
    query = (
        "SELECT restaurant_name, list((word, frequency) ORDER BY word_rank)"
        f" FROM word_counts WHERE word_rank <= {top_n} GROUP BY 1"
    )
    return dict(run_reference_query(query, data_dir).fetchall())


def parse_svgs(charts_df) -> dict[str, ElementTree.Element]:
    return {
        name: ElementTree.fromstring(svg).find("{*}svg")
        for name, _, svg in collect_rows(charts_df)
    }


def test_word_cloud_sizes_words_by_frequency_without_overlapping_lines(spark, any_dir):
    expected = top_words(any_dir, 200)
    actual = parse_svgs(menu_word_cloud_pictures(spark, any_dir))
    assert actual.keys() == expected.keys()
    for name, lines in actual.items():
        size_by_word = {
            word.text[:-1]: int(word.get("font-size"))
            for line in lines
            for word in line
        }
        sizes = [size_by_word.pop(word) for word, _ in expected[name]]
        assert not size_by_word and sizes == sorted(sizes, reverse=True)
        for upper, lower in pairwise(lines):
            height = max(int(word.get("font-size")) for word in lower)
            assert int(lower.get("y")) - height == int(upper.get("y"))


def test_bar_chart_has_one_bar_per_word_in_rank_order(spark, any_dir):
    expected = top_words(any_dir, 50)
    actual = parse_svgs(menu_word_bar_charts(spark, any_dir))
    assert actual.keys() == expected.keys()
    for name, bars in actual.items():
        assert [(word.text, int(count.text)) for _, word, count in bars] == expected[
            name
        ]
        lengths = [int(bar.get("width")) for bar, _, _ in bars]
        for length, (_, frequency) in zip(lengths, expected[name], strict=True):
            assert abs(length - lengths[0] * frequency / expected[name][0][1]) <= 1


def test_markup_in_restaurant_name_is_escaped(spark, tmp_path):
    # The restaurant name is a synthetic injection payload.
    data_dir = write_tables(
        tmp_path, menus_bronze=[menu(restaurant="<script>%s &amp;\x00]]>")]
    )
    ((_, _, svg),) = collect_rows(menu_word_cloud_pictures(spark, data_dir))
    assert (
        ElementTree.fromstring(svg).findtext("{*}text")
        == "Ravintola <script>%s &amp; ]]>"
    )

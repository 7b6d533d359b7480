"""Quality rules based on per-document text signals and per-host boilerplate detection.

Menus, footers and legal notices repeat on many pages of a site. These lines are detected by
counting distinct documents per host and line hash. They are removed, and documents that are mostly
boilerplate are rejected. The evaluation shuffles only hashes and lengths, never text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from platewise.llm.bloom import bloom_join
from platewise.llm.documents import (
    WHITESPACE_CHARS,
    deduplicate_by_doc_id,
    let,
    collapse_whitespace,
    text_or_empty,
    split_words,
)
from platewise.llm.staging import stage_table
from platewise.operators.sizing import use_all_cores
from platewise.operators.skew import lookup_join

_SYMBOLS = "[#*$%&|<>]"
_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for quality filtering and boilerplate detection.

    A line is boilerplate if it exceeds both ``max_line_documents`` and ``max_line_share``. The
    share alone would let a large host repeat a footer on thousands of pages, so a line in more than
    ``max_line_documents_any_host`` of a host's documents is boilerplate regardless of host size.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.005
    min_remaining_share: float = 0.4
    max_line_documents_any_host: int = 30


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the quality signals and filter results for each document.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and markup
      characters.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line in the document.
    - ``n_repeat_words``: words covered by 8-grams that occur more than once in the document.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``kept``: neither ``base_failed`` nor ``depleted``.
    - ``n_removed_lines``, ``removed_chars``: boilerplate size after normalisation. Line matching
      ignores case, spacing and numeric values. Blank lines are never removed.
    - ``depleted``: less than ``min_remaining_share`` of the characters remain after boilerplate
      removal.

    Null or empty text yields zero counts and fails. Null hosts are treated as a single host. Rows
    with a null ``doc_id`` are dropped, duplicate IDs count once, and other columns are ignored.
    """
    return _evaluate_quality(deduplicate_by_doc_id(docs), host, limits).drop(
        "removed_lines"
    )


def clean_documents(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with boilerplate removed.

    All input columns are preserved.
    """
    docs = deduplicate_by_doc_id(docs)
    changes = _evaluate_quality(docs, host, limits).filter(
        ~col("kept") | (col("n_removed_lines") > 0)
    )
    changes = changes.select("doc_id", "kept", "removed_lines")
    joined = bloom_join(
        docs.select("doc_id", struct("*").alias("row")), changes, "left"
    )

    def remove_boilerplate(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(kept_indices, lambda i: get(lines, i)), "\n")

    cleaned_text = when(col("kept"), let(split("row.text", "\n"), remove_boilerplate))
    row = col("row").withField("text", cleaned_text.otherwise(col("row.text")))
    return (
        joined.filter(coalesce("kept", lit(True)))
        .select(row.alias("row"))
        .select("row.*")
    )


def _evaluate_quality(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    signals = stage_table(_compute_signals(docs, host))
    lines = signals.select("doc_id", inline("lines"))
    removed = (
        lookup_join(
            lines,
            stage_table(_find_boilerplate(signals, limits)),
            ["line"],
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(
            collect_list("number").alias("removed_lines"),
            F.sum("chars").alias("removed_chars"),
        )
    )
    removed_chars = coalesce("removed_chars", lit(0))
    excess_boilerplate = col(
        "chars"
    ) - removed_chars < limits.min_remaining_share * col("chars")
    base_failed = (col("n_words") < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * col("n_words")
    )
    return signals.join(removed, "doc_id", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~excess_boilerplate).alias("kept"),
        coalesce(array_size("removed_lines"), lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        removed_chars.alias("removed_chars"),
        excess_boilerplate.alias("depleted"),
        "removed_lines",
    )


def _compute_signals(docs: DataFrame, host: str) -> DataFrame:
    """Compute the quality signals and line hashes in a single scan of the text."""
    texts = docs.select(
        "doc_id", xxhash64(host).alias("host"), text_or_empty().alias("text")
    )
    tokenized = use_all_cores(texts).withColumns(
        {"words": split_words(col("text")), "raw_lines": split("text", "\n")}
    )
    tokenized = tokenized.withColumn(
        "lines", _hash_lines(col("raw_lines"), col("host"))
    )
    non_blank_lines = F.filter(
        "raw_lines", lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(_SYMBOLS)),
        "n_dup_lines": let(non_blank_lines, _count_duplicates),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "chars": aggregate("lines.chars", lit(0), lambda acc, chars: acc + chars),
    }
    columns = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select("doc_id", "host", "lines", *columns)


def _hash_lines(lines: Column, host: Column) -> Column:
    def normalise(line: Column) -> Column:
        return regexp_replace(lower(trim(collapse_whitespace(line))), "[0-9]+", "0")

    def build_line_struct(line: Column, index: Column) -> Column:
        line_hash = xxhash64(host, line)
        chars = length(line)
        return struct(
            index.alias("number"), line_hash.alias("line"), chars.alias("chars")
        )

    hashed_lines = transform(transform(lines, normalise), build_line_struct)
    return F.filter(hashed_lines, lambda line: line["chars"] > 0)


def _find_boilerplate(signals: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the hashes of lines whose per-host document frequency exceeds the thresholds."""
    doc_count = col("documents")
    exceeds_hard_limit = doc_count > limits.max_line_documents_any_host
    frequent_lines = stage_table(
        signals.select("host", explode(array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .filter(exceeds_hard_limit | (doc_count > limits.max_line_documents))
    )
    host_counts = stage_table(
        signals.groupBy("host").agg(F.count("*").alias("host_documents"))
    )
    return (
        lookup_join(frequent_lines, host_counts, ["host"])
        .filter(
            exceeds_hard_limit
            | (doc_count > limits.max_line_share * col("host_documents"))
        )
        .select("line")
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out most documents, so only the rest need an exact comparison.
    """
    starts = sequence(lit(1), size(words) - _WINDOW_WORDS + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, _WINDOW_WORDS)

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            array_join(get_ngram(start), " ").alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda pos, i: least(pos - get(dup_starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    ngrams = sort_array(transform(starts, build_ngram_struct))
    return (
        when(size(words) <= _WINDOW_WORDS, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(let(let(ngrams, find_duplicate_starts), count_covered_words))
    )

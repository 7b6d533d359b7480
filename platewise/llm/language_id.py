"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three. A document is assigned
the language whose profile has the smallest out-of-place distance to its own. Letters are
lower-cased, and each run of non-letters collapses to a single space that marks a word boundary.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from platewise.llm.arrays import concat_ranges, find_run_starts, find_runs, slices
from platewise.llm.bloom import bloom_join
from platewise.llm.documents import deduplicate_by_doc_id, select_utf8_texts
from platewise.llm.staging import Workspace
from platewise.operators.ranking import top_k

UNDETERMINED_LANGUAGE = "und"

# Profiles are broadcast to every task, so reject a lang column with more distinct values than this.
MAX_LANGUAGES = 1_000

_SLICE_BYTES = 256 * 1024
_SPACE_CODE_POINT = ord(" ")
_NGRAM_COUNT_COLUMNS = ["lang", "gram", "count"]

# An n-gram is packed as three 21-bit code points. Shorter n-grams are right-padded with zeros.
_NGRAM_BIT_SHIFTS = (42, 21, 0)

# Maps each language to its n-grams in descending order of frequency.
Profiles = Mapping[str, Sequence[str]]


def learn_profiles(docs: DataFrame, size: int = 1000) -> Profiles:
    """Return the ``size`` most frequent n-grams for each ``lang``, across all labelled texts.

    Ties go to the smaller n-gram. Rows with a null language or id are ignored, and the rest are
    deduplicated by id. A language whose texts contain no letters gets no profile.
    """
    labelled = deduplicate_by_doc_id(docs).filter(col("lang").isNotNull())
    counts = (
        select_utf8_texts(labelled, col("lang").cast("string"))
        .mapInArrow(_count_ngrams_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    ranked = top_k(counts, ["lang"], [desc("count"), "gram"], size, "rank")
    sorted_grams = sort_array(collect_list(struct("rank", "gram")))["gram"].alias(
        "grams"
    )
    with Workspace(docs.sparkSession) as workspace:
        profiles = workspace.materialize(ranked.groupBy("lang").agg(sorted_grams))
        if profiles.count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        return {
            lang: list(map(_unpack_ngram, grams))
            for lang, grams in sorted(profiles.collect())
        }


def identify_languages(
    docs: DataFrame, profiles: Profiles, size: int = 300
) -> DataFrame:
    """Predict each text's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``margin``.

    The ``size`` most frequent n-grams of the whole text are compared. An n-gram missing from a
    profile gets the maximum penalty: the length of the longest profile, or ``size`` if larger. The
    score is ``1 - distance / max_distance``. The margin, ``1 - distance / runner_up_distance``, is
    low for mixed-language text. Ties are broken by language name.

    A text that is null or has no letters is labelled ``und`` with a score and margin of 0, as is
    every text if there are no profiles. Rows with a null id are dropped, the rest are deduplicated
    by id, and other columns are ignored.
    """
    return _identify_languages(deduplicate_by_doc_id(docs), profiles, size)


def filter_by_language_confidence(
    docs: DataFrame, profiles: Profiles, min_score: float = 0.3, min_margin: float = 0.1
) -> DataFrame:
    """Return documents whose prediction meets ``min_score`` and ``min_margin``, unchanged."""
    docs = deduplicate_by_doc_id(docs)
    is_low_confidence = (col("score") < min_score) | (col("margin") < min_margin)
    is_rejected = (col("lang_pred") == UNDETERMINED_LANGUAGE) | is_low_confidence
    rejected_ids = (
        _identify_languages(docs, profiles).filter(is_rejected).select("doc_id")
    )
    return bloom_join(docs, rejected_ids, "left_anti")


def _identify_languages(
    docs: DataFrame, profiles: Profiles, size: int = 300
) -> DataFrame:
    languages = sorted(profiles)
    labels = pa.array([*languages, UNDETERMINED_LANGUAGE])
    n_columns = len(languages) + 2
    max_penalty = max([size, *map(len, profiles.values())])
    entries = [
        (_pack_ngram(gram), lang_idx, rank)
        for lang_idx, language in enumerate(languages)
        for rank, gram in enumerate(profiles[language])
    ]
    index = np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, _SLICE_BYTES):
            row, gram, rank = _build_document_profiles(rows, size)
            profile_grams, profile_langs, profile_ranks = broadcast_index.value
            first_match = np.searchsorted(profile_grams, gram)
            n_matches = np.searchsorted(profile_grams, gram, side="right") - first_match
            matches = concat_ranges(first_match, n_matches)
            # Each n-gram found in a profile reduces the distance from its maximum. Two padding
            # columns stay at the maximum so that there is always a runner-up.
            reduction = max_penalty - np.abs(
                np.repeat(rank, n_matches) - profile_ranks[matches]
            )
            flat_idx = np.repeat(row, n_matches) * n_columns + profile_langs[matches]
            reduction = np.bincount(flat_idx, reduction, len(rows) * n_columns).reshape(
                len(rows), n_columns
            )
            gram_counts = np.bincount(row, minlength=len(rows))
            distance = (
                1 - reduction / (max_penalty * np.maximum(gram_counts, 1))[:, None]
            )
            best, second = np.sort(distance)[:, :2].T
            lang_pred = labels.take(
                np.where(gram_counts > 0, distance.argmin(axis=1), len(languages))
            )
            margin = np.divide(
                second - best, second, out=np.zeros(len(rows)), where=second > 0
            )
            predictions = {"lang_pred": lang_pred, "score": 1 - best, "margin": margin}
            yield pa.record_batch({"doc_id": rows["doc_id"], **predictions})

    schema = "doc_id long, lang_pred string, score double, margin double"
    return select_utf8_texts(docs).mapInArrow(predict, schema)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        for rows in slices([batch], _SLICE_BYTES):
            langs = rows["lang"].dictionary_encode()
            lang, gram, count = _count_ngrams(rows["text"], langs.indices.to_numpy())
            partial_counts.append(
                pa.table(
                    [langs.dictionary.take(lang), gram, count], _NGRAM_COUNT_COLUMNS
                )
            )
        grouped = pa.concat_tables(partial_counts).group_by(
            ["lang", "gram"], use_threads=False
        )
        yield from grouped.aggregate([("count", "sum")]).rename_columns(
            _NGRAM_COUNT_COLUMNS
        ).to_batches()


def _build_document_profiles(rows: pa.RecordBatch, size: int) -> tuple[np.ndarray, ...]:
    """Return the row index, n-gram and rank of each text's ``size`` most frequent n-grams."""
    row, gram, count = _count_ngrams(rows["text"], np.arange(len(rows)))
    order = np.argsort((row << 32) - count, kind="stable")
    rank = concat_ranges(0, find_runs(row)[1])
    return row[rank < size], gram[order[rank < size]], rank[rank < size]


def _count_ngrams(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count n-grams per group of texts. Return group, n-gram and count, sorted by the first two.

    Only trigrams are sorted and counted; shorter n-grams are derived from their prefixes.
    """
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    code_points = np.frombuffer(f" {' '.join(decoded)} ".encode("utf-32-le"), np.uint32)
    alphabet, alphabet_index = _build_alphabet(code_points)
    letters = alphabet_index[code_points]
    base = len(alphabet)
    group = np.repeat(groups.astype(np.int64), [len(text) + 1 for text in decoded])

    # The space has index 1. A trigram starts at each letter, and at the space before each word.
    first, second = letters[:-1], letters[1:]
    third = np.append(letters[2:], 0) * (second > 1)
    keys = (((group * base + first) * base + second) * base + third)[first + second > 2]
    keys = np.sort(keys.astype(np.min_scalar_type(keys.max(initial=0)))).astype(
        np.int64
    )
    run_starts, counts = find_runs(keys)
    keys = keys[run_starts]

    grams = [(keys[keys % base > 0], counts[keys % base > 0])]
    for divisor in (base, base**2):
        prefixes = keys // divisor * divisor
        run_starts = find_run_starts(prefixes)
        grams.append((prefixes[run_starts], np.add.reduceat(counts, run_starts)))
    keys, counts = map(np.concatenate, zip(*grams, strict=True))
    order = np.argsort(keys, kind="stable")
    order = order[keys[order] % base**3 != base**2]
    group, *digits = np.unravel_index(keys[order], (groups.max() + 1, base, base, base))
    gram = sum(
        alphabet[digit] << shift
        for digit, shift in zip(digits, _NGRAM_BIT_SHIFTS, strict=True)
    )
    return group, gram, counts[order]


def _build_alphabet(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the alphabet (padding, space, lower-case letters used) and each code point's index."""
    used = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(c.lower()[0]) if c.isalpha() else _SPACE_CODE_POINT
        for c in map(chr, used.tolist())
    ]
    alphabet, indices = np.unique([0, *normalized], return_inverse=True)
    alphabet_index = np.zeros(used[-1] + 1, np.int32)
    alphabet_index[used] = indices[1:]
    return alphabet, alphabet_index


def _pack_ngram(gram: str) -> int:
    return sum(
        ord(character) << shift
        for character, shift in zip(gram, _NGRAM_BIT_SHIFTS, strict=False)
    )


def _unpack_ngram(gram: int) -> str:
    return "".join(chr(gram >> shift & 0x1FFFFF) for shift in _NGRAM_BIT_SHIFTS).rstrip(
        "\0"
    )

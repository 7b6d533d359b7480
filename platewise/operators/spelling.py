"""Fuzzy matching and compound splitting against a dictionary of ``form`` and ``lemma``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    flatten,
    left,
    levenshtein,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

from platewise.operators.sizing import use_all_cores
from platewise.operators.skew import lookup_join
from platewise.sources.scratch import materialize

_MIN_PART_LENGTH = 3


def find_nearest_forms(
    tokens: DataFrame, forms: DataFrame, max_distance: int
) -> DataFrame:
    """Match each distinct ``token`` row to its nearest form within ``max_distance`` edits.

    Unmatched tokens are dropped. Ties are broken by most ``uses``, then lexicographically by form.
    Symmetric deletion avoids a cross join: two strings within that distance become equal after
    deleting at most that many characters from each, so they are joined on their deletion variants.
    """
    max_length = _get_max_form_length(forms) + max_distance
    tokens = materialize(tokens.filter(F.length("token") <= max_length))

    def explode_variant_hashes(df: DataFrame, column: str) -> DataFrame:
        hashes = transform(
            _generate_deletion_variants(col(column), max_distance),
            lambda s: xxhash64(s),
        )
        return use_all_cores(df).withColumn("remains", explode(hashes))

    nearest = F.min(struct("distance", -col("uses"), "form", "lemma")).alias("nearest")
    return (
        explode_variant_hashes(tokens, "token")
        .join(explode_variant_hashes(forms, "form").hint("merge"), "remains")
        .withColumn("distance", levenshtein("token", "form"))
        .filter(col("distance") <= max_distance)
        .groupBy(tokens.columns)
        .agg(nearest)
        .select(*tokens.columns, "nearest.form", "nearest.lemma", "nearest.distance")
    )


def split_compounds(words: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the distinct ``word`` rows that consist of two forms, with ``modifier`` and ``head``.

    These are the lowercased lemmas of the two forms. If several splits are possible, the one with
    the longest head is used.
    """
    lemmas = forms.select("form", lower("lemma"))
    length = F.length("word")
    splits = (
        words.filter(
            length.between(2 * _MIN_PART_LENGTH, 2 * _get_max_form_length(forms))
        )
        .withColumn(
            "cut", explode(sequence(lit(_MIN_PART_LENGTH), length - _MIN_PART_LENGTH))
        )
        .withColumns(
            {"front": left("word", "cut"), "back": substr("word", col("cut") + 1)}
        )
    )
    prefix_matches = materialize(
        lookup_join(splits, lemmas.toDF("front", "modifier"), ["front"])
    )
    return (
        lookup_join(prefix_matches, lemmas.toDF("back", "head"), ["back"])
        .groupBy(words.columns)
        .agg(min_by(struct("modifier", "head"), "cut").alias("parts"))
        .select(*words.columns, "parts.*")
    )


def _get_max_form_length(forms: DataFrame) -> int:
    return forms.agg(F.max(F.length("form"))).first()[0] or 0


def _generate_deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return all distinct strings obtained by deleting at most ``max_deletions`` characters."""

    def delete_up_to_one_char(text: Column) -> Column:
        positions = sequence(lit(0), F.length(text))
        return transform(
            positions, lambda n: concat(left(text, n), substr(text, n + 2))
        )

    variants = array(text)
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, delete_up_to_one_char)))
    return variants

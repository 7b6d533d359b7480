"""Predict lemmas for out-of-vocabulary tokens using suffix rules learned from the dictionary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    nullif,
    right,
    sequence,
    split,
    startswith,
    struct,
    substr,
    transform,
    trim,
    when,
    zeroifnull,
)

from platewise.operators.sizing import use_all_cores
from platewise.operators.skew import lookup_join
from platewise.plans.views import read_lexicon, read_menu_texts
from platewise.sources.scratch import materialize

# About one in this many dictionary entries is held out to evaluate the predictions.
_HOLDOUT_MODULUS = 5


def learn_suffix_rules(dictionary: DataFrame) -> DataFrame:
    """Learn rules that strip ``cut`` letters from a form with ``ending`` and append ``addition``.

    Each entry yields a rule for every suffix that covers the stripped letters, up to the whole
    form. ``support`` is the number of (``form``, ``lemma``) entries that follow the rule.
    """
    lengths = sequence(lit(0), least(length("form"), length("lemma")))
    stem_length = array_max(
        F.filter(lengths, lambda n: startswith("form", left("lemma", n)))
    )
    suffix_edits = dictionary.withColumn("stem", stem_length).select(
        "form",
        (length("form") - col("stem")).alias("cut"),
        substr("lemma", col("stem") + 1).alias("addition"),
    )
    return (
        _explode_suffixes(suffix_edits, length("form"))
        .filter(length("ending") >= col("cut"))
        .groupBy("ending", "cut", "addition")
        .agg(count("*").alias("support"))
    )


def predict_lemmas(forms: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add a ``guessed_lemma`` to each distinct ``form``, using rules from a lowercase dictionary.

    Each matching rule yields a candidate lemma. Candidates are ranked by presence in the
    dictionary, then suffix length, then support. If no rule matches, the form itself is used.
    """
    rules = materialize(learn_suffix_rules(use_all_cores(dictionary)))
    candidate_lemma = concat(left("form", length("form") - col("cut")), "addition")
    (max_length,) = rules.agg(zeroifnull(F.max(length("ending")))).first()
    suffixes = _explode_suffixes(forms, least(length("form"), lit(max_length)))
    candidates = lookup_join(suffixes, rules, ["ending"], "left").withColumn(
        "lemma", nullif(candidate_lemma, lit(""))
    )
    known_lemmas = dictionary.select("lemma", lit(True).alias("is_known")).distinct()
    ranking_key = struct("is_known", length("ending"), "support", "lemma")
    best_lemma = F.max(when(col("lemma").isNotNull(), ranking_key))["lemma"]
    return (
        lookup_join(candidates, known_lemmas, ["lemma"], "left")
        .groupBy(forms.columns)
        .agg(coalesce(best_lemma, "form").alias("guessed_lemma"))
    )


def guess_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lemmas for menu tokens that are missing from the dictionary.

    These rows have ``origin`` "unknown". To measure accuracy, about a fifth of the dictionary is
    held out from training and also predicted, with ``origin`` "held_out".
    """
    lexicon = read_lexicon(spark, data_dir)
    char_code_sum = aggregate(
        split("form", ""), lit(0), lambda acc, c: acc + F.ascii(c)
    )
    is_held_out = char_code_sum % _HOLDOUT_MODULUS == 0
    entries = lexicon.word_forms.withColumn("lemma", lower("lemma"))
    training = entries.filter(~is_held_out & (trim("lemma") != ""))
    holdout = entries.filter(is_held_out).select(
        "form", lit("held_out").alias("origin")
    )
    unknown_forms = (
        lexicon.unknown_tokens(read_menu_texts(spark, data_dir))
        .select(col("token").alias("form"), lit("unknown").alias("origin"))
        .distinct()
    )
    return predict_lemmas(materialize(holdout.unionByName(unknown_forms)), training)


def _explode_suffixes(forms: DataFrame, max_length: Column) -> DataFrame:
    """Explode each form into one row per suffix (``ending``) of 1 to ``max_length`` letters."""
    lengths = sequence(lit(1), greatest(max_length, lit(1)))
    return forms.withColumn(
        "ending", explode(transform(lengths, lambda n: right("form", n)))
    )

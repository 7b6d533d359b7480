"""Analyse menu text with a pretrained spaCy pipeline instead of the two lexicon tables.

spaCy and the model must be installed on the executors. No other job needs them.
"""

from collections.abc import Callable, Iterator
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lower, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from platewise.functions.text import clean_text, is_content_word
from platewise.plans.views import read_menu_texts

FINNISH_MODEL = "spacy_fi_experimental_web_md"

TAGGED_TOKENS_TYPE = ArrayType(
    StructType()
    .add("token", StringType())
    .add("lemma", StringType())
    .add("part_of_speech", StringType())
    .add("is_stop_word", BooleanType())
)


def menu_tokens_language_model(
    spark: SparkSession, data_dir: str, model: str = FINNISH_MODEL
) -> DataFrame:
    """Tokenize, lemmatize and tag all open menus with an installed spaCy model."""

    def load_pipeline() -> Any:
        import spacy

        return spacy.load(model, exclude=["ner"])

    return tag_menus(read_menu_texts(spark, data_dir), load_pipeline).drop("menu_raw")


def tag_menus(menus: DataFrame, load_pipeline: Callable[[], Any]) -> DataFrame:
    """Add ``tokens`` (``TAGGED_TOKENS_TYPE``) and ``menus_tokenized`` from the cleaned menu text.

    ``menus_tokenized`` is filtered as in dictionary-based tokenization: stop words and numbers are
    dropped by surface form, then blanks and domain-specific stop words after lemmatization.
    """
    tokens = _tag_tokens(clean_text("menu_raw"), load_pipeline)
    filtered_tokens = F.filter(
        "tokens", lambda t: ~t.is_stop_word & ~t.token.rlike(r"(?U)^\d+$")
    )
    lemmas = transform(filtered_tokens, lambda t: lower(t.lemma))
    words = F.filter(lemmas, lambda lemma: is_content_word(lemma))
    return menus.withColumn("tokens", tokens).withColumn("menus_tokenized", words)


def _tag_tokens(text: Column, load_pipeline: Callable[[], Any]) -> Column:
    """Tag ``text``, loading the pipeline once per task and deduplicating texts per Arrow batch."""
    arrow_type = to_arrow_type(TAGGED_TOKENS_TYPE)

    @arrow_udf(TAGGED_TOKENS_TYPE)
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_pipeline = cache(load_pipeline)
        for texts in batches:
            encoded = texts.dictionary_encode()
            tagged = [
                [
                    (t.text, t.lemma_, t.pos_, t.is_stop)
                    for t in document
                    if not t.is_space
                ]
                for document in get_pipeline().pipe(encoded.dictionary.to_pylist())
            ]
            yield pa.array(tagged, arrow_type).take(encoded.indices)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return tag.asNondeterministic()(text)

"""Tokenization, stop word removal and lemmatization of menu text.

Step order matters. Numbers and stop words are removed before lemmatization, producing *tokens*.
Each token is replaced, once, by its lower-cased lemma. Blank lemmas and domain stop words
(``house_words``) are then removed, producing *words*.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    lower,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from platewise.functions.lemmas import Lemmatizer, map_tokens
from platewise.functions.text import DOMAIN_STOP_WORDS, is_content_word, tokenize
from platewise.operators.sizing import estimate_size_bytes
from platewise.operators.skew import lookup_join
from platewise.settings import LEXICON_BYTES
from platewise.sources.scratch import materialize


@dataclass(frozen=True)
class Lexicon:
    """A language's stop words (``word``) and lemma dictionary (unique ``form``, ``lemma``).

    If the two tables are small enough, they are broadcast to avoid shuffling the text. Otherwise
    they are joined, with identical results.
    """

    stop_words: DataFrame
    word_forms: DataFrame
    house_words: Sequence[str] = DOMAIN_STOP_WORDS

    def tokens(self, menus: DataFrame, text: str = "menu_raw") -> DataFrame:
        """Return one row per token, with the menu's other columns, ``position`` and ``token``."""
        raw_tokens = menus.select(
            "*", posexplode(tokenize(text)).alias("position", "token")
        )
        stop_words = self.stop_words.select(col("word").alias("token"))
        return self._look_up(raw_tokens.drop(text), stop_words, "left_anti")

    def unknown_tokens(self, menus: DataFrame, text: str = "menu_raw") -> DataFrame:
        """Return out-of-vocabulary ``tokens``, which match no form in the dictionary."""
        forms = self.word_forms.select(col("form").alias("token"))
        return self._look_up(self.tokens(menus, text), forms, "left_anti")

    def words(self, menus: DataFrame, text: str = "menu_raw") -> DataFrame:
        """Return one row per word, with the menu's other columns, ``position`` and ``word``."""
        return (
            self._look_up(self.tokens(menus, text), self._lemmas, "left")
            .withColumn("word", coalesce("word", "token"))
            .filter(is_content_word(col("word"), self.house_words))
            .drop("token")
        )

    def with_word_list(
        self, menus: DataFrame, output_col: str = "words", text: str = "menu_raw"
    ) -> DataFrame:
        """Add each menu's words, in text order, as the array column ``output_col``."""
        if not self._is_small:
            return self._with_joined_word_list(menus, output_col, text)
        broadcast_lemmas = self._dictionary

        def load_dictionary() -> Lemmatizer:
            lemmas = broadcast_lemmas.value
            return lambda token: lemmas.get(token, token)

        return self._with_mapped_list(menus, load_dictionary, output_col, text)

    def with_lemmatized_list(
        self,
        menus: DataFrame,
        load_lemmatizer: Callable[[], Lemmatizer],
        output_col: str = "words",
        text: str = "menu_raw",
    ) -> DataFrame:
        """Like ``with_word_list``, but use a custom lemmatizer instead of the dictionary.

        ``load_lemmatizer`` runs once per task and returns a function from token to lemma.
        """

        def load_lowercase_lemmatizer() -> Lemmatizer:
            lemmatize = load_lemmatizer()
            return lambda token: (lemmatize(token) or "").lower()

        return self._with_mapped_list(
            menus, load_lowercase_lemmatizer, output_col, text
        )

    def _with_mapped_list(
        self,
        menus: DataFrame,
        load_lemmatizer: Callable[[], Lemmatizer],
        output_col: str,
        text: str,
    ) -> DataFrame:
        """Add the word array using a lemmatizer that must return lower-case lemmas, never None."""
        if self._is_small:
            tokens, broadcast_stop_words = tokenize(text), self._stop_set
        else:
            tokenizer_lexicon = replace(
                self, word_forms=self.word_forms.limit(0), house_words=()
            )
            menus = tokenizer_lexicon._with_joined_word_list(menus, output_col, text)
            tokens, broadcast_stop_words = col(output_col), None
        domain_stop_words = frozenset(self.house_words)

        def load_normalizer() -> Lemmatizer:
            lemmatize = load_lemmatizer()
            stop_words = broadcast_stop_words.value if broadcast_stop_words else ()

            def normalize_token(token: str) -> str | None:
                word = "" if token in stop_words else lemmatize(token)
                return (
                    word if word.strip(" ") and word not in domain_stop_words else None
                )

            return normalize_token

        return menus.withColumn(output_col, map_tokens(tokens, load_normalizer))

    def _look_up(self, tokens: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        if self._is_small:
            return tokens.join(broadcast(lookup_df), "token", how)
        return lookup_join(tokens, lookup_df, ["token"], how)

    def _with_joined_word_list(
        self, menus: DataFrame, output_col: str, text: str
    ) -> DataFrame:
        # Materialize the row IDs before use, since a retried task could assign different ones.
        menus_with_id = materialize(
            menus.withColumn("_menu", monotonically_increasing_id())
        )
        ordered_words = sort_array(collect_list(struct("position", "word")))["word"]
        words = self.words(menus_with_id.select("_menu", text), text)
        word_lists = words.groupBy("_menu").agg(ordered_words.alias(output_col))
        return menus_with_id.join(word_lists, "_menu", "left").select(
            *menus.columns, coalesce(output_col, array()).alias(output_col)
        )

    @property
    def _lemmas(self) -> DataFrame:
        """Lemma lookup, always lower-cased in Spark since Python's Unicode version may differ."""
        return self.word_forms.select("form", lower("lemma")).toDF("token", "word")

    @cached_property
    def _is_small(self) -> bool:
        size_bytes = estimate_size_bytes(self.stop_words) + estimate_size_bytes(
            self.word_forms
        )
        return size_bytes <= LEXICON_BYTES.get(self.word_forms.sparkSession)

    @cached_property
    def _stop_set(self) -> Broadcast:
        words = self.stop_words.toArrow()["word"].to_pylist()
        return self.stop_words.sparkSession.sparkContext.broadcast(frozenset(words))

    @cached_property
    def _dictionary(self) -> Broadcast:
        entries = self._lemmas.toArrow().to_pydict()
        lemmas = dict(zip(entries["token"], entries["word"], strict=True))
        return self.word_forms.sparkSession.sparkContext.broadcast(lemmas)

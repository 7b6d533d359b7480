"""Per-token lemmatization of an array column in Python workers, without a shuffle."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Lemmatizer = Callable[[str], str | None]

# Common Finnish case and plural suffixes.
_SUFFIXES = ("lla", "llä", "ssa", "ssä", "sta", "stä", "n", "t")
_MIN_STEM_LENGTH = 3


def load_ending_stripper() -> Lemmatizer:
    """Return a rule-based lemmatizer that strips one common suffix if the stem is long enough."""

    def strip_suffix(token: str) -> str:
        stems = (
            token.removesuffix(suffix) for suffix in _SUFFIXES if token.endswith(suffix)
        )
        return next((stem for stem in stems if len(stem) >= _MIN_STEM_LENGTH), token)

    return strip_suffix


def map_tokens(tokens: Column, load_lemmatizer: Callable[[], Lemmatizer]) -> Column:
    """Lemmatize each token in an array column, dropping tokens that map to None.

    The lemmatizer is loaded once per task and called once per distinct token in each Arrow batch.
    """

    @arrow_udf("array<string>")
    def lemmatize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lemmatizer = load_lemmatizer()
        for batch in batches:
            encoded = batch.flatten().dictionary_encode()
            lemmas = pa.array(
                map(lemmatizer, encoded.dictionary.to_pylist()), pa.string()
            )
            mapped = lemmas.take(encoded.indices)
            valid_cumsum = np.append(
                0, np.cumsum(mapped.is_valid().to_numpy(zero_copy_only=False))
            )
            offsets = np.append(
                0, np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
            )
            yield pa.ListArray.from_arrays(
                valid_cumsum[offsets].astype(np.int32), mapped.drop_null()
            )

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for a downstream filter.
    return lemmatize.asNondeterministic()(tokens)

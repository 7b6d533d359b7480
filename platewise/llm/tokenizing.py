"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from platewise.llm.arrays import to_list_array, parent_indices, concat_ranges, slices
from platewise.llm.documents import (
    deduplicate_by_doc_id,
    text_or_empty,
    select_utf8_texts,
)

# Bytes of text encoded per slice, and the maximum words cached per Python worker (about 60 MB).
_SLICE_BYTES = 4 * 1024 * 1024
_REMEMBERED_WORDS = 1_500_000

# Words are batched because the overhead of a tokenizer call equals the cost of several words.
_WORDS_PER_CALL = 128


def default_tokenizer_path() -> Path:
    """Return the path of the 50,000-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_length: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Return ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``token_ids`` per piece.

    Each document is encoded without adding special tokens, then ``eos_token_id`` is appended. Only
    documents over ``max_length`` tokens are split; the first piece may be shorter and the rest are
    full. ``token_ids`` holds little-endian uint32 values. ``tokenizer_path`` points to a
    ``tokenizers`` JSON file, which is read on the driver and broadcast to the executors.

    A null or empty text yields only ``eos_token_id``, and invalid UTF-8 is replaced with U+FFFD.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Python workers keep broadcast values between tasks, so the encoder's cache is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = DeduplicatingEncoder(
                    broadcast_state.value["definition"]
                )
            ids, counts = broadcast_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_token_id).astype(
                "<u4", copy=False
            )
            yield _split_into_pieces(
                batch["doc_id"].to_numpy(), ids, counts + 1, max_length
            )
            pa.default_memory_pool().release_unused()

    texts = select_utf8_texts(
        deduplicate_by_doc_id(docs).withColumn("text", make_valid_utf8(text_or_empty()))
    )
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return texts.mapInArrow(encode_batches, schema)


class DeduplicatingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Caching applies to byte-level BPE, whose tokens never cross the split points used here. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_wordwise_encoding(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and the token count of each text."""
        if not self._by_words:
            ids = [self._ask(text) for text in texts.to_pylist()]
            return np.fromiter(chain(*ids), np.uint32), np.fromiter(
                map(len, ids), np.int64
            )
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        is_boundary = np.append(_find_split_points(data), True)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy().astype(np.int64)[
            np.searchsorted(offsets, text_offsets)
        ]
        return ids.flatten().to_numpy(), np.diff(token_offsets)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        # Common words appear early, so a full cache stops growing instead of evicting entries.
        self._words = pa.concat_arrays([self._words, uncached_words])[
            :_REMEMBERED_WORDS
        ]
        self._ids = ids[:_REMEMBERED_WORDS]
        return ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches joined at split points, then map ids to words by byte offset."""
        joined = b"".join(words.to_pylist())
        offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        is_batch_boundary = ~np.append(
            _find_split_points(np.frombuffer(joined, np.uint8)), False
        )[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        encoded_batches = (
            self._ask(joined[start:end])
            for start, end in pairwise(offsets[is_batch_boundary].tolist())
        )
        ids = np.fromiter(chain.from_iterable(encoded_batches), np.uint32)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return to_list_array(ids, np.diff(token_offsets))

    def _ask(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer always splits.

    These are a space or newline after a non-whitespace character, and a comma or period after an
    ASCII letter. Non-ASCII whitespace starts with C2 or E1 to E3, so no split is made after
    characters with those lead bytes.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    after_non_space = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
    after_letter = (prev1 | 0x20) - ord("a") < 26
    is_space = (data == 0x20) | (data == 0x0A)
    is_punct = (data == ord(",")) | (data == ord("."))
    return is_space & after_non_space | is_punct & after_letter


def _supports_wordwise_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]

    def is_split_safe(token: dict) -> bool:
        has_split = _find_split_points(
            np.frombuffer(b"a" + token["content"].encode(), np.uint8)
        ).any()
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return token["content"].isascii() and not has_split and not depends_on_context

    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(map(is_split_safe, definition["added_tokens"]))
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_into_pieces(
    doc_ids: np.ndarray, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // max_length)
    row_idx = parent_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    ends = counts[row_idx] - max_length * (piece_counts[row_idx] - 1 - piece_idx)
    lengths = np.minimum(ends, max_length)
    columns = {
        "doc_id": doc_ids[row_idx],
        "piece": piece_idx.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "token_ids": _to_binary_array(
            ids, ids.itemsize * np.append(0, np.cumsum(lengths))
        ),
    }
    return pa.record_batch(columns)

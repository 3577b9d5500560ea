"""Encode text with the ``tokenizers`` library, storing token ids as little-endian uint32 values in a binary column."""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm import arrays
from tallyhouse.llm.shipping import distribute_library

ID_BYTES = 4
MAX_CACHE_BYTES = 24 * 2**20
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_CALL = 2**17
_WORDS_PER_TEXT = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def encode_token_ids(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Encode the whole text as token ids, without adding special tokens. Null text yields no ids.

    The tokenizer file is read on the driver and broadcast. Its size depends only on the vocabulary.
    """
    distribute_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _create_encoder(definition.value)
        for texts in batches:
            for chunk in arrays.slice_by_text_bytes(texts, _BATCH_BYTES):
                yield encoder.encode(texts[chunk]).cast(pa.binary())
        # Python workers are reused across tasks, so release unused memory for other jobs.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that the optimiser does not duplicate this expensive call in filters.
    return F.arrow_udf(encode, "binary").asNondeterministic()(F.make_valid_utf8(text))


class TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as bytes."""
        texts = texts.cast(pa.large_string()).fill_null("")
        encoded = []
        for chunk in arrays.slice_by_text_bytes(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            encoded += [
                np.array(encoding.ids, "<u4").tobytes() for encoding in encodings
            ]
        return pa.array(encoded, pa.large_binary())


class WordEncoder(TextEncoder):
    """Encoder that caches token ids per word, producing the same ids as ``TextEncoder`` several times faster.

    A byte-level tokenizer always splits before a space followed by a visible character, so texts are split there.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._words = self._ids = pa.array([], pa.large_binary())
        token_sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        token_sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [token_sizes.get(token_id, 0) for token_id in range(max(token_sizes) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_to_bytes(texts)
        is_split_point = _find_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = arrays.to_binary_array(data, split_points).dictionary_encode()
        ids, id_offsets = arrays.flatten_to_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return arrays.to_binary_array(
            ids, id_offsets[np.searchsorted(split_points, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        # Frequent words are cached early, so there is no need for eviction once the cache is full.
        if self._words.nbytes + uncached_words.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Batch-encode words by concatenating them at tokenizer split points, then split the ids by word byte length."""
        data, offsets = arrays.flatten_to_bytes(words)
        joins_previous = _find_split_points(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        joins_previous[::_WORDS_PER_TEXT] = False
        concatenated = arrays.to_binary_array(
            data, np.append(offsets[:-1][~joins_previous], len(data))
        )
        ids = arrays.flatten_to_bytes(super().encode(concatenated))[0].view("<u4")
        return arrays.to_binary_array(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets),
        )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking the spaces that are followed by a visible character."""
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    next_bytes = data[space_indices + 1]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[space_indices] = (next_bytes > 0x20) & ~np.isin(
        next_bytes, _UNICODE_SPACE_LEAD_BYTES
    )
    return is_split_point


@lru_cache(maxsize=1)
def _create_encoder(definition: str) -> TextEncoder:
    # Disable tokenizer parallelism because Spark gives each task one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        WordEncoder(tokenizer)
        if _can_split_at_spaces(json.loads(definition))
        else TextEncoder(tokenizer)
    )


def _can_split_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
    ):
        return False
    incompatibilities = chain(
        [pre_tokenizer["add_prefix_space"], not pre_tokenizer.get("use_regex", True)],
        (
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        (char not in model["vocab"] for char in ByteLevel.alphabet()),
        (
            token[flag]
            for token in definition["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        (" " in token["content"] for token in definition["added_tokens"]),
    )
    return not any(incompatibilities)

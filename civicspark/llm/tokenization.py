"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from civicspark.filesystem import read_text
from civicspark.llm import arrays

_CACHE_BYTES = 12 * 2**20
_WORDS_PER_CALL = 512


def get_vocabulary_path(filename: str) -> str:
    """Return the URI of a vocabulary file in the local directory set by ``TOKENIZER_DIR``."""
    return (
        f"file://{os.path.abspath(os.path.join(os.environ['TOKENIZER_DIR'], filename))}"
    )


class Encoder:
    """Tokenizes texts on executors, without special tokens, and appends ``end_id`` to each.

    The vocabulary file is read once and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str, end_id: int):
        definition = read_text(spark, vocabulary_path)
        self.end_id = end_id
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield sub-batches of the input, each with the token ids of its ``text`` column and their row offsets."""
        # Python workers reuse broadcast values across tasks, so storing the tokenizer here preserves its word cache.
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = WordCachingTokenizer(state["definition"], self.id_type)
        for batch in arrays.split_batches(batches):
            ids, offsets = state["tokenizer"].encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


class WordCachingTokenizer:
    """Produces the same ids as ``tokenizers``, but caches them per word and calls the library only on cache misses.

    A byte-level tokenizer never merges a visible character with the whitespace after it, or a letter with a comma or
    period, so text can be split safely at those points. Other tokenizer types fall back to encoding the full text.
    """

    def __init__(
        self, definition: str, id_type: np.dtype, cache_bytes: int = _CACHE_BYTES
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._cache_bytes = cache_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, id_type)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._token_bytes is None:
            encoded = [self._ask(text.as_py(), is_pretokenized=False) for text in texts]
            return np.concatenate(encoded), arrays.lengths_to_offsets(
                [len(ids) for ids in encoded]
            )

        data, offsets = arrays.byte_view(texts)
        split_points = _find_safe_split_points(data, offsets)
        words = arrays.binary_column(data, split_points).dictionary_encode()
        cache_indices, ids, cache_offsets = self._look_up(words.dictionary)
        starts = cache_offsets[cache_indices]
        codes = words.indices.to_numpy()
        lengths = (cache_offsets[cache_indices + 1] - starts)[codes]
        return (
            ids[arrays.concat_ranges(starts[codes], lengths)],
            arrays.lengths_to_offsets(lengths)[np.searchsorted(split_points, offsets)],
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize cache misses and return each word's index, plus the ids and offsets of all cached and new entries."""
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[arrays.index_of(self._words, words)] = np.arange(len(self._words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = words.take(cache_misses)
        word_strings = new_words.cast(pa.string()).to_pylist()
        batches = (
            word_strings[i : i + _WORDS_PER_CALL]
            for i in range(0, len(word_strings), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [self._ids, *(self._ask(batch, is_pretokenized=True) for batch in batches)]
        )
        cumulative_bytes = np.cumsum(self._token_bytes[ids[len(self._ids) :]])
        ends = len(self._ids) + np.searchsorted(
            cumulative_bytes, arrays.byte_view(new_words)[1][1:], "right"
        )
        offsets = np.concatenate([self._offsets, ends])
        if self._words.nbytes + new_words.nbytes <= self._cache_bytes:
            self._words, self._ids, self._offsets = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                offsets,
            )
        return cache_indices[:-1], ids, offsets

    def _ask(self, text: str | list[str], is_pretokenized: bool) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, self._ids.dtype)


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    added_token_bytes = {
        token["id"]: np.frombuffer(token["content"].encode(), np.uint8)
        for token in added_tokens
    }
    if (
        definition["normalizer"]
        or (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
        )
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        or any(
            len(_find_safe_split_points(content, np.array([0, len(content)]))) > 2
            for content in added_token_bytes.values()
        )
    ):
        return None
    lengths = {id_: len(token) for token, id_ in model["vocab"].items()}
    lengths |= {id_: len(content) for id_, content in added_token_bytes.items()}
    return np.array([lengths.get(id_, 0) for id_ in range(max(lengths) + 1)])


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte positions that no token can span, including the text boundaries in ``offsets``."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    # No two-byte character at or above U+00C0 is whitespace.
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_visible[1:] |= data[:-2] >= 0xC3
    is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_whitespace = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    is_punctuation = (next_bytes == ord(",")) | (next_bytes == ord("."))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible & is_whitespace | is_letter & is_punctuation
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)

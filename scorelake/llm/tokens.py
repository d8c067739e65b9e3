"""Tokenize text using a ``tokenizers`` file, with a per-worker cache of frequent words."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from scorelake.llm.arrays import sizes_to_offsets, pack_binary, unpack_binary
from scorelake.llm.batches import slice_by_bytes
from scorelake.llm.files import open_file

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class WordEncoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the space before a word, so texts are split there and each
    word's token IDs are cached, up to ``max_cache_bytes``. For any other kind of tokenizer, texts
    are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str, max_cache_bytes: int = 2**24):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._max_cache_bytes = max_cache_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` and each text's offsets into them."""
        data, text_offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._token_bytes is not None:
            is_boundary[_find_word_starts(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            self._encoded(misses[chunk]) for chunk in slice_by_bytes(misses, 2**16)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        ids = self._ids.take(cache_indices)
        # Frequent words tend to be cached early, so evict the newest entries first.
        while self._words.nbytes + self._ids.nbytes > self._max_cache_bytes and len(
            self._ids
        ):
            num_retained = len(self._ids) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return ids

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated groups, which is twice as fast as one at a time."""
        if self._token_bytes is None:
            return self._tokenized(words)
        data, word_offsets = unpack_binary(words)
        merge_mask = np.isin(word_offsets, _find_word_starts(data))
        merge_mask[::64] = False
        ids = self._tokenized(pack_binary(data, word_offsets[~merge_mask])).values
        token_offsets = sizes_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )

    def _tokenized(self, texts: pa.Array) -> pa.Array:
        decoded = texts.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """Return this worker's cached encoder, single-threaded because each task gets one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open_file(tokenizer_file) as source:
        return WordEncoder(source.read().decode())


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length by ID, or None if texts cannot be split at spaces."""
    if not _splits_at_spaces(config):
        return None
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and newlines that follow a known non-whitespace character."""
    space_offsets = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    prev_bytes = data[space_offsets - 1]
    is_word_start = (prev_bytes > ord(" ")) & (prev_bytes < 0x80)
    non_ascii = np.flatnonzero(prev_bytes >= 0x80)
    lead_bytes = data[space_offsets[non_ascii, None] - [2, 3]]
    is_word_start[non_ascii] = ~np.isin(lead_bytes, _UNICODE_SPACE_LEAD_BYTES).any(
        axis=1
    )
    return space_offsets[is_word_start]

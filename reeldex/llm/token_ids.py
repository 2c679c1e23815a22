"""Tokenization from a ``tokenizers`` file, cached so that each distinct word is encoded once per task."""

import json
import os
from functools import partial
from itertools import batched
from string import ascii_letters, printable, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from reeldex.llm import arrays

_CACHE_BYTES = 32 * 1024 * 1024
_TEXTS_PER_CALL = 64
# A space followed by Latin or Cyrillic letters, which is a single pre-token under any Unicode version.
# The length is capped because the fast BPE merge path takes quadratic time.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ſЀ-џ]{1,40}$"


class CachingTokenizer:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A standard byte-level BPE tokenizer never merges a word with the punctuation or space after it, so
    texts are split at those boundaries and ids are cached per word. Plain words are encoded with the
    same merges in ``tiktoken``, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        # Each task has one core, so the library's threads would only contend for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        config = json.loads(definition)
        self._separable = _separable_bytes(config)
        if self._separable is not None:
            # Disable the library's word cache, which is redundant here and would outlive the task.
            self._tokenizer.model._resize_cache(0)
            vocab = config["model"]["vocab"]
            self._token_bytes = np.bincount(
                list(vocab.values()), list(map(len, vocab))
            ).astype(int)
            self._merger = _build_tiktoken_encoding(config)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._separable is None:
            ids = self._ask_library(texts)
            return ids.flatten().to_numpy(), arrays.lengths_to_offsets(
                arrays.list_lengths(ids)
            )
        words = arrays.split_at_byte_boundaries(texts, self._separable)
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        word_offsets = arrays.lengths_to_offsets(arrays.list_lengths(ids_by_word))
        return (
            ids_by_word.flatten().to_numpy(),
            word_offsets[arrays.lengths_to_offsets(arrays.list_lengths(words))],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = np.array(
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN)
        ) & bool(self._merger)
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        ids = pa.concat_arrays(
            [self._ids, self._merge(plain_words), self._ask_library(other_words)]
        )
        misses = np.concatenate((misses[is_plain], misses[~is_plain]))
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        if ids.nbytes + self._words.nbytes <= _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_idx)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Encode all words in one ``tiktoken`` call to avoid per-call overhead, then split the ids by byte offset."""
        data, offsets = arrays.as_bytes(words)
        ids = np.array(
            self._merger.encode_ordinary(data.tobytes().decode()) if len(data) else [],
            np.int32,
        )
        return arrays.as_lists(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = (
            encoding.ids
            for batch in batched(texts.tolist(), _TEXTS_PER_CALL)
            for encoding in encode(list(batch))
        )
        return pa.array(ids, self._ids.type)


def _build_tiktoken_encoding(config: dict) -> Encoding | None:
    """Convert the model to ``tiktoken``, which merges in token id order. Return None if it is incompatible."""
    if any(token["content"].strip().isalpha() for token in config["added_tokens"]):
        return None
    vocab = config["model"]["vocab"]
    merged_tokens = [
        "".join(merge).replace(" ", "") for merge in config["model"]["merges"]
    ]
    # Byte-level vocabularies map printable bytes to themselves, and the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, start=0x100))
    tokens = [*(token for token in vocab if len(token) == 1), *merged_tokens]
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }
    if (
        len(ranks) != 256 + len(merged_tokens)
        or (np.diff([vocab[token] for token in merged_tokens]) <= 0).any()
    ):
        return None
    return Encoding("words", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={})


def _separable_bytes(config: dict) -> np.ndarray | None:
    """Return a mask of the byte pairs that are always token boundaries, or None if none are guaranteed."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    alters_words = any(
        map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"])
    )
    needs_context = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        not is_byte_level
        or "merges" not in model
        or alters_text
        or alters_words
        or needs_context
    ):
        return None
    separable = np.zeros((256, 256), bool)
    separable[np.ix_(list(printable.strip().encode()), list(whitespace.encode()))] = (
        True
    )
    separable[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = True
    # No Unicode whitespace character ends in one of these bytes in UTF-8.
    separable[
        [
            *range(0x8B, 0x9F),
            *range(0xA1, 0xA8),
            *range(0xAA, 0xAF),
            *range(0xB0, 0xC0),
        ],
        0x20,
    ] = True
    for token in added_tokens:
        content = list(token["content"].encode())
        separable[content[:-1], content[1:]] = False
    return separable

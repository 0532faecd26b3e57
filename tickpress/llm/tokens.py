"""Locate and load tokenizer files, and encode texts as token ids."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickpress.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from tickpress.llm.words import to_utf8_bytes

# Approximate size of an encoder's word cache. Once it is full, new words are re-encoded in each block.
REMEMBERED_WORDS = 1 << 20

_WORDS_PER_CALL = 256


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(directory, name)


def load_tokenizer(path: str | Path) -> tuple[Tokenizer, np.ndarray | None]:
    """Return the tokenizer and each token's byte length. The lengths are None if it cannot encode word by word."""
    config_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(config_json)
    config = json.loads(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_no_preprocessing = not config["normalizer"] and all(
        token["special"] for token in config["added_tokens"]
    )
    if (
        not (is_byte_level and has_no_preprocessing)
        or pre_tokenizer["add_prefix_space"]
    ):
        return tokenizer, None
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return tokenizer, token_lengths


class Encoder:
    """Encode texts to the same ids as the tokenizer, without special tokens.

    Special token strings in the input are treated as ordinary text. A byte-level tokenizer never merges
    across the start of a word, so each distinct word is encoded once and cached. This is several times
    faster than encoding whole texts, which is the fallback for other tokenizers.
    """

    def __init__(self, tokenizer: Tokenizer, token_lengths: np.ndarray | None):
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._token_lengths = token_lengths
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts have no tokens."""
        if self._token_lengths is None:
            ids = [self._call(text) for text in texts.fill_null("").to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        encoded = to_utf8_bytes(texts)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in encoded])
        # Split only next to visible ASCII: other bytes may be Unicode whitespace, whose runs must stay intact.
        is_visible = (data > 0x20) & (data < 0x7F)
        is_space = data == 0x20
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == 0x0A))[1:]
        is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = (
            pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
            if len(uncached_words)
            else self._ids
        )
        if len(self._words) < REMEMBERED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(strings), _WORDS_PER_CALL)
        ids = np.concatenate(
            [
                self._call(strings[start : start + _WORDS_PER_CALL])
                for start in batch_starts
            ]
        )
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), word_offsets),
        )

    def _call(self, text: str | list[str]) -> np.ndarray:
        encoding = self._tokenizer.encode(
            text, is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

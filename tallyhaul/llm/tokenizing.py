"""Encode text as token ids using a `tokenizers` JSON file."""

import json
import re
from contextlib import suppress
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_TYPE = np.dtype("<u4")

# The split regex of the byte-level pre-tokenizer.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?>'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s"
)

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# False for the UTF-8 lead byte of every whitespace character.
_IS_NON_WHITESPACE_LEAD_BYTE = ~np.isin(
    range(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)


class Encoder:
    """A tokenizer that is loaded once on the driver and can be serialized to the executors.

    No special tokens are added. Special token strings in the input map to their special ids,
    unless `escape_special` is set, which encodes them as ordinary text. A plain byte-level BPE
    uses `tiktoken` to encode each distinct word once, which gives the same ids much faster.
    """

    def __init__(self, path: str, escape_special: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._escape_special = escape_special
        definition = json.loads(self._definition)
        self._ranks = _extract_merge_ranks(definition)
        self._added = [token["content"] for token in definition["added_tokens"]]

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int32)

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._escape_special
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without truncation. Texts must be non-null."""
        if self._ranks:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            with suppress(ValueError):
                encoded = self._encode_by_word(texts)
                for i in self._with_special(texts):
                    encoded[i] = self._encode_whole(texts[i])
                return encoded
        return list(map(self._encode_whole, texts))

    def _with_special(self, texts: pa.Array) -> np.ndarray:
        """Return the indices of texts that contain an unescaped special token."""
        if self._escape_special or not self._added:
            return np.zeros(0, int)
        pattern = "|".join(map(re.escape, self._added))
        return np.flatnonzero(pc.match_substring_regex(texts, pattern))

    def _encode_whole(self, text: pa.Scalar) -> np.ndarray:
        encoding = self._general.encode(text.as_py(), add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_TYPE)

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        prefixes, words, word_offsets = _split_at_word_boundaries(texts)
        dict_array = words.dictionary_encode()
        # Encode the distinct words as one string, then split the ids at the words' byte offsets.
        byte_offsets = np.append(
            0, np.cumsum(pc.binary_length(dict_array.dictionary).to_numpy())
        )
        flat_ids = self._ids(
            str(dict_array.dictionary.buffers()[2][: byte_offsets[-1]], "utf-8")
        )
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[flat_ids]), byte_offsets, side="right"
        )
        ids = pa.LargeListArray.from_arrays(offsets, flat_ids).take(dict_array.indices)
        suffixes = np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets[1:-1]]
        )
        return [
            np.concatenate([self._ids(prefix), suffix_ids], dtype=TOKEN_TYPE)
            for prefix, suffix_ids in zip(prefixes.to_pylist(), suffixes)
        ]

    def _ids(self, text: str) -> np.ndarray:
        return self._ranked.encode_to_numpy(text, disallowed_special=())


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Split at spaces followed by a non-whitespace character, where a pre-token always begins.

    Returns each text's prefix before its first split, the flattened words of all texts, and each
    text's offsets into those words.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, utf8 = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    utf8 = utf8[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data = np.frombuffer(utf8, np.uint8)
    starts = np.flatnonzero(data[:-1] == ord(" "))
    starts = starts[
        _IS_NON_WHITESPACE_LEAD_BYTE[data[starts + 1]]
        & ~np.isin(starts + 1, offsets, kind="table")
    ]

    word_offsets = np.searchsorted(starts, offsets)
    splits = np.insert(starts, word_offsets, offsets)
    is_word = np.insert(np.ones(len(starts), bool), word_offsets[:-1], False)
    segments = pa.Array.from_buffers(
        texts.type, len(is_word), [None, pa.py_buffer(splits), utf8]
    )
    return segments.filter(~is_word), segments.filter(is_word), word_offsets


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, or return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        return None
    vocabulary = model["vocab"]
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
        enumerate(non_printable, 0x100)
    )
    pieces = [*map(chr, byte_decoder), *merged]
    if not vocabulary.keys() >= set(pieces) or merged != sorted(
        set(merged), key=vocabulary.get
    ):
        return None
    return {
        piece.translate(byte_decoder).encode("latin-1"): vocabulary[piece]
        for piece in pieces
    }

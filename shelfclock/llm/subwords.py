"""Byte-level BPE encoding that produces the same token ids as the ``tokenizers`` library.

Each distinct word in a batch is encoded once. ``tiktoken`` applies the same merges about five times
faster, so it is loaded with the same vocabulary and used as the fast path. It cannot handle very
long words or whitespace runs and may use a different Unicode version, so words that could be
affected fall back to ``tokenizers``.
"""

import json
import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfclock.llm.arrays import from_binary, to_binary

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Split pattern used by the byte-level pre-tokenizer.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a very long word, a very long whitespace run, or a character recently added to Unicode.
_FALLBACK_PATTERN = (
    r"(^|\s)\S{500}|[\s\v\x85\pZ]{100}|[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"
)
# A Unicode noncharacter, so it never occurs in a word on the fast path.
_SEPARATOR = "\uffff"


def resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path:
        return str(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], default_name)


@dataclass(frozen=True)
class Subwords:
    """A broadcast tokenizer. Its file is read once on the driver and need not exist on executors."""

    size: int
    exact: Broadcast
    fast: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Subwords":
        """Load any ``tokenizers`` file, defaulting to ``DEFAULT_VOCABULARY``."""
        tokenizer = Tokenizer.from_file(
            resolve_vocabulary_path(path, DEFAULT_VOCABULARY)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        broadcast = spark.sparkContext.broadcast
        return cls(
            tokenizer.get_vocab_size(),
            broadcast(tokenizer),
            broadcast(_to_tiktoken_encoding(tokenizer)),
        )

    def encode(
        self, texts: pa.Array, eos_id: int, dtype: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the text offsets.

        Special token strings in the input are encoded as ordinary text.
        """
        ids, offsets = (
            self._encode_by_word if self.fast.value else self._encode_exactly
        )(texts)
        return np.insert(ids.astype(dtype), offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_exactly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = self.exact.value
        tokenizer.encode_special_tokens = True
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum(
            [0, *map(len, ids)]
        )

    def _encode_fast(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        joined, _ = from_binary(
            pc.binary_join_element_wise(words, "", _SEPARATOR), np.uint8
        )
        ids = self.fast.value.encode_to_numpy(
            joined.tobytes().decode(), allowed_special="all"
        )
        separator_positions = np.flatnonzero(ids == self.size)
        return np.delete(ids, separator_positions), np.append(
            0, separator_positions - np.arange(len(separator_positions))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts, np.uint8)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = to_binary(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string())
        word_indices = words.indices.to_numpy()

        needs_fallback = pc.match_substring_regex(
            distinct_words, _FALLBACK_PATTERN
        ).to_numpy(zero_copy_only=False)
        ids, id_offsets = self._encode_fast(
            pc.if_else(needs_fallback, "", distinct_words)
        )
        if needs_fallback.any():
            fallback_ids, fallback_offsets = self._encode_exactly(
                distinct_words.filter(needs_fallback)
            )
            ids, id_offsets = np.append(ids, fallback_ids), np.append(
                id_offsets, len(ids) + fallback_offsets[1:]
            )
            index_map = np.arange(len(distinct_words), dtype=word_indices.dtype)
            index_map[needs_fallback] = np.arange(
                len(distinct_words), len(id_offsets) - 1
            )
            word_indices = index_map[word_indices]
        ids = ids.astype(np.min_scalar_type(ids.max(initial=0)))
        ids, token_offsets = from_binary(
            to_binary(ids, id_offsets).take(word_indices), ids.dtype
        )
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets in the UTF-8 data that no token spans, including ``text_offsets``."""
    # No token spans a visible one- or two-byte character and a following space or newline.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_boundary[:-1] &= (data == 0x20) | (data == 0x0A)
    # No token spans an ASCII letter and a following ASCII non-letter.
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= (is_letter[:-1] > is_letter[1:]) & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert to ``tiktoken``, or return None if not plain byte-level BPE with ids in merge order."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    is_supported = all(
        pre_tokenizer.get(name) == value for name, value in required_settings.items()
    )
    if model["type"] != "BPE" or config["normalizer"] or not is_supported:
        return None
    merged_tokens = [left + right for left, right in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not all(
        added["special"] for added in config["added_tokens"]
    ):
        return None
    # Printable bytes map to their own code points; the rest map to code points from 256 upwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = {chr(byte): byte for byte in printable}
    byte_decoder |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    if byte_decoder.keys() - model["vocab"].keys():
        return None
    ranks = {
        bytes(map(byte_decoder.get, token)): model["vocab"][token]
        for token in [*byte_decoder, *merged_tokens]
    }
    special_tokens = {_SEPARATOR: tokenizer.get_vocab_size()}
    return tiktoken.Encoding(
        "",
        pat_str=_PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

"""Encode text as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Pre-tokenization regex for byte-level BPE. Merges apply only within each match.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A run of whitespace or non-whitespace characters this long may overwhelm the fast encoder.
LONG_RUN_LENGTH = 4096

Encoder = Callable[[str], np.ndarray]


def read_vocabulary(path: str | None = None) -> str:
    """Read a vocabulary file, defaulting to the byte-level vocabulary in `TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


def build_encoder(vocabulary: str) -> Encoder:
    """Build an encoder that returns the same ids as `tokenizers`, without adding special tokens.

    Plain byte-level BPE uses `tiktoken`, which produces the same ids several times faster. Other
    vocabularies, and texts with special tokens or very long runs, fall back to `tokenizers`.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_fallback(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    config = json.loads(vocabulary)
    ranks = _extract_merge_ranks(config)
    if not ranks:
        return encode_fallback
    fast_encoder = tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    special_tokens = [token["content"] for token in config["added_tokens"]]

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in special_tokens) or _may_have_long_run(text):
            return encode_fallback(text)
        return fast_encoder.encode_to_numpy(text, disallowed_special=())

    return encode


def _may_have_long_run(text: str) -> bool:
    """Check whether a run fills an aligned block, as any run of twice `LONG_RUN_LENGTH` must."""
    boundary_pattern = re.compile(r"\s\S|\S\s")
    block_starts = range(0, len(text) - LONG_RUN_LENGTH + 1, LONG_RUN_LENGTH)
    return not all(
        boundary_pattern.search(text, start, start + LONG_RUN_LENGTH)
        for start in block_starts
    )


def _extract_merge_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return `{}`."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_options))
    )
    if not is_plain_bpe:
        return {}
    token_to_id = model["vocab"]
    char_to_byte = _build_byte_alphabet()
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (
        merged != sorted(set(merged), key=token_to_id.get)
        or not char_to_byte.keys() <= token_to_id.keys()
    ):
        return {}
    return {
        bytes(map(char_to_byte.get, token)): token_to_id[token]
        for token in [*char_to_byte, *merged]
    }


def _build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable Latin-1 maps to itself; other bytes start at U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }

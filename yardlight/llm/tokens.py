"""Encode text as token ids using a ``tokenizers`` JSON file."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from yardlight.errors import ConfigError

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization pattern, ordered so that the most common case, a word, is tried first.
BYTE_LEVEL_SPLIT = (
    r""" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches anything but Latin, Greek, Cyrillic, punctuation and symbols, whose categories are stable in recent Unicode.
UNSAFE_CHARACTER_PATTERN = re.compile(r"[^\x00-\U0000052f\U00001e00-\U00002bff]")

# tiktoken's runtime and stack usage grow steeply on unbroken runs of letters or whitespace much longer than this.
LONG_RUN_LENGTH = 1000


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigError("name a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def _extract_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order. Otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_options = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or has_unsupported_options
        or not is_byte_level
    ):
        return None
    # The file encodes printable bytes as themselves and all other bytes as code points from 256 upwards.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_decoder = {byte: byte for byte in printable} | dict(
        enumerate(sorted({*range(256)} - {*printable}), 256)
    )
    vocab = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if merged_tokens != sorted(merged_tokens, key=vocab.get) or not all(
        chr(code_point) in vocab for code_point in byte_decoder
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in (*map(chr, byte_decoder), *merged_tokens)
    }


def _has_long_run(text: str) -> bool:
    chunks = (
        text[end - LONG_RUN_LENGTH : end]
        for end in range(LONG_RUN_LENGTH, len(text) + 1, LONG_RUN_LENGTH)
    )
    return any(" " not in chunk or chunk.isspace() for chunk in chunks)


def build_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Build a function that encodes text to the same ids as ``tokenizers``, without truncating or adding special tokens.

    ``tiktoken`` runs a plain byte-level BPE four times faster, so it is used for every text on which the two
    libraries are guaranteed to agree.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ranks = _extract_byte_ranks(config)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    fast_encoder = ranks and tiktoken.Encoding(
        "bpe", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        if (
            not fast_encoder
            or UNSAFE_CHARACTER_PATTERN.search(text)
            or _has_long_run(text)
            or any(token in text for token in added_tokens)
        ):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return fast_encoder.encode_ordinary(text)

    return encode

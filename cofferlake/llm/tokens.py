"""Text tokenization using a `tokenizers` definition file."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE = re.compile(rf"(?<!\s)\s{{{_LONG_WHITESPACE_CHARS}}}")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `tokenizers` file, serialized with tasks so that executors do not need the file."""

    definition: str

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

        Plain byte-level BPE uses tiktoken, which produces the same ids in a quarter of the time.
        """
        tiktoken_encoding = _as_tiktoken(json.loads(self.definition))
        fallback_tokenizer = None

        def encode(text: str) -> np.ndarray:
            nonlocal fallback_tokenizer
            if tiktoken_encoding and not (
                len(text) >= _LONG_WHITESPACE_CHARS and _LONG_WHITESPACE.search(text)
            ):
                return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
            fallback_tokenizer = fallback_tokenizer or Tokenizer.from_str(
                self.definition
            )
            fallback_tokenizer.no_truncation()
            fallback_tokenizer.no_padding()
            return np.array(
                fallback_tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )

        return encode


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer config to tiktoken. Return None unless it is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *[
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
        return None
    unprintable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    codepoint_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(unprintable_bytes, start=256)
    )
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

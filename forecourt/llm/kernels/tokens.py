"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A million consecutive spaces overflow the stack of tiktoken's regex engine.
_LONG_TEXT_THRESHOLD = 500_000


class TokenEncoder:
    """Produces the same token ids as ``tokenizers`` with ``add_special_tokens=False``.

    Plain byte-level BPE uses ``tiktoken``, which applies the same merges four times as fast. Other
    vocabularies, very long texts and texts containing an added token fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        ranks = _byte_level_ranks(config)
        self._fast = ranks and tiktoken.Encoding(
            "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``."""
        if (
            self._fast
            and len(text) <= _LONG_TEXT_THRESHOLD
            and not any(token in text for token in self._added_tokens)
        ):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless the config is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    )
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"].get(token, -1) for token in merged_tokens]
    if ids != sorted(set(ids) - {-1}):
        return None

    # Byte-level vocabularies encode printable bytes as themselves and all others as code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)).difference(printable)), 256))
    tokens = [*map(chr, printable), *map(chr, byte_decoder), *merged_tokens]
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }

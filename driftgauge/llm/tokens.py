"""Executor-side encoding of text to token ids, using a `tokenizers` JSON file."""

import json
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The regex that the byte-level pre-tokenizer uses to split text.
_BYTE_LEVEL_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a byte-level BPE with the default split pattern, merges in token id order and no extra options."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [
        pre_tokenizer.get("add_prefix_space"),
        config.get("normalizer"),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(merged_ids)


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    # A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at U+0100.
    unprintable_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    to_latin_1 = dict(enumerate(unprintable_bytes, start=256))
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(to_latin_1).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "corpus",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def build_text_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Build an encoder that returns the ids of `Tokenizer.encode(text, add_special_tokens=False)` without truncation.

    Plain byte-level BPE tokenizers use tiktoken, which produces the same ids about five times as fast.
    """

    def build_fallback_encoder() -> Callable[[str], np.ndarray]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    config = json.loads(tokenizer_json)
    if not _is_plain_byte_level_bpe(config):
        return build_fallback_encoder()
    encoding = _build_tiktoken_encoding(config)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            return build_fallback_encoder()(text)

    return encode

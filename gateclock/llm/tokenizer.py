"""Byte-level BPE vocabularies, read from the JSON files of the `tokenizers` library."""

import json
import os
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenizer regex, with placeholders for the letter, number and whitespace character classes.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
)
_CHAR_CLASSES = (r"\p{L}", r"\p{N}", r"\s")
_BMP_SIZE = 0x10000
_UNICODE_SIZE = 0x110000
_SURROGATES = range(0xD800, 0xE000)

# Bytes that map to themselves in a vocabulary file. All others map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Tokenizer:
    """The state that tasks need to encode and decode text. Its size is proportional to the vocabulary."""

    # Token bytes, indexed by token id.
    tokens: list[bytes]
    # The (left, right, merged) token ids of each merge, in rank order.
    merges: np.ndarray
    # Special tokens, which encode to a single id wherever they appear in a text.
    special: dict[str, int]
    # The pre-tokenizer regex, and a much faster variant for texts with no characters above U+FFFF.
    word: str
    basic_word: str


def _char_class_members(name: str) -> str:
    """Expand a character class using the `tokenizers` regex engine, since engines differ in Unicode version."""
    class_filter = normalizers.Replace(Regex(f"[^{name}]+"), "")
    chunks = []
    for start in range(0, _UNICODE_SIZE, len(_SURROGATES)):
        if start != _SURROGATES.start:
            chunks.append(
                class_filter.normalize_str(
                    "".join(map(chr, range(start, start + len(_SURROGATES))))
                )
            )
    return "".join(chunks)


def _word_patterns() -> tuple[str, str]:
    members = list(map(_char_class_members, _CHAR_CLASSES))

    def format_ranges(chars: str, limit: int) -> str:
        code_points = (
            code_point for code_point in map(ord, chars) if code_point < limit
        )
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(code_points), lambda pair: pair[1] - pair[0]
            )
        )
        return "".join(rf"\U{run[0][1]:08x}-\U{run[-1][1]:08x}" for run in runs)

    return tuple(
        _WORD_PATTERN_TEMPLATE.format(
            *(format_ranges(chars, limit) for chars in members)
        )
        for limit in (_UNICODE_SIZE, _BMP_SIZE)
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and validate the tokenizer at `path`, which defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
    config = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
            encoding="utf-8"
        )
    )
    _require_plain_byte_level(config)
    vocab = config["model"]["vocab"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}

    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), start=256)
    )
    id_to_bytes = {
        vocab[token]: token.translate(byte_decoder).encode("latin-1")
        for token in vocab.keys() - special_tokens
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        np.int64,
    ).reshape(-1, 3)

    known_ids = {token_id for token_id, token in id_to_bytes.items() if len(token) == 1}
    if len(known_ids) != 256:
        raise ValueError("Every byte must be a token")
    for left, right, merged in merges.tolist():
        if left not in known_ids or right not in known_ids or merged in known_ids:
            raise ValueError("Every merge must make a new token from earlier ones")
        known_ids.add(merged)
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    return Tokenizer(tokens, merges, special_tokens, *_word_patterns())

"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

import json
import os
import re
import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, normalizers

from tillhouse.llm.columns import lengths_to_offsets
from tillhouse.llm.merges import MergeTable

# The built-in split pattern of the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabulary files encode printable bytes as their Latin-1 characters, and all others as code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_UNPRINTABLE_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Tokens, BPE merges and pre-tokenization rules. An instance is a few megabytes and is serialized with tasks.

    Rejects files with unsupported settings that would change the tokenization.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        settings = json.loads(tokenizer.to_str())
        _validate_settings(settings)
        model = settings["model"]
        ids = settings["model"]["vocab"]
        self.special = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self.spellings = {
            token_id: token for token, token_id in (ids | self.special).items()
        }
        self.word_end = model["end_of_word_suffix"] or ""
        self.decodes_bytes = settings["decoder"] is not None
        self.merges = MergeTable(
            [
                (ids[left], ids[right], ids[left + right])
                for left, right in model["merges"]
            ]
        )

        alphabet = sorted(
            map(chr, [*_PRINTABLE_BYTES, *_CODEPOINT_TO_UNPRINTABLE_BYTE]),
            key=spelled_bytes,
        )
        self._inner_symbols = np.array([ids[char] for char in alphabet], np.int32)
        self._final_symbols = np.array(
            [ids[char + self.word_end] for char in alphabet], np.int32
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._pattern = regex.compile(_get_split_pattern(settings["pre_tokenizer"]))
        self._disputed = _find_ambiguous_characters()
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of every non-special token, without the end-of-word suffix."""
        regular_tokens = (
            token for token in self.spellings.values() if token not in self.special
        )
        return [
            spelled_bytes(token.removesuffix(self.word_end)) for token in regular_tokens
        ]

    def pre_tokens(self, texts: Iterable[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens, including special tokens, and each text's offset into it."""
        pieces, offsets = [], [0]
        for text in texts:
            for index, part in enumerate(self._special_pattern.split(text)):
                pieces += [part] if index % 2 else self._split(part)
            offsets.append(len(pieces))
        return pa.array(pieces, pa.binary()), np.array(offsets)

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map each byte of the flattened pre-tokens to its initial token ID for BPE merging."""
        symbols = self._inner_symbols[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_symbols[data[last_indices]]
        return symbols

    def _split(self, text: str) -> list[str] | list[bytes]:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        if text.isascii() or self._disputed.isdisjoint(text):
            return self._pattern.findall(text, concurrent=False)
        return [
            spelled_bytes(piece)
            for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def spelled_bytes(spelling: str) -> bytes:
    """Decode a token string from the vocabulary file into raw bytes."""
    return spelling.translate(_CODEPOINT_TO_UNPRINTABLE_BYTE).encode("latin-1")


def flatten_bytes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all pieces and the offset of each piece."""
    return np.frombuffer(
        b"".join(pieces.to_numpy(False)), np.uint8
    ), lengths_to_offsets(pc.binary_length(pieces).to_numpy())


@cache
def _find_ambiguous_characters() -> frozenset[str]:
    """Find recent Unicode characters that ``regex`` and ``tokenizers`` classify differently (letter, digit or space).

    The rare text containing one falls back to the ``tokenizers`` pre-tokenizer, which is several times slower.
    """
    ambiguous = set()
    for plane in range(0, sys.maxunicode, 0x10000):
        characters = (
            np.arange(plane, plane + 0x10000, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        for negated_class in (r"\P{L}+", r"\P{N}+", r"\S+"):
            tokenizers_chars = normalizers.Replace(
                Regex(negated_class), ""
            ).normalize_str(characters)
            ambiguous |= set(tokenizers_chars) ^ set(
                regex.sub(negated_class, "", characters)
            )
    return frozenset(ambiguous)


def _get_split_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for name in ("single_word", "lstrip", "rstrip", "normalized"):
        unsupported += [
            f"{name} on {token['content']}"
            for token in settings["added_tokens"]
            if token[name]
        ]
    if model["type"] != "BPE":
        unsupported.append(f"the model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(unsupported)}")

"""Byte-pair encoding with forced boundaries, and decoding.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so there must be a token boundary
between them. Pre-tokens are split at all such boundaries. The fragments are merged independently and their tokens
concatenated, which gives exactly the tokens of the unsplit pre-token, with less work on long runs without spaces.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import lengths_to_offsets, sanitize_text, with_arrow_columns
from tillhouse.llm.vocabulary import Vocabulary, flatten_bytes, spelled_bytes


def encode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library's output for the full text, regardless of length.

    No tokens are added, truncated or padded; a special string in the text maps to its special token. Null and empty
    texts have no ids. Preserves every row and requires no shuffle. The ids are an array or, if ``packed``, a binary
    value of little-endian 32-bit integers, which a trainer can memory-map.
    """
    encode_texts = partial(
        _encode, vocabulary, build_boundary_table(vocabulary), packed
    )
    return with_arrow_columns(
        df,
        sanitize_text(text_col),
        f"token_ids {'binary' if packed else 'array<int>'}",
        encode_texts,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded`` from array or packed ids, matching the ``tokenizers`` library with special tokens kept.

    A vocabulary with a byte-level decoder restores the original text; one without yields space-separated token
    strings. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    if df.select(token_ids_col).dtypes[0][1] == "binary":
        ids = F.coalesce(token_ids_col, F.lit(b""))
    else:
        ids = F.coalesce(F.col(token_ids_col).cast("array<int>"), F.array())
    separator = b"" if vocabulary.decodes_bytes else b" "
    return with_arrow_columns(
        df,
        ids,
        "decoded string",
        partial(_decode, _build_decode_table(vocabulary), separator),
    )


def build_boundary_table(vocabulary: Vocabulary) -> np.ndarray:
    """Build a 256x256 lookup table that is true for byte pairs that never occur inside a token."""
    data, offsets = flatten_bytes(pa.array(vocabulary.token_bytes(), pa.binary()))
    interior_indices = np.setdiff1d(np.arange(len(data)), offsets)
    cuts = np.ones((256, 256), bool)
    cuts[data[interior_indices - 1], data[interior_indices]] = False
    return cuts


def fragment_offsets(
    cuts: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the offsets of consecutive pre-tokens, combined with the forced boundaries inside them."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = cuts[data[:-1], data[1:]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _encode(
    vocabulary: Vocabulary, cuts: np.ndarray, packed: bool, texts: pa.Array
) -> tuple[pa.Array]:
    pretokens, text_offsets = vocabulary.pre_tokens(texts.to_pylist())
    pretokens = pretokens.dictionary_encode()
    ids_per_pretoken = _encode_pretokens(vocabulary, cuts, pretokens.dictionary).take(
        pretokens.indices
    )
    id_lists = pa.ListArray.from_arrays(
        ids_per_pretoken.offsets.take(text_offsets), ids_per_pretoken.values
    )
    return (
        (
            pa.array([ids.astype("<i4").tobytes() for ids in id_lists.to_numpy(False)])
            if packed
            else id_lists
        ),
    )


def _encode_pretokens(
    vocabulary: Vocabulary, cuts: np.ndarray, pretokens: pa.Array
) -> pa.ListArray:
    data, offsets = flatten_bytes(pretokens)
    tokens = vocabulary.merges.apply(
        vocabulary.symbols(data, offsets), fragment_offsets(cuts, data, offsets)
    )
    special_indices = pc.index_in(
        pa.array(list(vocabulary.special), pa.binary()), pretokens
    ).to_pylist()
    for index, token_id in zip(special_indices, vocabulary.special.values()):
        if index is not None:
            tokens[offsets[index] : offsets[index + 1]] = -1
            tokens[offsets[index]] = token_id
    return pa.ListArray.from_arrays(
        lengths_to_offsets(tokens >= 0)[offsets], tokens[tokens >= 0]
    )


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with nulls for unassigned ids and a trailing null sentinel."""
    decoded_tokens = [None] * (max(vocabulary.spellings) + 2)
    for token_id, token in vocabulary.spellings.items():
        is_byte_level = vocabulary.decodes_bytes and token not in vocabulary.special
        decoded_tokens[token_id] = (
            spelled_bytes(token) if is_byte_level else token.encode()
        )
    return pa.array(decoded_tokens, pa.binary())


def _decode(
    decoded_tokens: pa.Array, separator: bytes, lists: pa.Array
) -> tuple[list[str]]:
    if not pa.types.is_list(lists.type):
        lists = pa.array(
            [np.frombuffer(ids, "<i4", len(ids) // 4) for ids in lists.to_pylist()],
            pa.list_(pa.int32()),
        )
    ids = lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(decoded_tokens) - 1
    tokens = decoded_tokens.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    offsets = lengths_to_offsets(tokens.is_valid().to_numpy(False))[
        lengths_to_offsets(lists.value_lengths().to_numpy())
    ]
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
    )
    return ([text.decode(errors="replace") for text in joined.to_pylist()],)

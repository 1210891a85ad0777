"""Token counting with a fast path for single-token pre-tokens.

Most pre-tokens in real text are tokens themselves. Vocabulary membership doesn't guarantee that BPE merging produces
that token, though, so every vocabulary string is encoded once up front. Pre-tokens verified this way count as one
token, and only the rest go through BPE merging.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.columns import lengths_to_offsets, sanitize_text, with_arrow_columns
from tillhouse.llm.vocabulary import Vocabulary, flatten_bytes


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``n_shortcut_tokens``, the number of tokens counted without BPE merging.

    Counts match the ``tokenizers`` library with no truncation and no special tokens added; a special token in the
    text counts as one. Null and empty texts have zero tokens. Preserves all rows and requires no shuffle.
    """
    count_batch = partial(
        _count_batch_tokens, vocabulary, find_single_token_pieces(vocabulary)
    )
    return with_arrow_columns(
        documents,
        sanitize_text(text_col),
        "n_tokens long, n_shortcut_tokens long",
        count_batch,
    )


def find_single_token_pieces(vocabulary: Vocabulary) -> pa.Array:
    """Return the byte strings verified to encode to exactly one token as standalone pre-tokens."""
    candidates = pa.array(
        sorted(filter(None, set(vocabulary.token_bytes()))), pa.binary()
    )
    verified = candidates.filter(_count_bpe_tokens(vocabulary, candidates) == 1)
    return pa.concat_arrays([verified, pa.array(list(vocabulary.special), pa.binary())])


def _count_batch_tokens(
    vocabulary: Vocabulary, whole: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    pieces, offsets = vocabulary.pre_tokens(texts.to_pylist())
    is_single_token = pc.is_in(pieces, whole).to_numpy(False)
    remaining = pieces.filter(~is_single_token).dictionary_encode()
    token_counts = np.ones(len(pieces), np.int64)
    token_counts[~is_single_token] = _count_bpe_tokens(
        vocabulary, remaining.dictionary
    )[remaining.indices.to_numpy()]
    return np.diff(lengths_to_offsets(token_counts)[offsets]), np.diff(
        lengths_to_offsets(is_single_token)[offsets]
    )


def _count_bpe_tokens(vocabulary: Vocabulary, pieces: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(pieces)
    token_ids = vocabulary.merges.apply(vocabulary.symbols(data, offsets), offsets)
    return np.diff(lengths_to_offsets(token_ids >= 0)[offsets])

"""Test token counting, encoding and decoding against the ``tokenizers`` library."""

import hashlib
import json
import random
import struct
from functools import cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_query_plan,
    prose,
    stored,
    table,
)
from tests.support import collect_rows
from tillhouse.llm import bpe, jobs
from tillhouse.llm.merges import MAX_MATRIX_LENGTH, MergeTable
from tillhouse.llm.token_counts import count_tokens, find_single_token_pieces
from tillhouse.llm.vocabulary import Vocabulary, flatten_bytes, vocabulary_path

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [jobs.COUNTING_VOCABULARY, jobs.ENCODING_VOCABULARY]
)


@cache
def loaded(name):
    return Vocabulary(vocabulary_path(name)), Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def hard_texts():
    rng = random.Random(1)
    code_point_pools = [
        range(0x20, 0x7F),
        [0x20, 0x0A, 0x27],
        range(0x3000),
        range(0xE000, 0x32400),
    ]
    random_texts = [
        "".join(
            chr(rng.choice(rng.choice(code_point_pools)))
            for _ in range(rng.randrange(40))
        )
        for _ in range(3000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        prose(1, 400_000),
        "".join(rng.choices(ascii_lowercase, k=200_000)),
    ]


@parametrize_vocabularies
def test_token_counts_match_reference_tokenizer(spark, name, hard_texts):
    vocabulary, tokenizer = loaded(name)
    counts = collect_by_id(
        count_tokens(documents(spark, hard_texts), vocabulary), "n_tokens"
    )
    assert counts == [len(ids) for ids in reference_token_ids(tokenizer, hard_texts)]


@parametrize_vocabularies
def test_encode_and_decode_match_reference_tokenizer(spark, name, hard_texts):
    vocabulary, tokenizer = loaded(name)
    result = (
        bpe.decode(bpe.encode(documents(spark, hard_texts), vocabulary), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    expected = reference_token_ids(tokenizer, hard_texts)
    assert result["token_ids"].to_pylist() == expected
    assert result["decoded"].to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_vocabulary_round_trips_text(spark, packed):
    vocabulary, _ = loaded(jobs.COUNTING_VOCABULARY)
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_TEXTS), vocabulary, packed=packed),
        vocabulary,
    )
    assert collect_by_id(decoded_df, "decoded") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


@parametrize_vocabularies
def test_decode_skips_unknown_ids_and_handles_invalid_utf8(spark, name):
    vocabulary, tokenizer = loaded(name)
    random_ids = random.Random(2).choices(range(300), k=500)
    token_ids_df = table(
        spark,
        enumerate([None, [], [70, None, -1, 10**6, 71], random_ids]),
        "doc_id long, token_ids array<int>",
    )
    expected = tokenizer.decode_batch(
        [[], [], [70, 71], random_ids], skip_special_tokens=False
    )
    assert collect_by_id(bpe.decode(token_ids_df, vocabulary), "decoded") == expected


@pytest.fixture
def tiny_file(tmp_path):
    """Write a minimal BPE tokenizer whose 'abc' token is unreachable because 'bc' is merged first."""
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    tokenizer = Tokenizer(
        models.BPE(
            {t: n for n, t in enumerate(tokens)}, [("b", "c"), ("a", "b"), ("ab", "c")]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    return tmp_path / "tiny.json"


def test_fast_path_applies_only_to_verified_single_token_pieces(spark, tiny_file):
    vocabulary = Vocabulary(str(tiny_file))
    assert [
        token
        for token in find_single_token_pieces(vocabulary).to_pylist()
        if len(token) > 1
    ] == [b"ab", b"bc"]
    counts_df = count_tokens(documents(spark, ["abc", "ab\nabc\nbc"]), vocabulary)
    assert collect_rows(counts_df.select("n_tokens", "n_shortcut_tokens")) == [
        (2, 0),
        (6, 4),
    ]


def test_pre_tokens_split_at_unmergeable_byte_pairs(tiny_file):
    boundaries = bpe.build_boundary_table(Vocabulary(str(tiny_file)))
    assert np.argwhere(~boundaries).tolist() == [list(b"ab"), list(b"bc")]
    assert bpe.fragment_offsets(
        boundaries, *flatten_bytes(pa.array([b"abcxab", b"c"]))
    ).tolist() == [0, 3, 4, 6, 7]


@pytest.mark.parametrize(
    "part, setting, value",
    [("model", "dropout", 0.1), ("pre_tokenizer", "add_prefix_space", True)],
)
def test_rejects_unsupported_tokenizer_settings(tiny_file, part, setting, value):
    config = json.loads(tiny_file.read_text())
    config[part][setting] = value
    tiny_file.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="unsupported"):
        Vocabulary(str(tiny_file))


def test_merges_match_naive_bpe_for_short_and_long_words():
    rng = random.Random(3)
    pairs = rng.sample([(left, right) for left in range(6) for right in range(6)], 14)
    merge_rules = [(*pair, rng.randrange(8)) for pair in pairs]
    for length in [1, 2, 3, 17, MAX_MATRIX_LENGTH, MAX_MATRIX_LENGTH + 1, 400]:
        word = rng.choices(range(6), k=length)
        tokens = MergeTable(merge_rules).apply(
            np.array(word, np.int32), np.array([0, length])
        )
        while candidates := [
            (pairs.index(pair), n)
            for n, pair in enumerate(zip(word, word[1:]))
            if pair in pairs
        ]:
            rank, position = min(candidates)
            word[position : position + 2] = [merge_rules[rank][2]]
        assert tokens[tokens >= 0].tolist() == word


def test_handles_duplicates_nulls_and_column_name_collisions_without_shuffle(
    spark, capsys
):
    vocabulary, _ = loaded(jobs.COUNTING_VOCABULARY)
    schema = "doc_id long, text string, N_Tokens string, token_ids int, decoded int, _fields string, `a.b` string"
    input_df = table(spark, [(None, "the", "old", 1, 2, "kept", "too")] * 2, schema)
    result_df = bpe.decode(
        bpe.encode(count_tokens(input_df, vocabulary), vocabulary), vocabulary
    )
    assert (
        collect_rows(result_df)
        == [(None, "the", 1, (1169,), "the", "kept", "too", 1)] * 2
    )
    assert "Exchange" not in get_query_plan(result_df, capsys)
    assert (
        bpe.decode(
            bpe.encode(count_tokens(input_df.limit(0), vocabulary), vocabulary),
            vocabulary,
        ).collect()
        == []
    )


def test_token_count_job_matches_reference_on_sample_corpus(spark, small_tables):
    texts = [row["text"] for row in stored(small_tables, "documents")]
    counts = map(len, reference_token_ids(loaded(jobs.COUNTING_VOCABULARY)[1], texts))
    expected = [
        (n, len(text.encode()), count, count > 1024)
        for n, (text, count) in enumerate(zip(texts, counts))
    ]
    assert (
        sorted(row[:4] for row in collect_rows(jobs.token_counts(spark, small_tables)))
        == expected
    )


def test_encoding_job_matches_reference_on_sample_corpus(spark, small_tables):
    _, tokenizer = loaded(jobs.ENCODING_VOCABULARY)

    def compute_digests(ids):
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *[hashlib.sha256(data).hexdigest() for data in payloads]

    encoded = reference_token_ids(
        tokenizer, [row["text"] for row in stored(small_tables, "documents")]
    )
    assert sorted(collect_rows(jobs.encoding_digests(spark, small_tables))) == [
        (n, *compute_digests(ids)) for n, ids in enumerate(encoded)
    ]

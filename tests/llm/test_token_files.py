"""Tests for Huffman code optimality and lossless token file round trips."""

import random
from itertools import accumulate, product
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paceline.llm.huffman import HuffmanCode
from paceline.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from paceline.llm.tokenizing import TokenizerConfig, encode_text, tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    get_vocabulary_path,
)
from tests.support import collect_column, collect_records

SMALL_FILE_LAYOUT = TokenFileLayout(
    max_code_bits=9, block_tokens=16, frame_bytes=300, file_tokens=20_000
)
TOKENIZER_EDGE_CASES = [
    "it's ΣΟΦΟΣ İ é ́a",
    "x<|endoftext|>y <|startoftext|>",
    "a 's\x85b \xa0 12",
]


@pytest.fixture
def word_wise():
    return TokenizerConfig(
        get_vocabulary_path("word_bpe_49k.json"), end_id=2, word_wise=True
    )


@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    lengths = HuffmanCode.from_counts(np.array(counts), max_bits).lengths

    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    candidates = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths.tolist() in candidates.tolist()
    assert lengths @ counts == (candidates @ counts).min()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 39), min_size=1, max_size=60), min_size=1, max_size=6
    ),
    st.sampled_from([6, 13, 24]),
    st.integers(1, 20),
)
def test_encode_decode_round_trip(sequences, max_bits, block_tokens):
    code = HuffmanCode.from_counts(2 ** np.arange(40), max_bits, block_tokens)
    ids = np.concatenate(sequences)

    assert (
        code.decode(code.encode(ids, np.array([*map(len, sequences)]))).tolist()
        == ids.tolist()
    )


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode.from_counts(
        np.array([1, 0, 8, 1, 4]), max_bits=8, block_tokens=2
    )

    encoded = code.encode(np.array([2, 4, 0, 3, 2]), np.array([5]))
    bits = "".join(map(str, np.unpackbits(encoded.content)))
    assert bits == "".join(["0", "10", "110", "111", "0", "000000"])
    assert encoded.checkpoints.tolist() == [0, 3, 9]
    assert code.decode_blocks(
        encoded.content, np.array([3]), np.array([2])
    ).tolist() == [0, 3]
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([1]), np.array([1]))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_token_files_match_tokenizer_output_in_doc_id_order(
    spark, tmp_path, name, by_word
):
    path = get_vocabulary_path(f"{name}.json")
    texts = (
        [generate_text(n, n) for n in range(80)]
        + EDGE_CASE_TEXTS
        + TOKENIZER_EDGE_CASES
    )
    rows = [
        (None, "first"),
        (-(2**63), "twice"),
        (-(2**63), "twice"),
        *enumerate(texts, start=-9),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]

    docs_df = create_documents_df(spark, rows[::-1]).repartition(3)
    write_token_files(
        docs_df, str(tmp_path), TokenizerConfig(path, 2, by_word), SMALL_FILE_LAYOUT
    )
    stored = collect_records(read_token_files(spark, str(tmp_path)), "start")
    assert len(list(tmp_path.glob("*.huf"))) > 3
    assert [row["doc_id"] for row in stored] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in stored] == expected_ids
    assert [row["start"] + row["n_tokens"] for row in stored] == list(
        accumulate(map(len, expected_ids))
    )


def test_ignores_orphaned_files_and_detects_corruption(spark, tmp_path, word_wise):
    write_token_files(
        create_documents_df(spark, [(1, generate_text(1, 50))]),
        str(tmp_path),
        word_wise,
    )
    (file,) = tmp_path.glob("*.huf")
    content = file.read_bytes()

    # Simulate a partial file from a failed task attempt, then flip a byte in the committed file.
    (tmp_path / "tokens-000000-lost.huf").write_bytes(content[:-20])
    assert read_token_files(spark, str(tmp_path)).count() == 1
    file.write_bytes(content[:-1] + bytes([content[-1] ^ 0xFF]))
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path)).count()


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path, word_wise):
    write_token_files(create_documents_df(spark, []), str(tmp_path), word_wise)

    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), str(tmp_path), word_wise)


def test_word_wise_tokenization_matches_full_text_on_random_input(spark, word_wise):
    rng = random.Random(0)
    alphabet = [*"aAsStTJéÉßÿİ×1'.,!<|>  \ń̸̌", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=400)) for _ in range(100)]
    tokenizer = Tokenizer.from_file(word_wise.path)

    packed_ids = collect_column(
        tokenize(create_documents_df(spark, enumerate(texts)), word_wise),
        "ids",
        "doc_id",
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


def test_word_wise_mode_rejects_whitespace_preserving_tokenizer(spark):
    invalid_config = TokenizerConfig(
        get_vocabulary_path("byte_bpe_50k.json"), end_id=2, word_wise=True
    )

    with pytest.raises(Exception, match="word by word"):
        tokenize(create_documents_df(spark, [(1, "a b")]), invalid_config).collect()


@pytest.mark.parametrize(
    "alphabet",
    [
        [
            "var",
            "x",
            "=",
            "(",
            "12",
            ");",
            "'s",
            "'",
            "<|endoftext|>",
            "é",
            "e\u0301",
            "İ",
            "😀",
        ],
        list("acgt"),
        ["a"],
        list("=-'."),
        list("小明有五个苹果，。"),
    ],
    ids=["code", "letters", "one letter", "marks", "unspaced script"],
)
def test_long_text_without_spaces_encodes_exactly_in_bounded_windows(
    word_wise, alphabet
):
    tokenizer = Tokenizer.from_file(word_wise.path)
    text = "".join(random.Random(0).choices(alphabet, k=100_001))
    tokenizer_spy = Mock(wraps=tokenizer, model=tokenizer.model)

    ids = np.frombuffer(encode_text(tokenizer_spy, text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert (
        max(len(call.args[0]) for call in tokenizer_spy.encode.call_args_list) <= 2**15
    )

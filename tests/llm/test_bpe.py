"""Test recursive-query BPE encoding against tiktoken, and check that round trips are lossless."""

import hashlib
import random
import struct
import sys
import unicodedata

import pytest
import tiktoken

from feverline.llm import queries
from feverline.llm.bpe import HUGE_WORD_BYTES, LONG_WORD_BYTES, BytePairCodec
from feverline.llm.tokenizing import SPLIT_PATTERN, TokenizerFile, unpack_ids
from tests.compare import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, generate_text

TEXT_FRAGMENTS = [
    *"ab 1'.=\n\t",
    "  ",
    "'s",
    "'ll",
    " the",
    "é",
    "語",
    "😀",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\x1c",
    "\r\n",
]


@pytest.fixture(scope="module")
def rank_file():
    return TokenizerFile.read("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(rank_file):
    return BytePairCodec(rank_file)


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=rank_file.ranks(),
        special_tokens={},
    )


def generate_edge_case_texts() -> list[str]:
    """Generate random sequences of edge-case fragments, long words, and a wide range of Unicode characters."""
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(2000)
    ]
    for alphabet in ("a", "ab", "aner", "0123456789", " ", "=-", "\n ", "ое"):
        texts += [
            "".join(rng.choices(alphabet, k=LONG_WORD_BYTES + delta))
            for delta in (-1, 0, 1, 2, 300)
        ]
    huge_word = generate_text(5, HUGE_WORD_BYTES).replace(" ", "")
    texts += [huge_word[: HUGE_WORD_BYTES + delta] for delta in (0, 1, 64)] + [
        f"{huge_word[:HUGE_WORD_BYTES]}x{'a' * 999}"
    ]
    characters = map(chr, range(sys.maxunicode))
    assigned = [
        character
        for character in characters
        if unicodedata.category(character) not in ("Cn", "Cs", "Co")
    ]
    return [
        *texts,
        "x" * 200_001,
        " ".join(
            f"a{character}'s" for character in assigned[:9000] + assigned[9000::50]
        ),
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, codec, library):
    rows = [*EDGE_CASE_TEXTS, *enumerate(generate_edge_case_texts(), 100)]
    encoded = codec.encode(documents(spark, rows)).withColumn(
        "tokens", unpack_ids("ids")
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        codec.decode(encoded), "doc_id", "tokens", "decoded"
    ) == in_order(expected)


def test_merge_ranks_are_non_decreasing(rank_file):
    ranks = rank_file.ranks()
    for token in ranks:
        parts, previous_rank = [bytes([byte]) for byte in token], 0
        while pairs := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            rank, index = min(pairs)
            assert rank >= previous_rank
            parts[index : index + 2], previous_rank = [
                parts[index] + parts[index + 1]
            ], rank


def test_decode_returns_null_for_invalid_ids_and_empty_bytes_for_missing_ids(
    spark, codec, no_docs
):
    rows = [
        (1, None),
        (2, b""),
        (3, struct.pack("<2I", 0, 10**9)),
        (4, b"\0\0\0\0\0"),
        (5, struct.pack("<2I", 0, 0)),
    ]
    actual = codec.decode(
        spark.createDataFrame(rows, "number int, ids binary").coalesce(1)
    )
    assert to_sorted_tuples(actual) == [
        (1, b""),
        (2, b""),
        (3, None),
        (4, None),
        (5, b"!!"),
    ]
    assert codec.decode(codec.encode(no_docs)).isEmpty()


def test_sample_documents_match_tiktoken_and_round_trip(
    spark, sample_dir, sample_texts, library
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert to_sorted_tuples(
        queries.byte_pair_round_trip(spark, sample_dir)
    ) == in_order(build_expected_row(*row) for row in sample_texts)

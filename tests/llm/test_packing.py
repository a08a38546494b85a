"""Test that sequence packing preserves all tokens, respects capacity, and reaches a local optimum under swaps."""

import math
import os
import random
import struct
import zlib
from itertools import accumulate, combinations, permutations

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from feverline.llm import queries
from feverline.llm.bin_search import SwapSearch, best_fit_decreasing
from feverline.llm.packing import assemble_sequences, split_documents, pack_pieces
from feverline.llm.tokenizing import TokenizerFile
from tests.compare import to_pandas, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, in_order
from tests.llm.test_bpe import generate_edge_case_texts

VOCABULARY_FILE = "byte_bpe_50k.json"


def expected_pieces(texts, capacity: int) -> list[tuple]:
    tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )
    tokenizer.encode_special_tokens = True
    pieces = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    struct.pack(f"<{stop - start}I", *ids[start:stop]),
                )
            )
    return pieces


def assert_contiguous(layout, capacity: int) -> None:
    for _, sequence in layout.sort_values("offset").groupby("sequence_id"):
        *offsets, total = accumulate(sequence.length, initial=0)
        assert sequence.offset.tolist() == offsets and total <= capacity


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_swap_search_preserves_items_and_reaches_local_optimum(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = SwapSearch(initial_bins, lengths, 30).run()
    contents = [[lengths[item] for item in items] for items in bins]
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert len(bins) <= len(initial_bins) and all(
        sum(content) <= 30 for content in contents
    )
    for target, source in permutations(
        [content for content in contents if sum(content) < 30], 2
    ):
        target_sums, source_sums = (
            {sum(subset) for n in (0, 1, 2) for subset in combinations(sizes, n)}
            for sizes in (target, source)
        )
        assert not any(
            max(sum(target), sum(source)) < sum(target) + added - removed <= 30
            for removed in target_sums
            for added in source_sums
        )


def test_swap_search_uses_fewer_bins_than_best_fit():
    lengths = [5, 4, 3, 3, 3, 2]
    assert (
        len(best_fit_decreasing(lengths, 10)),
        len(SwapSearch(best_fit_decreasing(lengths, 10), lengths, 10).run()),
    ) == (3, 2)
    lengths = random.Random(0).choices(range(200, 500), k=3000)
    initial_bins = best_fit_decreasing(lengths, 1024)
    lower_bound = sum(lengths) / 1024
    assert len(initial_bins) > 1.03 * lower_bound and len(
        SwapSearch(initial_bins, lengths, 1024).run()
    ) < len(initial_bins)


def test_every_piece_can_be_read_back_from_its_sequence(spark, odd_docs):
    pieces = split_documents(
        odd_docs, TokenizerFile.read(VOCABULARY_FILE), end_id=2, capacity=16
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "0 AS row", "0 AS group", "0 AS offset"),
        capacity=16,
        group_size=5,
    )
    layout = to_pandas(packed)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert to_sorted_tuples(packed, *pieces.columns) == in_order(
        expected_pieces(EDGE_CASE_TEXTS, 16)
    )
    assert_contiguous(layout, 16)
    for piece in layout.itertuples():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and piece.offset in sequence.offsets
        )


def test_per_word_encoding_matches_full_text_encoding(spark):
    texts = list(enumerate(generate_edge_case_texts()))
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    assert to_sorted_tuples(
        split_documents(docs, TokenizerFile.read(VOCABULARY_FILE), 2)
    ) == in_order(expected_pieces(texts, 1024))


def test_invalid_piece_lengths_and_empty_tables(spark, no_docs):
    pieces = spark.createDataFrame([(None,), (0,), (4,), (5,)], "length long")
    assert to_sorted_tuples(pack_pieces(pieces, capacity=4), "length", "offset") == [
        (None, None),
        (0, None),
        (4, 0),
        (5, None),
    ]
    assert queries.build_sequence_layout(no_docs).isEmpty()


def test_sample_documents_are_packed_near_optimally(spark, sample_dir, sample_texts):
    layout = to_pandas(queries.pack_documents(spark, sample_dir))
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(sample_texts, 1024)
    ]
    assert in_order(layout.iloc[:, :5].values.tolist()) == in_order(expected)
    assert_contiguous(layout, 1024)
    assert layout.sequence_id.nunique() == pytest.approx(
        math.ceil(layout.length.sum() / 1024), rel=0.005
    )

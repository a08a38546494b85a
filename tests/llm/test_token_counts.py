"""Test token counts against the tokenizer libraries, and rollups against recomputed totals."""

import os

import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from feverline.llm.token_counts import (
    DELETE,
    GROUP,
    INSERT,
    REVISED_FROM,
    REVISED_TO,
    TokenRollup,
    count_tokens,
)
from feverline.llm.tokenizing import SPLIT_PATTERN, TokenizerFile
from feverline.session import checkpoint_to_shared_folder
from tests.compare import to_sorted_tuples
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, in_order
from tests.stops import stopped_at

RANKS_FILE = "byte_bpe_50k.tiktoken"

BATCHES = {
    "load": [
        (1, "one two", "en", "web", INSERT),
        (2, "drei", "de", "web", None),
        (3, None, None, None, INSERT),
    ],
    "fix": [
        (1, "one two", "en", "web", REVISED_FROM),
        (1, "one two three", "en", "books", REVISED_TO),
        (2, "drei", "de", "web", DELETE),
        *[(4, "four", "en", "books", INSERT)] * 2,
    ],
}


@pytest.fixture(scope="module")
def counts(spark):
    batch_dfs = {
        name: spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, change string")
        for name, rows in BATCHES.items()
    }
    tokenizer_files = [TokenizerFile.read(RANKS_FILE)]
    return {
        name: checkpoint_to_shared_folder(
            count_tokens(docs.coalesce(1), tokenizer_files)
        )
        for name, docs in batch_dfs.items()
    }


def test_token_counts_match_tokenizer_libraries(odd_docs):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    ranks = TokenizerFile.read(RANKS_FILE).ranks()
    tiktoken_encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    hf_tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    hf_tokenizer.encode_special_tokens = True
    encoders = {
        RANKS_FILE: tiktoken_encoding.encode_ordinary,
        "word_bpe_49k.json": lambda text: hf_tokenizer.encode(
            text, add_special_tokens=False
        ).ids,
        "piece_bpe_32k.model": sentencepiece.SentencePieceProcessor(
            model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
        ).encode,
    }
    actual = count_tokens(odd_docs, list(map(TokenizerFile.read, encoders)))
    expected = [
        (doc_id, name, len(encode(text or "")), len((text or "").encode()))
        for doc_id, text in EDGE_CASE_TEXTS
        for name, encode in encoders.items()
    ]
    assert to_sorted_tuples(
        actual, "doc_id", "tokenizer", "n_tokens", "n_bytes"
    ) == in_order(expected)


@pytest.mark.parametrize(
    ("first", "second", "committed"), [("load", "fix", False), ("fix", "load", True)]
)
def test_batches_apply_exactly_once_in_any_order_and_after_crash(
    spark, counts, tmp_path, first, second, committed
):
    rollup = TokenRollup(spark, tmp_path / "totals")
    assert rollup.commit(first, counts[first])
    with stopped_at(tmp_path / "totals", committed):
        rollup.commit(second, counts[second])
    assert rollup.commit(second, counts[second]) != committed
    assert not rollup.commit(first, counts[first])
    assert rollup.batches() == [first, second]
    assert to_sorted_tuples(rollup.totals().drop(*GROUP[2:])) == [
        (None, None, 1, 0, 0),
        ("books", "en", 3, 5, 21),
    ]


def test_modified_tokenizer_file_gets_separate_totals(spark, odd_docs, tmp_path):
    modified_file = TokenizerFile(
        RANKS_FILE, TokenizerFile.read("byte_bpe_multi_50k.tiktoken").content
    )
    rollup = TokenRollup(spark, tmp_path / "totals")
    rollup.commit(
        "load", count_tokens(odd_docs, [TokenizerFile.read(RANKS_FILE), modified_file])
    )
    assert (
        to_sorted_tuples(rollup.totals(), "tokenizer", "n_documents")
        == [(RANKS_FILE, len(EDGE_CASE_TEXTS))] * 2
    )


def test_empty_batch_adds_no_totals_and_unknown_change_type_raises(
    spark, no_docs, counts, tmp_path
):
    rollup = TokenRollup(spark, tmp_path / "totals")
    assert rollup.commit(
        "empty", count_tokens(no_docs, [TokenizerFile.read(RANKS_FILE)])
    )
    with pytest.raises(Exception, match="Unknown change: moved"):
        rollup.commit("bad", counts["load"].withColumn("change", F.lit("moved")))
    assert rollup.totals().isEmpty() and rollup.batches() == ["empty"]

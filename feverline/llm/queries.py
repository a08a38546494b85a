"""Queries that run each operator with its production parameters on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.llm import (
    bpe,
    exact_dedup,
    language_id,
    lm_scoring,
    packing,
    simhash,
    top_k,
    toxicity,
    url_filter,
)
from feverline.llm.tokenizing import TokenizerFile, token_count

# Treat texts that differ only in whitespace as duplicates, and keep the longest.
IGNORE_WHITESPACE_POLICY = exact_dedup.DedupPolicy(
    content=exact_dedup.without_white_space, preference=F.char_length
)

URL_RULES = (
    url_filter.Rule(url_filter.BLOCK, "net", "/"),
    url_filter.Rule(url_filter.ALLOW, "example.net", "/en/"),
    url_filter.Rule(url_filter.BLOCK, "example.com", "/de/"),
    url_filter.Rule(url_filter.ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the fold held out from training. A document with a null id is never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a PPM model and a unigram baseline, both trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    scores = lm_scoring.LanguageModel.fit(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out, *scores.columns[1:])


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def fit_language_identifier(
    spark: SparkSession, data_dir: str
) -> language_id.LanguageIdentifier:
    """Train the language identification network on a sample from four of five document folds."""
    return language_id.LanguageIdentifier.fit(
        read_table(spark, data_dir, "documents").filter(~held_out(5, 0))
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, fit_language_identifier(spark, data_dir)
    )
    return predictions.select("doc_id", held_out(5, 0), "lang_pred", "score")


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding whose id is a multiple of 50, find the five others with the highest inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantise("embedding").alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, and return digests of both results."""
    codec = bpe.BytePairCodec(
        TokenizerFile.read("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = codec.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digests = encoded.withColumns(
        {"n_tokens": token_count("ids"), "ids_sha256": F.sha2("ids", 256)}
    )
    return (
        codec.decode(digests)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def find_exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and identify the one to keep in each group."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), IGNORE_WHITESPACE_POLICY
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences, and return each piece's position and a checksum of its token ids."""
    pieces = packing.split_documents(
        docs, TokenizerFile.read("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences."""
    return build_sequence_layout(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Hostnames are segmented using word counts from all pages."""
    pages = read_table(spark, data_dir, "pages")
    counts = url_filter.count_words(
        pages.select(url_filter.extract_visible_text("html").alias("text"))
    )
    return url_filter.classify_urls(pages, counts, URL_RULES).withColumn(
        "host_words", F.array_join("host_words", " ")
    )


def fit_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Fit a toxicity lexicon on a sample from two of three label folds."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(3, 1))
    return toxicity.Lexicon.fit(read_table(spark, data_dir, "documents"), labels)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scores = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), fit_lexicon(spark, data_dir)
    )
    return scores.select("doc_id", held_out(3, 1), "score", "predicted")

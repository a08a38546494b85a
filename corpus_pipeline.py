"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. Both classifiers are trained on
the labelled tables in that directory. Every stage except the last returns a subset of its input rows with the schema
unchanged, so empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline.llm import exact_dedup, language_id, queries, simhash, toxicity
from feverline.session import generate_destination_path
from feverline.sources.store import StoredTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no confidently identified language, including null texts and texts without letters."""
    return language_id.filter_by_language(
        docs, queries.fit_language_identifier(spark, sf_dir)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the lexicon classifies as toxic. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.fit_lexicon(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return exact_dedup.drop_exact_duplicates(docs, queries.IGNORE_WHITESPACE_POLICY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each SimHash near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence. A null text yields only its end token."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, write each output as Parquet under the stage's name, and return the last.

    ``destination`` defaults to a new shared directory. Rerunning with the same destination skips completed stages.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output_dir = destination or generate_destination_path(spark)
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output_dir}/{name}")
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs

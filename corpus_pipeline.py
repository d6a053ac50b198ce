"""Turn raw documents into packed training sequences: filter by toxicity and quality, deduplicate, then pack.

Each stage takes the Spark session, the previous stage's output, and the source directory whose labelled documents are
used to train the classifiers. Null text is treated as empty, empty input produces empty output, and the first three
stages preserve all columns.
"""

from pyspark.sql import DataFrame, SparkSession

from walletlens.llm.minhash import drop_near_duplicates
from walletlens.llm.packing import build_training_sequences
from walletlens.llm.queries import (
    DECISION_THRESHOLD,
    SEQUENCE_LENGTH,
    Corpus,
    document_pieces,
)
from walletlens.session import spool


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Rows are scored independently, so duplicates are all kept or all dropped."""
    return docs.filter(
        Corpus(spark, sf_dir).toxicity_model().score("text") < DECISION_THRESHOLD
    )


def without_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows. Rows are scored independently, so duplicates are all kept or all dropped."""
    return docs.filter(
        Corpus(spark, sf_dir).quality_model().score("text") >= DECISION_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts whose five-word shingles overlap by at least 80%, keeping the smallest ID in each group.

    Texts with no words are always kept; rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences of token ``ids``, with per-chunk ``doc_ids``, ``starts`` and ``lengths``.

    All rows are packed, including duplicates and rows with a null ID. Chunks of equal length are placed in ID order.
    """
    return build_training_sequences(document_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_junk),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each result as Parquet in the shared scratch directory."""
    docs = Corpus(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs

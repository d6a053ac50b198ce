"""Corpus jobs. Each applies one operator, with its production settings, to a full table in a source directory.

The directory contains ``documents.parquet`` (doc_id, text), ``labels.parquet`` (doc_id, quality, toxic),
``pages.parquet`` (page_id, url, html), ``embeddings.parquet`` (vec_id, embedding, label) or ``conversations.parquet``
(conv_id, turn, role, text).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, octet_length, sha2

from walletlens.llm import bpe, packing
from walletlens.llm.batches import use_small_batches, sanitize_text
from walletlens.llm.block_labels import generate_seed_labels
from walletlens.llm.embeddings import near_duplicate_vectors
from walletlens.llm.fingerprints import fingerprint
from walletlens.llm.main_text import fit_block_tree, extract_main_text
from walletlens.llm.minhash import near_duplicates
from walletlens.llm.negatives import mine_hard_negatives
from walletlens.llm.quality import RuleEnsemble, fit_quality
from walletlens.llm.shingles import SimilarityConfig
from walletlens.llm.spelling import letter_runs, find_spelling_variants
from walletlens.llm.substrings import remove_repeated_spans
from walletlens.llm.threads import link_quotations
from walletlens.llm.token_counts import count_tokens
from walletlens.llm.toxicity import ToxicityModel, fit_toxicity
from walletlens.llm.vocabulary import load_vocabulary

# Minimum score for a text to be classified as good (quality model) or toxic (toxicity model).
DECISION_THRESHOLD = 0.7

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
TOKEN_LIMIT = 512

# DuckDB SQL equivalent of ``repeated_passages`` with its default window.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
        AS passage
    FROM placed
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


@dataclass(frozen=True)
class HoldoutFold:
    """A holdout split. Where ``crc32(doc_id) % modulus == remainder``, the ``label`` is excluded from training."""

    label: str
    modulus: int
    remainder: int

    def held_out(self) -> Column:
        """Return a boolean column that is true where ``doc_id`` is in the holdout set."""
        return expr(f"crc32(string(doc_id)) % {self.modulus} <=> {self.remainder}")

    def training_labels(self, labels: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the rows that are not held out."""
        return labels.filter(~self.held_out()).select(
            "doc_id", col(self.label).alias("label")
        )


QUALITY_FOLD = HoldoutFold("quality", modulus=4, remainder=2)
TOXICITY_FOLD = HoldoutFold("toxic", modulus=3, remainder=1)


@dataclass(frozen=True)
class Corpus:
    """The tables in a source directory and the models trained on them.

    Creating an instance configures the Spark session to use small batches, which suit text data.
    """

    spark: SparkSession
    source: str

    def __post_init__(self) -> None:
        use_small_batches(self.spark)

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.source}/{table}.parquet")

    def quality_model(self) -> RuleEnsemble:
        """Fit the quality model on the training split."""
        return fit_quality(
            self["documents"], QUALITY_FOLD.training_labels(self["labels"])
        )

    def toxicity_model(self) -> ToxicityModel:
        """Fit the toxicity model on the training split."""
        return fit_toxicity(
            self["documents"], TOXICITY_FOLD.training_labels(self["labels"])
        )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    corpus = Corpus(spark, source)
    return _predict_labels(
        corpus["documents"], corpus.quality_model().score("text"), QUALITY_FOLD
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    corpus = Corpus(spark, source)
    return _predict_labels(
        corpus["documents"], corpus.toxicity_model().score("text"), TOXICITY_FOLD
    )


def near_duplicate_documents(
    spark: SparkSession, source: str, shingle_words: int = 2
) -> DataFrame:
    """Cluster documents whose word shingles overlap by at least 80%, and mark one per cluster to keep."""
    return near_duplicates(
        Corpus(spark, source)["documents"], SimilarityConfig(words=shingle_words)
    )


def near_duplicate_embeddings(
    spark: SparkSession, source: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster vectors whose cosine similarity is at least ``threshold``, and mark one per cluster to keep."""
    return near_duplicate_vectors(Corpus(spark, source)["embeddings"], threshold)


def repeated_passages(spark: SparkSession, source: str, window: int = 20) -> DataFrame:
    """Deduplicate passages of at least ``window`` words, keeping the first occurrence, and hash the remaining text."""
    cleaned = remove_repeated_spans(Corpus(spark, source)["documents"], window)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def texts_without_repeats(
    spark: SparkSession, source: str, window: int = 50
) -> DataFrame:
    """Return training texts with later duplicates of ``window``-word passages removed and formatting preserved."""
    return remove_repeated_spans(
        Corpus(spark, source)["documents"], window, keep_layout=True
    )


def word_variants(spark: SparkSession, source: str, min_length: int = 6) -> DataFrame:
    """Count word frequencies and map each rare spelling to a much more frequent one at edit distance 1."""
    return find_spelling_variants(
        letter_runs(Corpus(spark, source)["documents"], min_length), min_length
    )


def training_triples(
    spark: SparkSession, source: str, anchor_every: int = 50
) -> DataFrame:
    """Mine positives and hard negatives from all vectors, using ids divisible by ``anchor_every`` as anchors."""
    return mine_hard_negatives(
        Corpus(spark, source)["embeddings"], col("vec_id") % anchor_every == 0
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute a fingerprint for each document, for estimating its similarity to other documents."""
    return Corpus(spark, source)["documents"].select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    text = extract_main_text("html", fit_block_tree(generate_seed_labels()))
    extracted = Corpus(spark, source)["pages"].select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def chat_dialogues(spark: SparkSession, source: str) -> DataFrame:
    """Thread messages that quote each other into dialogues, formatted as chat turns with the quoted text removed."""
    return link_quotations(Corpus(spark, source)["conversations"])


def token_round_trip(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both results for comparison with another tokenizer."""
    result = bpe.round_trip("text", load_vocabulary(tokenizer))
    return Corpus(spark, source)["documents"].select(
        "doc_id",
        bpe.count_token_ids(result["ids"]).alias("n_tokens"),
        sha2(result["ids"], 256).alias("ids_sha256"),
        sha2(result["decoded"], 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over the token limit."""
    counts = Corpus(spark, source)["documents"].select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        count_tokens("text", load_vocabulary(tokenizer)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def packed_documents(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's placement and a checksum of its token ids."""
    pieces = document_pieces(Corpus(spark, source)["documents"], tokenizer)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def document_pieces(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize the documents and split the token ids into pieces that fit in a training sequence."""
    return packing.tokenize_into_pieces(
        documents, load_vocabulary(tokenizer), SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )


def _predict_labels(
    documents: DataFrame, score: Column, fold: HoldoutFold
) -> DataFrame:
    scored = documents.select(
        "doc_id", fold.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )

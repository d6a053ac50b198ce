"""Tests for text fingerprints, checked against the exact generalised Jaccard similarity they estimate."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import create_df, values
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, words
from walletlens.llm.fingerprints import fingerprint, fingerprint_similarity


def generalised_jaccard(*texts):
    weights_a, weights_b = (
        Counter({word: 1 + math.log(n) for word, n in Counter(text.split()).items()})
        for text in texts
    )
    return (weights_a & weights_b).total() / (weights_a | weights_b).total()


def estimate_similarities(spark, pairs, samples):
    pairs_df = create_df(
        spark,
        "pair int, a string, b string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    fingerprints_df = pairs_df.select(
        "pair", *(fingerprint(column, samples).alias(column) for column in "ab")
    )
    return [
        similarity
        for _, similarity in values(
            fingerprints_df.select(
                "pair", fingerprint_similarity(col("a"), col("b")).alias("alike")
            )
        )
    ]


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rng = random.Random(4)
    pairs = [("a", "a " * 50), ("a a a b", "a b b b b b b"), ("a b", "c d")]
    for _ in range(40):
        vocab = words(rng, 12)
        pairs.append(
            tuple(" ".join(rng.choices(vocab, k=rng.randint(5, 300))) for _ in range(2))
        )
    errors = np.array(estimate_similarities(spark, pairs, 2000)) - [
        generalised_jaccard(*pair) for pair in pairs
    ]
    assert np.abs(errors).max() < 0.04 and abs(errors.mean()) < 0.006


def test_long_texts_are_not_truncated(spark):
    prefix = " ".join(f"w{i}" for i in range(60_000))
    full_text = " ".join([prefix, *(f"x{i}" for i in range(60_000))])
    assert estimate_similarities(spark, [(prefix, full_text)], 128) == [
        pytest.approx(0.5, abs=0.15)
    ]


def test_fingerprint_depends_only_on_document_words(spark):
    def collect_fingerprints(df):
        return [
            bytes(value)
            for _, value in values(
                df.select("doc_id", fingerprint("text").alias("mark"))
            )
        ]

    texts = [*EDGE_CASE_TEXTS, "Hello, World!", "world hello"]
    coalesced = collect_fingerprints(create_documents_df(spark, texts).coalesce(1))
    repartitioned = collect_fingerprints(
        create_documents_df(spark, texts[::-1]).repartition(4)
    )
    assert coalesced == repartitioned[::-1] and coalesced[-1] == coalesced[-2]
    assert coalesced[:3] == [bytes(256)] * 3 and len(set(coalesced)) == len(texts) - 3


def test_distinguishes_symbol_only_texts(spark):
    assert estimate_similarities(
        spark, [("!!! ???", "😀😀"), ("!!! ???", "??? !!!"), ("!!!", "")], 128
    ) == [0, 1, 0]


def test_similarity_is_null_when_either_fingerprint_is_null(spark):
    df = create_df(
        spark,
        "a binary, b binary",
        [(b"aabb", None), (None, b"aabb"), (b"aabb", b"aabc")],
    )
    assert values(
        df.select(fingerprint_similarity(df.a, df.b).alias("alike")), "alike"
    ) == [None, None, 0.5]

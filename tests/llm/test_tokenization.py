"""Tests for segmentation, encoding, decoding and token counting against the tokenizers library and a naive BPE."""

import os
import random
import time
import tracemalloc
from itertools import accumulate, pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.builders import create_df, values
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, random_sentences
from walletlens.llm import (
    batches,
    bpe,
    segment_encoders,
    segmenter,
    state_maps,
    token_counts,
)
from walletlens.llm import vocabulary as vocabularies
from walletlens.llm.segment_encoders import BacktrackingEncoder, MergingEncoder
from walletlens.llm.segmenter import ScanTransducer
from walletlens.llm.vocabulary import Vocabulary, load_vocabulary

FRAGMENTS = [
    *" \n\t'''stmdrevl1!=é\xa0\x85日😀\U00010d50",
    "  ",
    "'re",
    "'ll",
    "aaaa",
    " the",
    "<|endoftext|>",
    "<|end",
]
TEXTS = strategies.lists(
    strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=3), max_size=14
).map("".join)


def unpacked(ids):
    return np.frombuffer(ids, bpe.TOKEN_ID_DTYPE).tolist()


def reference_token_ids(library, texts):
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.fixture(scope="module", params=[BacktrackingEncoder, MergingEncoder])
def codec(vocabulary, request):
    return bpe.Codec(vocabulary, request.param)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return token_counts.TokenCounter(vocabulary)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=strategies.lists(TEXTS, min_size=1, max_size=6))
def test_encode_count_and_decode_match_reference_tokenizer(
    codec, counter, library, texts
):
    expected = reference_token_ids(library, texts)
    encoded = codec.encode(pa.array(texts))
    assert list(map(unpacked, encoded.to_pylist())) == expected
    assert counter.count(pa.array(texts)).to_pylist() == list(map(len, expected))
    assert [text.decode() for text in codec.decode(encoded).to_pylist()] == texts


def test_very_long_word_is_tokenized_in_linear_time(codec, counter, library):
    texts = ["".join(random.Random(0).choices("aaeht", k=500_000))]
    start_time = time.process_time()
    encoded = codec.encode(pa.array(texts))
    counts = counter.count(pa.array(texts))
    assert time.process_time() - start_time < 20
    assert [unpacked(encoded[0].as_py())] == reference_token_ids(library, texts)
    assert counts[0].as_py() * 4 == len(encoded[0].as_py())


def test_splitting_long_texts_preserves_token_ids(codec, counter, library, monkeypatch):
    monkeypatch.setattr(segmenter, "PART_BYTES", 4)
    monkeypatch.setattr(bpe, "PART_BYTES", 12)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices([*FRAGMENTS, *"。\u3000\u2003"], k=rng.choice([0, 3, 900])))
        for _ in range(60)
    ]
    expected = reference_token_ids(library, texts)
    encoded = codec.encode(pa.array(texts))
    assert len(segmenter.find_safe_split_points(pa.array(texts), ())) > 500
    assert list(map(unpacked, encoded.to_pylist())) == expected
    assert counter.count(pa.array(texts)).to_pylist() == list(map(len, expected))
    assert [text.decode() for text in codec.decode(encoded).to_pylist()] == texts


def test_peak_memory_is_bounded_for_large_text(counter):
    large_text = pa.array([" word" * 8_000_000])
    counter.count(pa.array(["warm"]))
    tracemalloc.start()
    counts, (_, peak_bytes) = counter.count(large_text), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts.to_pylist() == [8_000_000] and peak_bytes < 3 * large_text.nbytes


def test_special_token_does_not_span_two_texts(codec, library):
    texts = ["skipped", "a<|endof", "text|>b"]
    assert list(
        map(unpacked, codec.encode(pa.array(texts)[1:]).to_pylist())
    ) == reference_token_ids(library, texts[1:])


def reference_bpe_encode(text, merges):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    tokens = list(text)
    while candidates := [
        (*ranks[pair], position)
        for position, pair in enumerate(pairwise(tokens))
        if pair in ranks
    ]:
        _, merged, position = min(candidates)
        tokens[position : position + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(5))
def test_random_merges_with_ties_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 40:
        left, right = rng.choices([*b"ab", *range(256, len(tokens))], k=2)
        if len(merged := tokens[left] + tokens[right]) < 8 and merged not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(merged)
    small_vocabulary = Vocabulary(tuple(tokens), tuple(merges), {})
    backtracking = BacktrackingEncoder(small_vocabulary)
    merging = MergingEncoder(small_vocabulary)
    transducer = token_counts.CountingTransducer(small_vocabulary)

    for text in (bytes(rng.choices(b"aab", k=rng.randrange(40))) for _ in range(300)):
        expected = reference_bpe_encode(text, merges)
        assert unpacked(backtracking[text]) == unpacked(merging[text]) == expected
        assert state_maps.sum_emitted_counts(
            transducer, [text], rng.randint(1, 9)
        ).tolist() == [len(expected)]


def test_cache_eviction_does_not_affect_results(vocabulary, library, monkeypatch):
    monkeypatch.setattr(segment_encoders, "REMEMBERED_BYTES", 500)
    monkeypatch.setattr(vocabularies, "REMEMBERED_PAIRS", 5)
    monkeypatch.setattr(token_counts, "COMPILED_TRANSITIONS", 7)
    monkeypatch.setattr(state_maps, "CHUNKS_AT_ONCE", 5)
    text = random_sentences(random.Random(1), 50)
    (expected,) = reference_token_ids(library, [text])
    assert (
        unpacked(bpe.Codec(vocabulary).encode(pa.array([text]))[0].as_py()) == expected
    )
    assert token_counts.TokenCounter(vocabulary, 2).count(
        pa.array([text])
    ).to_pylist() == [len(expected)]


@pytest.mark.parametrize("length", [0, 1, 2, 7, 64, 1001])
def test_prefix_scan_matches_sequential_run_of_non_synchronizing_automaton(length):
    mod_five_table = (np.arange(5)[:, None] + np.arange(3)) % 5
    symbols = np.random.default_rng(length).integers(3, size=length, dtype=np.uint8)
    assert (
        ScanTransducer(mod_five_table, mod_five_table).run(symbols).tolist()
        == (symbols.cumsum() % 5).tolist()
    )


@pytest.mark.parametrize("chunk_bytes", [1, 2, 3, 7, 64, 10**6])
def test_token_counts_are_independent_of_chunk_size_within_long_words(
    vocabulary, library, chunk_bytes
):
    rng = random.Random(9)
    long_words = [
        "".join(rng.choices("aaeht", k=20_000)),
        "b" + "a" * 999,
        "=" * 333,
        "0" * 501,
        "日本語" * 200,
    ]
    texts = [*long_words, random_sentences(rng, 30), "", "a<|endoftext|>b"]
    counts = token_counts.TokenCounter(vocabulary, chunk_bytes).count(pa.array(texts))
    assert counts.to_pylist() == list(map(len, reference_token_ids(library, texts)))


@pytest.mark.parametrize("chunks_at_once", [1, 6, 1000])
def test_composed_state_maps_match_sequential_run_of_non_synchronizing_transducer(
    monkeypatch, chunks_at_once
):
    monkeypatch.setattr(state_maps, "CHUNKS_AT_ONCE", chunks_at_once)
    mod_five_transducer = SimpleNamespace(
        step=lambda states, symbols: ((states + symbols) % 5,) * 2, make_room=int
    )
    inputs = [
        random.Random(length).randbytes(length) for length in (0, 1, 4, 5, 300, 0, 77)
    ]
    expected = [sum(total % 5 for total in accumulate(data)) for data in inputs]
    assert (
        state_maps.sum_emitted_counts(
            mod_five_transducer, inputs, chunk_bytes=4
        ).tolist()
        == expected
    )


def test_iter_slices_preserves_values_and_order():
    texts = ["", "abc", "a very long one", "", "", "de", "f", ""]
    slices = [batch.to_pylist() for batch in batches.iter_slices(pa.array(texts), 4)]
    assert len(slices) > 2 and sum(slices, []) == texts


def test_udfs_handle_edge_case_texts(spark, vocabulary, library):
    texts = EDGE_CASE_TEXTS * 2
    df = (
        create_documents_df(spark, texts)
        .coalesce(2)
        .withColumn("ids", bpe.encode("text", vocabulary))
    )
    df = df.withColumns(
        {
            "back": bpe.decode("ids", vocabulary),
            "n": token_counts.count_tokens("text", vocabulary),
        }
    )
    assert [
        (unpacked(ids), decoded, n_tokens)
        for _, ids, decoded, n_tokens in values(df.drop("text"))
    ] == [
        (ids, text or "", len(ids))
        for text, ids in zip(texts, reference_token_ids(library, texts))
    ]


def test_decode_handles_nulls_unknown_ids_and_truncated_utf8(
    spark, vocabulary, library
):
    malformed_ids = [*library.encode("a😀").ids[:-1], 99_999, 64]
    df = create_df(
        spark,
        "ids binary",
        [(None,), (np.array(malformed_ids, bpe.TOKEN_ID_DTYPE).tobytes(),)],
    )
    assert values(df.select(bpe.decode("ids", vocabulary).alias("text")), "text") == [
        "",
        library.decode(malformed_ids),
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))

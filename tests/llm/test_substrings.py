"""Tests for substring deduplication against a brute-force set of all windows. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import create_df, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    words,
)
from walletlens.llm import queries, substrings
from walletlens.llm.seeds import window_seeds
from walletlens.llm.substrings import remove_repeated_spans
from walletlens.llm.suffix_automaton import SuffixAutomaton


def brute_force_substring_dedup(texts, window):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        tokens, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(tokens) - window + 1):
            if (passage := tuple(tokens[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        mask = "".join("x" if i in removed else " " for i in range(len(tokens)))
        cleaned_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed),
                [run.span() for run in re.finditer("x+", mask)],
                cleaned_text,
            )
        )
    return results


@given(st.lists(st.text("abc", max_size=30), max_size=4), st.text("abcd", max_size=40))
def test_matching_statistics_equal_longest_matching_suffix_lengths(passages, text):
    expected = [
        max(
            (
                n
                for n in range(end + 1)
                if any(text[end - n : end] in passage for passage in passages)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert SuffixAutomaton(passages).matching_statistics(text) == expected


@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=4), st.integers(1, 6))
def test_identical_windows_share_seed_but_not_entry(texts, seed_words):
    seed_by_window = {}
    for text, entries in zip(
        texts, window_seeds(pa.array(map(" ".join, texts)), 6, seed_words).to_pylist()
    ):
        start_ranges = [
            range(entry["first"], entry["first"] + entry["windows"])
            for entry in entries
        ]
        assert [start for starts in start_ranges for start in starts] == list(
            range(len(text) - 5)
        )
        for entry, starts in zip(entries, start_ranges):
            windows = {text[start : start + 6] for start in starts}
            assert len(windows) == len(starts)
            assert all(
                seed_by_window.setdefault(window, entry["seed"]) == entry["seed"]
                for window in windows
            )


def make_edge_case_corpus():
    rng = random.Random(12)
    boilerplate = words(rng, 45)
    original = words(rng, 300)
    edited = replace_random_words(rng, original, 12)
    texts = [
        *(
            [
                *words(rng, 10),
                rng.choice("ab"),
                *boilerplate,
                rng.choice("ab"),
                *words(rng, 10),
            ]
            for _ in range(60)
        ),
        *(
            original,
            edited,
            replace_random_words(rng, edited, 5),
            original,
            original[:19],
            original[7:27],
            boilerplate * 3,
        ),
        *(rng.choices("ab", k=900) for _ in range(4)),
        *(
            [*pattern * repeats]
            for repeats in (7, 10, 200)
            for pattern in ("xy", "yx", "pqr", "rpq")
        ),
        [word.upper() for word in original],
    ]
    return [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", " \t"]).join(text) for text in texts),
        "\xa0".join(original),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1500, substrings.BROADCAST_BYTES])
def test_removed_spans_are_independent_of_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(substrings, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(substrings, "SHARD_WINDOWS", 100)
    monkeypatch.setattr(substrings, "TILE_BYTES", 2000)
    texts = make_edge_case_corpus()
    cleaned_df = remove_repeated_spans(
        create_documents_df(spark, texts).repartition(5), window=20
    )
    assert values(cleaned_df) == brute_force_substring_dedup(texts, 20)


def test_seed_collisions_do_not_affect_results(spark, monkeypatch):
    def colliding_window_seeds(texts, **kwargs):
        seed_lists = window_seeds(texts, **kwargs)
        seeds, *position_fields = seed_lists.values.flatten()
        entries = pa.StructArray.from_arrays(
            [np.asarray(seeds) % 16, *position_fields],
            fields=seed_lists.type.value_type.fields,
        )
        return pa.ListArray.from_arrays(seed_lists.offsets, entries)

    monkeypatch.setattr(substrings, "window_seeds", colliding_window_seeds)
    texts = [" ".join(random.Random(n).choices("abcd", k=8)) for n in range(4)]
    assert values(
        remove_repeated_spans(create_documents_df(spark, texts), window=2)
    ) == brute_force_substring_dedup(texts, 2)


def test_duplicate_rows_count_as_one_document_and_texts_sharing_an_id_are_ordered(
    spark,
):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "p q r"),
        (2, "p q s"),
        (2**62, "a b"),
        (-5, "b c"),
    ]
    cleaned_df = remove_repeated_spans(
        create_df(spark, "doc_id long, text string, variant int, start int", rows),
        window=2,
    )
    assert values(cleaned_df, "doc_id", "n_removed") == [
        (-5, 0),
        (1, 2),
        (1, 2),
        (2, 0),
        (2, 2),
        (2**62, 2),
    ]


def test_keep_layout_preserves_whitespace_around_removed_spans(spark):
    expected_by_input = {
        " all rights\treserved\n": " all rights\treserved\n",
        "Intro all rights reserved\n\nNext": "Intro\n\nNext",
        "Café\r\n\r\nall rights\nreserved ünd": "Café\r\n\r\nünd",
        "if x:\n    all rights reserved\n  done\n": "if x:\n  done\n",
        "  all rights reserved\n\nTitle\xa0one\n\n\nall rights reserved\n": "  Title\xa0one\n",
        "\nall rights reserved\n": "",
        " \n": " \n",
        None: "",
    }
    cleaned_df = remove_repeated_spans(
        create_documents_df(spark, list(expected_by_input)), window=3, keep_layout=True
    )
    assert values(cleaned_df, "doc_id", "text") == list(
        enumerate(expected_by_input.values())
    )


def test_keep_layout_retains_same_words_and_leaves_clean_texts_unchanged(spark):
    texts = make_edge_case_corpus()
    cleaned_rows = values(
        remove_repeated_spans(
            create_documents_df(spark, texts), window=20, keep_layout=True
        )
    )
    normalized_rows = [
        (*fields, " ".join(re.findall(r"[^\x20\x09-\x0D]+", text)))
        for *fields, text in cleaned_rows
    ]
    assert normalized_rows == brute_force_substring_dedup(texts, 20)
    assert all(
        text == (texts[doc_id] or "")
        for doc_id, _, n_removed, _, text in cleaned_rows
        if not n_removed
    )


def test_repeated_passages_job_matches_reference_sql(spark, tables):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(tables) / "documents.parquet")).create_view(
            "documents"
        )
        expected = sorted(connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall())
    assert values(queries.repeated_passages(spark, tables)) == expected
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)

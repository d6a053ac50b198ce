"""Tests for spelling variant detection against brute-force edit enumeration. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import create_df, values
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df
from walletlens.llm import queries, spelling
from walletlens.llm.frequency_trie import (
    FrequencyTrie,
    Spellings,
    frequency_vectors,
    assign_letter_groups,
)
from walletlens.llm.spelling import letter_runs, find_spelling_variants


def single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        head + char + tail[skip:]
        for head, tail in splits
        for char in ["", *alphabet]
        for skip in (0, 1)
    } - {word}


def brute_force_variants(occurrences, min_length=6, min_count=5):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbours = {word: single_edits(word, alphabet) & counts.keys() for word in counts}
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            w,
            forms.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(forms.get(w)),
        )
        for w in sorted(counts)
    ]


def extract_words(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def run_spelling_variants(spark, occurrences, **options):
    return values(
        find_spelling_variants(
            create_df(spark, "word string, n string, form int", zip(occurrences)),
            **options
        )
    )


@given(
    st.sets(
        st.text("ab😀", max_size=4) | st.text("ab", min_size=15, max_size=17),
        min_size=1,
        max_size=40,
    )
)
def test_verified_trie_candidates_equal_pairs_at_edit_distance_one(vocabulary):
    vocabulary = sorted(vocabulary)
    vectors = frequency_vectors(
        pa.array(vocabulary), assign_letter_groups({"a": 2, "b": 1})
    ).to_numpy()
    left, right = np.hstack(list(FrequencyTrie(vectors).candidates(vectors)))
    is_match = Spellings.of(pa.array(vocabulary)).one_edit_apart(left, right)
    assert {
        frozenset((vocabulary[a], vocabulary[b]))
        for a, b in zip(left[is_match], right[is_match])
    } == {
        frozenset((word, other))
        for word in vocabulary
        for other in single_edits(word, "ab😀")
        if other in vocabulary
    }


def test_trie_search_allows_at_most_one_extra_and_one_missing_letter():
    vocabulary = ["bcd", "dcb", "abcd", "abd", "aabcd", "ab", "abcde", "abe"]
    vectors = frequency_vectors(
        pa.array(vocabulary), assign_letter_groups(Counter("abcde"))
    ).to_numpy()
    [(_, candidates)] = FrequencyTrie(vectors).candidates(vectors[:1])
    assert sorted(candidates) == [0, 1, 2, 3]


def test_forms_are_chosen_by_count_then_code_point_and_resolved_to_root(spark):
    chain = {
        "kalomi": 5,
        "kalomit": 25,
        "kalomits": 125,
        "calomits": 625,
        "calomitz": 3125,
    }
    counts = {
        **chain,
        "zanpid": 5,
        "zanpié": 25,
        "zanpiz": 25,
        "dornes": 6,
        "dornez": 29,
        "kalom": 9,
        "zanpis": 4,
    }
    assert run_spelling_variants(spark, [None, "", *Counter(counts).elements()]) == [
        ("calomits", "calomitz", "calomitz", 625, 2, 3125),
        ("calomitz", None, "calomitz", 3125, 1, None),
        ("dornes", None, "dornes", 6, 1, None),
        ("dornez", None, "dornez", 29, 1, None),
        ("kalomi", "kalomit", "calomitz", 5, 1, 25),
        ("kalomit", "kalomits", "calomitz", 25, 2, 125),
        ("kalomits", "calomits", "calomitz", 125, 2, 625),
        ("zanpid", "zanpiz", "zanpiz", 5, 2, 25),
        ("zanpiz", None, "zanpiz", 25, 2, None),
        ("zanpié", None, "zanpié", 25, 2, None),
    ]


@pytest.mark.parametrize("tile_words", [30, 400])
def test_no_missing_or_duplicate_pairs_across_branches_or_with_anagram_skew(
    spark, monkeypatch, tile_words
):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile_words)
    monkeypatch.setattr(spelling, "TILE_SEARCHERS", 4 * tile_words)
    rng = random.Random(11)
    vocabulary = [
        *(
            "".join(
                rng.choices("abcdé語😀", [9, 5, 3, 2, 1, 1, 1], k=rng.randint(2, 9))
            )
            for _ in range(1500)
        ),
        *map("".join, permutations("abcdé語")),
        *("a" * 1000 + suffix for suffix in ("", "a", "b", "ba")),
    ]
    occurrences = [word for word in vocabulary for _ in range(rng.choice([1, 1, 2, 9]))]
    assert run_spelling_variants(
        spark, occurrences, min_length=2, min_count=1
    ) == brute_force_variants(occurrences, 2, 1)


def test_letter_runs_are_maximal_and_lowercase_only_ascii(spark):
    texts = [*EDGE_CASE_TEXTS, "ÉCOLE d'Été, İstanbul Kelvin Ÿes 3×4 straße_x"]
    expected = sorted(
        (doc_id, run)
        for doc_id, text in enumerate(texts)
        for run in extract_words(text)
        if len(run) >= 2
    )
    assert (
        values(letter_runs(create_documents_df(spark, texts), min_length=2)) == expected
    )


def test_word_variants_job_matches_brute_force(spark, tables):
    texts = values(queries.Corpus(spark, tables)["documents"], "text")
    expected = brute_force_variants(
        run for text in texts for run in extract_words(text)
    )
    assert values(queries.word_variants(spark, tables)) == expected
    assert any(form for _, form, *_ in expected)

"""Find spelling variants in a corpus: pair words at edit distance 1 and map rare spellings to their common form.

Candidate pairs come from a frequency-vector trie over the whole vocabulary. The top levels of the trie are traversed
with joins: the words under one node at the split depth form a *branch*, and each word is routed to the few branches
its search can reach. The remaining traversal and the edit-distance check at the leaves run in one tile per branch.
Larger vocabularies use a greater split depth, and any branch that is still too large is split across several tiles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    select_exprs,
    explode_variants,
)
from walletlens.functions.sql import array, quote, struct
from walletlens.llm.batches import apply_in_slices, sanitize_text
from walletlens.llm.frequency_trie import (
    DIGIT_BITS,
    NUM_LETTER_GROUPS,
    FrequencyTrie,
    Spellings,
    frequency_vectors,
    assign_letter_groups,
)
from walletlens.llm.tiles import (
    assign_bipartite_tiles,
    partition_by_tile,
    iter_tile_batches,
)
from walletlens.session import materialize, spool

# Word characters after ASCII lowercasing: a-z and the accented Latin-1 letters.
LATIN_LETTERS = "a-zÀ-ÿ"

# Upper bounds on the average number of indexed words and query words per tile.
TILE_WORDS = 1 << 13
TILE_SEARCHERS = 1 << 13

# Maximum depth at which the trie is split. Each word is routed to at most 1 + depth * (depth + 1) / 2 branches.
MAX_SPLIT_DEPTH = 12

# Number of most frequent letters used to build the letter groups. Rarer letters are grouped by code point.
# The grouping does not affect the results.
_COUNTED_LETTERS = 4096

_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def letter_runs(
    documents: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    ``letters`` is the body of a regex character class. Null text yields no rows, and duplicate rows are not removed.
    """
    lowercased_df = documents.select(
        "doc_id",
        apply_in_slices(pc.ascii_lower, sanitize_text("text"), "string").alias("text"),
    )
    word_pattern = quote(f"[{letters}]{{{min_length},}}")
    return select_exprs(
        lowercased_df,
        "doc_id",
        word=f"explode(regexp_extract_all(text, {word_pattern}, 0))",
    )


def find_spelling_variants(
    uses: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5
) -> DataFrame:
    """Return one row per ``word`` that has at least ``min_length`` code points and at least ``min_count`` occurrences.

    ``n`` is the word's row count and ``n_near`` is its number of neighbours: qualifying words that differ by one
    inserted, deleted or substituted code point. ``form`` is the most frequent neighbour (ties are broken by code-point
    order), provided its count, ``form_n``, is at least ``dominance`` times ``n``. ``root`` is the last word in the
    chain of ``form`` links.

    Only the ``word`` column is read. Null words are ignored, and empty input produces an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be commoner than its variant, so dominance must exceed 1"
        )
    word_counts_df = aggregate(uses, ["make_valid_utf8(word) AS word"], n="count(*)")
    # Tie the length check to the count so it is evaluated once per distinct word, not pushed down to every occurrence.
    vocabulary_df = spool(
        word_counts_df.filter(
            f"IF(n >= {min_count}, length(word), NULL) >= {min_length}"
        )
    )

    pair_directions = [
        {"word": "word", "rival": struct(rarity="-other_n", word="other")},
        {"word": "other", "rival": struct(rarity="-n", word="word")},
    ]
    neighbours_df = aggregate(
        explode_variants(find_single_edit_pairs(vocabulary_df), [], pair_directions),
        ["word"],
        near="count(*)",
        best="min(rival)",
    )
    forms_df = select_exprs(
        vocabulary_df.join(neighbours_df, "word", "left"),
        "word",
        "n",
        n_near="coalesce(near, 0L)",
        form=f"IF(-best.rarity >= {dominance} * n, best.word, NULL)",
        form_n="IF(form IS NULL, NULL, -best.rarity)",
    )
    forms_df = spool(forms_df)
    with_roots_df = forms_df.join(_resolve_root_forms(forms_df), "word", "left")
    return select_exprs(
        with_roots_df,
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "n_near",
        "form_n",
    )


def find_single_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return each unordered pair of words at edit distance 1 as ``word``, ``n``, ``other`` and ``other_n``.

    The input words must be distinct. A word has at most as many neighbours as possible single edits, so the number of
    pairs scales with the vocabulary size.
    """
    letter_counts_df = aggregate(
        select_exprs(vocabulary, letter="explode(split(word, ''))"),
        ["letter"],
        uses="count(*)",
    )
    top_letters_df = (
        letter_counts_df.filter("letter != ''")
        .orderBy(desc("uses"), "letter")
        .limit(_COUNTED_LETTERS)
    )
    vectorize = partial(
        frequency_vectors, groups=assign_letter_groups(dict(top_letters_df.collect()))
    )
    words = spool(
        vocabulary.select(
            "word", "n", apply_in_slices(vectorize, col("word"), "long").alias("vector")
        )
    )

    depth = _choose_split_depth(words)
    words = add_columns(
        words,
        branch=_branch_prefix_expr(f"{depth}"),
        node="xxhash64(word)",
        block="node",
    )
    tiles_df = assign_bipartite_tiles(
        words.join(spool(_build_branch_routes(words, depth)), "branch"),
        "target",
        "host_parts",
        "guest_parts",
    )
    return partition_by_tile(tiles_df, ["word", "n", "vector", "is_host"]).mapInArrow(
        _search_tiles, _PAIR_SCHEMA
    )


def _branch_prefix_expr(depth: str) -> str:
    return f"shiftright(vector, {DIGIT_BITS} * ({NUM_LETTER_GROUPS} - {depth}))"


def _choose_split_depth(words: DataFrame) -> int:
    """Return the smallest depth at which most words are in branches that fit one tile, up to ``MAX_SPLIT_DEPTH``."""
    depths_df = add_columns(
        words.select("vector"), depth=f"explode(sequence(0, {MAX_SPLIT_DEPTH}))"
    )
    branch_sizes_df = aggregate(
        depths_df, ["depth", _branch_prefix_expr("depth")], size="count(*)"
    )
    fit_ratios_df = aggregate(
        branch_sizes_df,
        ["depth"],
        share=f"sum(IF(size <= {TILE_WORDS}, size, 0)) / sum(size)",
    )
    return (
        aggregate(
            fit_ratios_df.filter("share > 0.5"),
            depth=f"coalesce(min(depth), {MAX_SPLIT_DEPTH})",
        )
        .first()
        .depth
    )


def _build_branch_routes(words: DataFrame, depth: int) -> DataFrame:
    """Build the routing table from each ``branch`` to its reachable ``target`` branches.

    Words are indexed in their own branch's trie (hosts) and sent as queries to every reachable target (guests).
    """
    branch_sizes_df = materialize(aggregate(words, ["branch"], size="count(*)"))
    place_values = [1 << DIGIT_BITS * level for level in range(depth)]
    offsets = [
        0,
        *(
            increment - decrement
            for increment in place_values
            for decrement in [0, *place_values]
            if decrement < increment
        ),
    ]
    candidate_routes_df = add_columns(
        branch_sizes_df,
        target=f"explode({array(f'branch + {offset}L' for offset in offsets)})",
    )
    routes_df = candidate_routes_df.join(
        select_exprs(branch_sizes_df, target="branch", hosts="size"), "target"
    )
    return select_exprs(
        add_columns(routes_df, guests="sum(size) OVER (PARTITION BY target)"),
        "branch",
        "target",
        host_parts=f"ceil(hosts / {TILE_WORDS})",
        guest_parts=f"ceil(guests / {TILE_SEARCHERS})",
        is_host="explode(IF(branch = target, array(true, false), array(false)))",
    )


def _search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in iter_tile_batches(batches):
        is_host = tile["is_host"].to_numpy(zero_copy_only=False)
        vectors = tile["vector"].to_numpy()
        indexed_rows = np.flatnonzero(is_host)
        query_rows = np.flatnonzero(~is_host)
        spellings = Spellings.of(tile["word"])
        for query_indices, entry_indices in FrequencyTrie(
            vectors[indexed_rows]
        ).candidates(vectors[query_rows]):
            matches = spellings.one_edit_apart(
                query_rows[query_indices], indexed_rows[entry_indices]
            )
            left = tile.take(query_rows[query_indices[matches]])
            right = tile.take(indexed_rows[entry_indices[matches]])
            # Words in the same leaf match in both directions; keep one to deduplicate the pair.
            dedup_mask = pc.or_(
                pc.less(left["vector"], right["vector"]),
                pc.less(left["word"], right["word"]),
            )
            pairs = {
                "word": left["word"],
                "n": left["n"],
                "other": right["word"],
                "other_n": right["n"],
            }
            yield pa.record_batch(pairs).filter(dedup_mask)


def _resolve_root_forms(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Each iteration doubles the number of links followed. Chains are short because counts grow geometrically along them.
    """
    roots_df = select_exprs(words.filter("form IS NOT NULL"), "word", root="form")
    while True:
        next_hop_df = materialize(
            roots_df.join(
                select_exprs(roots_df, "word AS root", "root AS beyond"), "root", "left"
            )
        )
        roots_df = select_exprs(next_hop_df, "word", root="coalesce(beyond, root)")
        if next_hop_df.filter("beyond IS NOT NULL").isEmpty():
            return roots_df

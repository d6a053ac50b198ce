"""Entity linking: match each question to a client using only equi-joins, regardless of the number of clients."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from walletlens.functions.frames import (
    PREFILTER_SLOTS,
    aggregate,
    add_columns,
    top_n_per_group,
    skew_join_totals,
    prefilter,
    select_exprs,
    salted_join,
    union_all,
    explode_variants,
)
from walletlens.functions.sql import array, quote
from walletlens.functions.text import regex_literal
from walletlens.session import materialize, spool_with_metrics, run_concurrently

# Words too common in company names to identify a client.
NAME_STOP_WORDS = (
    "the",
    "group",
    "holdings",
    "plc",
    "capital",
    "corporation",
    "banking",
    "pharmacare",
    "ltd",
    "limited",
)

# A name is compared only where the text contains its anchor: a prefix of this length, or through the first space.
ANCHOR_LENGTH = 8
_NAME_ANCHOR = f"left(regexp_extract(term, '[^ ]* ?', 0), {ANCHOR_LENGTH})"

# Hash of the ``lowered`` column, used in place of the full text on the many rows derived from it.
TEXT_KEY = "unhex(sha2(lowered, 256)) AS text_key"


def generate_candidate_spans(positions: DataFrame, names: DataFrame) -> DataFrame:
    """Explode each position into the ``span`` lengths, up to ``room``, that a name with the same ``anchor`` may have.

    Avoids a shuffle by broadcasting a 64-bit mask of the spans modulo 64 for each of a fixed number of hash slots.
    There are no false negatives, and the few false positives are removed by the exact comparison downstream.
    """
    masks = broadcast(_build_span_masks(names))
    span_expr = _explode_set_bits("spans", "room")
    return select_exprs(
        add_columns(positions, _slot=_hash_slot_expr("anchor")).join(masks, "_slot"),
        *positions.columns,
        span=span_expr,
    )


def _hash_slot_expr(key: str) -> str:
    return f"pmod(hash({key}), {PREFILTER_SLOTS})"


def _build_span_masks(names: DataFrame) -> DataFrame:
    return aggregate(
        names,
        [f"{_hash_slot_expr('anchor')} AS _slot"],
        spans="bit_or(shiftleft(1L, span % 64))",
    )


def _vocabulary(texts: DataFrame) -> DataFrame:
    return select_exprs(texts, token="explode(split(lowered, ' '))").distinct()


def _explode_set_bits(mask: str, upper_bound: str) -> str:
    return (
        f"explode(filter(sequence(0, {upper_bound}), n -> bit_get({mask}, n % 64) = 1))"
    )


@dataclass(frozen=True)
class _Terms:
    """Index with one row per lowercase ``term`` (a full name or a distinctive word), plus name length statistics.

    A term shared by several names maps to the longest of them, so joins against the index never fan out.
    """

    rows: DataFrame
    most_characters: int
    most_tokens: int
    anchor_lengths: list[int]

    @classmethod
    def of(cls, clients: DataFrame) -> "_Terms":
        """Build the index from the ``entity_name`` values of ``clients``."""
        term_exprs = {
            "true": "array(name)",
            "false": f"array_except(split(name, {regex_literal(r'\s+')}), {array(map(quote, NAME_STOP_WORDS))})",
        }
        names = select_exprs(clients, "entity_name", name="lower(entity_name)")
        terms = explode_variants(
            names,
            names.columns,
            (
                {"is_whole": is_whole, "terms": expr}
                for is_whole, expr in term_exprs.items()
            ),
        )
        longest_name = "min_by(entity_name, struct(-length(entity_name), entity_name))"
        index_df, metrics = spool_with_metrics(
            aggregate(
                add_columns(terms, term="explode(terms)"),
                ["is_whole", "term"],
                entity_name=longest_name,
            ),
            most_characters="coalesce(max(length(term)), 0)",
            most_tokens="coalesce(max(size(split(term, ' '))), 0)",
            anchor_bits=f"coalesce(bit_or(shiftleft(int(is_whole), length({_NAME_ANCHOR}))), 0)",
        )
        anchor_lengths = [
            length
            for length in range(ANCHOR_LENGTH + 1)
            if metrics["anchor_bits"] >> length & 1
        ]
        return cls(
            index_df, metrics["most_characters"], metrics["most_tokens"], anchor_lengths
        )


class NameIndex:
    """Reusable index for linking questions to the names in ``clients``, falling back to ``otherwise`` if it has none.

    A name may occur anywhere in a text, even inside a word, but texts are probed only once per space-delimited
    *token*. A name's anchor ends at its first space, so the offsets within a token at which a name may start depend
    only on that token, and are computed once per distinct token.
    """

    def __init__(self, clients: DataFrame, otherwise: DataFrame | None = None) -> None:
        self._clients = clients
        self._otherwise = otherwise

    @cached_property
    def _terms(self) -> _Terms:
        terms = _Terms.of(self._clients)
        return (
            terms
            if terms.anchor_lengths or self._otherwise is None
            else _Terms.of(self._otherwise)
        )

    def link(self, questions: DataFrame) -> DataFrame:
        """Add ``entity_name``: the longest name matched in the text, in full or by a distinctive word, or null.

        Each distinct text is linked once, and only the terms that pass the index prefilter are shuffled.
        """
        keyed_questions = select_exprs(
            add_columns(questions, lowered="lower(text)"), "*", TEXT_KEY
        )

        def prepare_texts() -> tuple[DataFrame, DataFrame]:
            distinct_texts = materialize(
                aggregate(keyed_questions, ["text_key", "lowered"], askers="count(*)")
            )
            return distinct_texts, materialize(_vocabulary(distinct_texts))

        (texts, vocabulary), index = run_concurrently(
            questions.sparkSession, prepare_texts, lambda: self._terms.rows
        )
        terms = prefilter(
            union_all([self._words(texts), self.stretches(texts, vocabulary)]),
            index,
            "term",
        )
        mentions = salted_join(terms, index, ["is_whole", "term"], spread_by="text_key")

        candidates = union_all(
            [
                select_exprs(mentions, "text_key", "askers", "entity_name"),
                texts.drop("lowered"),
            ]
        )
        best_matches = materialize(
            top_n_per_group(
                candidates,
                ["text_key"],
                "length(entity_name) DESC NULLS LAST, entity_name",
            )
        )
        linked = skew_join_totals(
            keyed_questions, best_matches, ["text_key"], "askers", how="left"
        )
        return select_exprs(linked, *questions.columns, "entity_name")

    def stretches(
        self, texts: DataFrame, vocabulary: DataFrame | None = None
    ) -> DataFrame:
        """Return as ``term`` the substrings of each ``lowered`` text that may match a name by anchor and length."""
        masks = self._token_masks(
            _vocabulary(texts) if vocabulary is None else vocabulary
        )
        tokenized = add_columns(texts, tokens="split(lowered, ' ')")
        tokens = add_columns(
            select_exprs(tokenized, "*", "posexplode(tokens) AS (earlier, token)"),
            _slot=_hash_slot_expr("token"),
        )
        starts = add_columns(
            tokens.join(broadcast(masks), "_slot"),
            onward=f"array_join(slice(tokens, earlier + 1, {self._terms.most_tokens}), ' ')",
            skipped=_explode_set_bits("starts", "length(token)"),
        )
        max_span = f"least(length(onward) - skipped, {self._terms.most_characters})"
        spans = add_columns(starts, span=_explode_set_bits("spans", max_span))
        return select_exprs(
            spans,
            "text_key",
            "askers",
            is_whole="true",
            term="substring(onward, skipped + 1, span)",
        )

    def _token_masks(self, vocabulary: DataFrame) -> DataFrame:
        """Build bitmasks (modulo 64) of anchor offsets (``starts``) and name lengths (``spans``) per token hash slot."""
        ngrams_expr = f"regexp_extract_all(token || ' ', {regex_literal(f'(?s)(?=(.{{1,{ANCHOR_LENGTH}}})).')})"
        ngrams = select_exprs(
            vocabulary, "token", f"posexplode({ngrams_expr}) AS (skipped, ahead)"
        )
        slots = array(
            _hash_slot_expr(f"left(ahead, {length})")
            for length in self._terms.anchor_lengths or [ANCHOR_LENGTH]
        )
        names = select_exprs(
            self._terms.rows.filter("is_whole"),
            anchor=_NAME_ANCHOR,
            span="length(term)",
        )
        anchor_matches = add_columns(ngrams, _slot=f"explode({slots})").join(
            broadcast(_build_span_masks(names)), "_slot"
        )
        mask_aggs = {
            "starts": "bit_or(shiftleft(1L, skipped % 64))",
            "spans": "bit_or(spans)",
        }
        return aggregate(
            anchor_matches.drop("_slot"),
            [f"{_hash_slot_expr('token')} AS _slot"],
            **mask_aggs,
        )

    def _words(self, texts: DataFrame) -> DataFrame:
        distinct_words = "array_distinct(regexp_extract_all(lowered, '[a-z]+', 0))"
        return select_exprs(
            texts,
            "text_key",
            "askers",
            is_whole="false",
            term=f"explode({distinct_words})",
        )

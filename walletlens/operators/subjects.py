"""Extract clients (with fuzzy matching), sectors, themes and unresolved words from open-ended questions.

Texts and words are deduplicated so that each is processed once, using equi-joins that never fan out.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from walletlens.functions.counts import NUMBER_WORDS
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    skew_join_totals,
    prefilter,
    select_exprs,
    salted_join,
    union_all,
)
from walletlens.functions.sql import array, case_when, quote, struct
from walletlens.functions.text import matches_any, regex_literal
from walletlens.operators.linking import TEXT_KEY, generate_candidate_spans
from walletlens.session import materialize, materialize_all

# Lower-case pattern for each theme, in priority order: the first matching theme is used.
THEME_PATTERNS = {
    "data_gaps": r"data gap|missing|blind spot",
    "reliability": r"reliab|trust|confiden|literal|benchmark",
    "anomalies": r"anomal|issue|flag|weird|wrong|surpris",
    "priorities": r"priorit|opportunit|lead with|pitch|recommend|which pillar",
}
DEFAULT_THEME = "overview"

# Words treated as industry names even if they are also stop words.
INDUSTRY_WORDS = (
    "consumer",
    "industrials",
    "pharma",
    "insurance",
    "mining",
    "estate",
    "tech",
    "telecoms",
)

# Keep only the min and max client that a word matches: the match is unique exactly when they are equal.
_MATCHED_CLIENT_AGGS = {
    "first_client": "min(first_client)",
    "last_client": "max(last_client)",
}


@dataclass(frozen=True)
class ParsedQuestions:
    """The subjects and unresolved words of a set of questions.

    ``questions`` has one row per question, with its ``theme``, subjects (``about``), unresolved words (``doubts``)
    and ``declined`` flag. ``candidates`` has one row per ambiguous ``word`` and ``candidate`` client.
    """

    questions: DataFrame
    candidates: DataFrame

    def subjects(self) -> DataFrame:
        """Return one row per question, ``scope`` and ``subject``."""
        return select_exprs(self.questions, "*", "inline(about)").drop(
            "about", "doubts"
        )

    def doubts(self, word_details: DataFrame) -> DataFrame:
        """Return one row per question, ``word`` and ``reason``, joining ambiguous words to ``word_details``."""
        rows = select_exprs(self.questions, "*", "inline(doubts)").drop(
            "about", "doubts", "text"
        )
        is_ambiguous = "reason = 'ambiguous_client'"
        ambiguous_rows = salted_join(
            rows.filter(is_ambiguous), word_details, ["word"], spread_by="question_id"
        )
        return union_all([rows.filter(f"NOT {is_ambiguous}"), ambiguous_rows])


def extract_question_subjects(
    questions: DataFrame, subjects: DataFrame, everyday_words: DataFrame
) -> DataFrame:
    """Append ``scope``, ``subject`` and ``theme``, with one row for each of the ``subjects`` a question mentions.

    A client or sector matches on its full name as a phrase. A client also matches on a word unique to its name or, if
    no client name contains the word, on one within a single edit of such a unique word. Stop words (``everyday_words``)
    are excluded from word matching on both sides. A question with no match gets one row, with scope ``portfolio`` if
    it has a theme or mentions the portfolio, and ``none`` otherwise.
    """
    texts = _QuestionTexts(questions, subjects, everyday_words)
    return select_exprs(
        texts.per_question(texts.described),
        *questions.columns,
        "inline(about)",
        "theme",
    )


def parse_questions(
    questions: DataFrame,
    subjects: DataFrame,
    everyday_words: DataFrame,
    industry_words: Sequence[str] = INDUSTRY_WORDS,
) -> ParsedQuestions:
    """Extract subjects as ``extract_question_subjects`` does, along with each question's unresolved words.

    A word is unresolved if it is in none of the question's subject names and matches none of its clients. Number words
    and stop words are ignored unless they are ``industry_words``. The reason is ``unknown_sector`` for industry words,
    ``ambiguous_client`` for words matching several clients, and ``unknown_word`` otherwise. A question with scope
    ``none`` and no unresolved words gets a single ``no_subject`` entry in ``doubts``. A question with any ``doubts``
    is declined unless it mentions a client or a sector.
    """
    texts = _QuestionTexts(questions, subjects, everyday_words)
    annotated_texts, candidates = materialize_all(texts.described, texts.candidates())

    industry_array = f"CAST({array(quote(word.lower()) for word in industry_words)} AS array<string>)"
    number_array = f"array_except({array(map(quote, NUMBER_WORDS))}, {industry_array})"
    subject_words = _words("lower(concat_ws(' ', about.subject))")
    remaining_words = select_exprs(
        annotated_texts,
        "text_key",
        word=f"explode(array_except(words, concat({subject_words}, {number_array})))",
    )
    is_industry = f"array_contains({industry_array}, word)"
    # A word that matches exactly one client has already been resolved to that subject.
    reason_cases = {
        "first_client = last_client": "NULL",
        is_industry: "'unknown_sector'",
        "first_client IS NULL": "'unknown_word'",
    }
    keywords = (
        remaining_words.select("word")
        .distinct()
        .join(everyday_words.filter(f"NOT {is_industry}"), "word", "anti")
    )
    classified_words = select_exprs(
        keywords.join(texts.fits, "word", "left"),
        "word",
        reason=case_when(reason_cases, "'ambiguous_client'"),
    )
    flagged_words = materialize(classified_words.filter("reason IS NOT NULL"))
    occurrences = materialize(
        salted_join(
            prefilter(remaining_words, flagged_words, "word"),
            flagged_words,
            ["word"],
            spread_by="text_key",
        )
    )

    clients = select_exprs(
        annotated_texts,
        "text_key",
        candidate="explode(filter(about, it -> it.scope = 'client').subject)",
    )
    with_clients = prefilter(occurrences, candidates, "word").join(clients, "text_key")
    disambiguated = salted_join(
        with_clients, candidates, ["word", "candidate"], spread_by="text_key"
    )
    unresolved = occurrences.join(disambiguated, ["text_key", "word"], "anti")
    unresolved_by_text = aggregate(
        unresolved, ["text_key"], unresolved="collect_list(struct(word, reason))"
    )
    no_subject = struct(word="string(NULL)", reason="'no_subject'")
    parsed_texts = add_columns(
        annotated_texts.join(unresolved_by_text, "text_key", "left"),
        doubts=f"coalesce(unresolved, IF(about[0].scope = 'none', array({no_subject}), array()))",
        declined="size(doubts) > 0 AND about[0].subject IS NULL",
    )
    parsed_questions = select_exprs(
        texts.per_question(parsed_texts),
        *questions.columns,
        "theme",
        "about",
        "doubts",
        "declined",
    )
    return ParsedQuestions(materialize(parsed_questions), candidates)


class _QuestionTexts:
    """Deduplicated question texts, with a word-to-client lookup (``fits``) of exact and fuzzy matches."""

    def __init__(
        self, questions: DataFrame, subjects: DataFrame, everyday_words: DataFrame
    ) -> None:
        self._keyed = select_exprs(
            add_columns(questions, lowered="lower(coalesce(text, ''))"), "*", TEXT_KEY
        )
        self._texts, self._known = materialize_all(
            add_columns(
                aggregate(self._keyed, ["text_key", "lowered"], askers="count(*)"),
                words=_words("lowered"),
            ),
            add_columns(subjects.distinct(), words=_words("lower(subject)")).filter(
                "size(words) > 0"
            ),
        )
        clients = self._known.filter("scope = 'client'")
        self._owned = select_exprs(
            clients,
            first_client="subject",
            last_client="subject",
            word="explode(words)",
        )
        self._used = select_exprs(
            self._texts, "text_key", word="explode(array_distinct(words))"
        )
        self._owners, self._vocabulary = materialize_all(
            aggregate(self._owned, ["word"], **_MATCHED_CLIENT_AGGS).join(
                everyday_words, "word", "anti"
            ),
            self._used.select("word").distinct().join(everyday_words, "word", "anti"),
        )
        max_word_length = (
            aggregate(self._owners, longest="coalesce(max(length(word)), 0)")
            .first()
            .longest
        )
        self._unknown = self._vocabulary.filter(
            f"length(word) <= {max_word_length + 1}"
        ).join(self._owners, "word", "anti")
        clients_by_pattern = aggregate(
            _explode_wildcard_patterns(self._owners),
            ["pattern"],
            **_MATCHED_CLIENT_AGGS,
        )
        fuzzy_matches = aggregate(
            _explode_wildcard_patterns(self._unknown).join(
                clients_by_pattern, "pattern"
            ),
            ["word"],
            **_MATCHED_CLIENT_AGGS,
        )
        self.fits = materialize(union_all([self._owners, fuzzy_matches]))

    @property
    def described(self) -> DataFrame:
        """One row per distinct text, with its ``words``, ``theme`` and matched subjects (``about``)."""
        unique_matches = select_exprs(
            self.fits.filter("first_client = last_client"),
            "word",
            "first_client AS subject",
        )
        word_matches = salted_join(
            prefilter(self._used, unique_matches, "word"),
            unique_matches,
            ["word"],
            spread_by="text_key",
        )
        mentions = union_all(
            [
                _match_by_phrase(self._texts, self._known),
                add_columns(word_matches, scope="'client'"),
            ]
        )
        # Each collected set is bounded by the subjects mentioned in a single text.
        subjects_by_text = aggregate(
            mentions, ["text_key"], named="collect_set(struct(scope, subject))"
        )

        theme_cases = {
            matches_any("lowered", pattern): quote(theme)
            for theme, pattern in THEME_PATTERNS.items()
        }
        fallback_scope = f"if(theme = {quote(DEFAULT_THEME)} AND NOT contains(lowered, 'portfolio'), 'none', 'portfolio')"
        return select_exprs(
            self._texts.join(subjects_by_text, "text_key", "left"),
            "text_key",
            "askers",
            "words",
            theme=case_when(theme_cases, otherwise=quote(DEFAULT_THEME)),
            about=f"coalesce(named, array({struct(scope=fallback_scope, subject='string(NULL)')}))",
        )

    def candidates(self) -> DataFrame:
        """Return one row per ambiguous ``word`` in the texts and ``candidate`` client that it matches."""
        ambiguous = self.fits.filter("first_client != last_client")
        exact_matches = self._vocabulary.join(
            self._owners.filter("first_client != last_client"), "word", "semi"
        )
        client_patterns = select_exprs(
            _explode_wildcard_patterns(self._owners), "pattern", meant="word"
        )
        fuzzy_matches = _explode_wildcard_patterns(
            self._unknown.join(ambiguous, "word", "semi")
        ).join(client_patterns, "pattern")
        word_matches = union_all(
            [
                add_columns(exact_matches, meant="word"),
                fuzzy_matches.select("word", "meant"),
            ]
        ).distinct()
        client_words = select_exprs(self._owned, meant="word", candidate="first_client")
        return (
            salted_join(client_words, word_matches, ["meant"], spread_by="candidate")
            .select("word", "candidate")
            .distinct()
        )

    def per_question(self, text_results: DataFrame) -> DataFrame:
        """Join per-text results back to the original questions on ``text_key``."""
        return skew_join_totals(
            self._keyed, materialize(text_results.drop("words")), ["text_key"], "askers"
        )


def _words(text: str) -> str:
    return f"regexp_extract_all({text}, {regex_literal(r'\p{L}+')}, 0)"


def _match_by_phrase(texts: DataFrame, subjects: DataFrame) -> DataFrame:
    phrases = select_exprs(
        subjects,
        "scope",
        "subject",
        anchor="words[0]",
        span="size(words)",
        phrase="array_join(words, ' ')",
    )
    max_span = aggregate(phrases, longest="coalesce(max(span), 0)").first().longest
    positions = texts.selectExpr(
        "text_key", "words", "posexplode(words) AS (skipped, anchor)"
    )
    spans = generate_candidate_spans(
        add_columns(positions, room=f"least(size(words) - skipped, {max_span})"),
        phrases,
    )
    ngrams = select_exprs(
        spans, "text_key", phrase="array_join(slice(words, skipped + 1, span), ' ')"
    )
    return salted_join(
        prefilter(ngrams, phrases, "phrase"), phrases, ["phrase"], spread_by="text_key"
    )


def _explode_wildcard_patterns(words: DataFrame) -> DataFrame:
    """Explode each word to one row per hashed ``pattern``, formed by replacing a letter with a wildcard or inserting one.

    Two different words share a pattern exactly when their Levenshtein distance is 1.
    """
    positions = add_columns(words, kept="explode(sequence(0, length(word)))")
    patterns = (
        f"xxhash64(left(word, kept) || '*' || substring(word, kept + {offset}))"
        for offset in (1, 2)
    )
    return add_columns(positions, pattern=f"explode(array({', '.join(patterns)}))")

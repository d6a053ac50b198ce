"""Rule-based intent classification for bankers' questions."""

from pyspark.sql import DataFrame

from walletlens.functions.frames import add_columns
from walletlens.functions.sql import case_when, quote
from walletlens.functions.text import extract_first_group, matches_any, strip

# Regex patterns for each intent, matched against the lowercased question text.
HELP_PATTERN = (
    r"^help$|help me|what can (you|i)|what (should|could) i ask|how do(es)? (this|you) work"
    r"|what (questions|things) can (you|i)|capabilit"
)
TOP_PATTERN = r"top"
TOP_SUBJECT_PATTERN = r"opportunit|gap|priorit"
LARGEST_GAP_PATTERN = r"(biggest|largest) gap"
TOP_COUNT_PATTERN = r"top\s*([0-9]+)"
CLIENT_INTENT_PATTERNS = {
    "prediction": r"\bml\b|machine learning|elastic ?net|model predict|predict.*(wallet|share|gap)",
    "reliability": r"reliab|trust|confiden|literal|benchmark",
    "explain": r"why.*(so large|so big|so high|large gap|huge)",
    "anomalies": r"anomal|issue|flag|weird|wrong",
    "recommend": r"lead with|pitch|recommend|prioriti[sz]e|which pillar",
}

DEFAULT_TOP_COUNT = 5
_MAX_INT = 2**31 - 1


def label_intents(linked_questions: DataFrame) -> DataFrame:
    """Add ``intent``, from the first matching rule, and ``top_n``, the number of results requested."""

    def text_matches(pattern: str) -> str:
        return matches_any("wording", pattern)

    rules = {
        f"entity_name IS NULL AND {text_matches(HELP_PATTERN)}": "'help'",
        f"({text_matches(TOP_PATTERN)} AND {text_matches(TOP_SUBJECT_PATTERN)}) OR {text_matches(LARGEST_GAP_PATTERN)}": "'top'",
        "entity_name IS NULL": "'unmatched'",
        **{
            text_matches(pattern): quote(intent)
            for intent, pattern in CLIENT_INTENT_PATTERNS.items()
        },
    }
    requested_count = f"coalesce(try_cast({extract_first_group('wording', TOP_COUNT_PATTERN)} AS double), {DEFAULT_TOP_COUNT})"
    return add_columns(
        linked_questions,
        wording=strip("lower(coalesce(text, ''))"),
        intent=case_when(rules, otherwise="'summary'"),
        top_n=f"if(intent = 'top', int(least({requested_count}, {_MAX_INT})), NULL)",
    ).drop("wording")

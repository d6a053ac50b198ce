"""Filter reports to the pages containing the wallet model's input figures and assemble those pages into excerpts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    prefilter,
    select_exprs,
    salted_join,
)
from walletlens.functions.sql import case_when, quote
from walletlens.functions.text import concat_non_null, matches_any, sentence, strip
from walletlens.session import materialize

# Patterns that identify a page as part of the financial statements rather than the commentary.
FINANCIAL_MARKERS = (
    "r['’]?000",
    "r million",
    r"rm\b",
    "note [0-9]",
    "notes to the",
    "for the year ended",
    "consolidated statement",
)

type Topics = Mapping[str, Sequence[str]]

# Patterns that identify the pages covering each topic.
TOPICS: Topics = {
    "revenue_cos_opex": (
        "cost of sales",
        "revenue from contracts with customers",
        "disaggregation of revenue",
        "revenue by category",
    ),
    "receivables_payables": ("trade (and other )?(receivables|payables)",),
    "inventory_working_capital": (
        "inventories",
        "net working capital",
        "movement in working capital",
    ),
    "trade_imports_exports": (
        "letters? of credit",
        "documentary credit",
        "trade finance facilit",
        "import duties",
        "export sales",
    ),
    "geographic_foreign_revenue": (
        "geographical segment",
        "revenue by (geography|region|geographic)",
        "segment(al)? information",
    ),
    "fx_exposure": (
        "foreign currency (risk|translation)",
        "currency risk management",
        "sensitivity to foreign currency",
        "foreign exchange (gain|loss)",
        "net foreign exchange",
    ),
}

# A document with fewer relevant pages is probably a presentation that the patterns miss, so all its pages are kept.
FULL_DUMP_THRESHOLD = 15

_PAGE_KEY = ("doc_path", "page_no")


def _with_topic_bitmask(
    pages: DataFrame, topics: Topics, markers: Sequence[str]
) -> DataFrame:
    """Add ``bits``, a map-side bitmask with one bit per topic in alphabetical order, or 0 if no marker matches."""
    bit_exprs = (
        f"if({matches_any('lowered', *topics[name])}, {1 << bit}L, 0L)"
        for bit, name in enumerate(sorted(topics))
    )
    return add_columns(
        pages,
        lowered="lower(text)",
        bits=f"if({matches_any('lowered', *markers)}, {' + '.join(bit_exprs)}, 0L)",
    )


def _topic_names_expr(topics: Topics) -> str:
    name_exprs = (
        f"if(bit_get(bits, {bit}) = 1, {quote(name)}, NULL)"
        for bit, name in enumerate(sorted(topics))
    )
    return concat_non_null(", ", *name_exprs)


def tag_pages(
    pages: DataFrame,
    topics: Topics = TOPICS,
    markers: Sequence[str] = FINANCIAL_MARKERS,
) -> DataFrame:
    """Return the distinct pages that match both a marker and a topic, with their ``topics`` in alphabetical order."""
    distinct_pages = aggregate(
        _with_topic_bitmask(pages, topics, markers), _PAGE_KEY, bits="max(bits)"
    )
    return select_exprs(
        distinct_pages.filter("bits > 0"), *_PAGE_KEY, topics=_topic_names_expr(topics)
    )


def filter_relevant_pages(
    pages: DataFrame,
    full_dump_below: int = FULL_DUMP_THRESHOLD,
    topics: Topics = TOPICS,
    markers: Sequence[str] = FINANCIAL_MARKERS,
) -> DataFrame:
    """Keep the pages that match a topic, plus adjacent pages because tables can span page breaks.

    Documents with fewer than ``full_dump_below`` relevant pages are kept in full. Each match is exploded to its
    adjacent page numbers and then aggregated by page, so no task has to hold a whole document.
    """
    page_offsets = "if(bits > 0, array(-1L, 0L, 1L), array(0L))"
    page_flags = aggregate(
        add_columns(
            _with_topic_bitmask(pages, topics, markers), step=f"explode({page_offsets})"
        ),
        ["doc_path", "page_no + step AS marked_page"],
        is_present="bool_or(step = 0)",
        is_relevant="bool_or(bits > 0)",
        bits="max(if(step = 0, bits, 0L))",
    )
    existing_pages = materialize(page_flags.filter("is_present"))
    relevant_counts = aggregate(
        existing_pages, ["doc_path"], relevant_pages="count_if(is_relevant)"
    )
    pages_with_counts = salted_join(
        add_columns(existing_pages, page_no="int(marked_page)"),
        relevant_counts,
        ["doc_path"],
        spread_by="page_no",
    )
    return _select_pages_by_role(pages_with_counts, full_dump_below, topics)


def excerpt_pages(
    pages: DataFrame, documents: DataFrame, full_dump_below: int
) -> DataFrame:
    """Return the rows of ``filter_relevant_pages`` for ``documents``, with their ``text``, partitioned by document.

    An excerpt needs all of its document's pages in one partition. That is the only shuffle of the pages: deduplication,
    adjacency and counts all reuse it. Most pages of other documents are filtered out before the shuffle.
    """
    document_pages = (
        prefilter(pages, documents, "doc_path")
        .repartition("doc_path")
        .join(documents, "doc_path", "semi")
    )
    adjacent_window = "PARTITION BY doc_path ORDER BY bigint(page_no) RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    tagged_pages = _with_topic_bitmask(
        document_pages.distinct(), TOPICS, FINANCIAL_MARKERS
    )
    flagged_pages = add_columns(
        tagged_pages, is_relevant=f"max(bits) OVER ({adjacent_window}) > 0"
    )
    pages_with_counts = add_columns(
        flagged_pages,
        relevant_pages="count_if(is_relevant) OVER (PARTITION BY doc_path)",
    )
    return _select_pages_by_role(pages_with_counts, full_dump_below, TOPICS, "text")


def _select_pages_by_role(
    pages_with_counts: DataFrame,
    full_dump_below: int,
    topics: Topics,
    *extra_columns: str,
) -> DataFrame:
    role_cases = {
        f"relevant_pages < {full_dump_below}": "'full_dump'",
        "bits > 0": "'matched'",
        "is_relevant": "'context'",
    }
    label_exprs = (
        f"{case_when(role_cases)} AS page_role",
        f"{_topic_names_expr(topics)} AS topics",
    )
    return select_exprs(
        pages_with_counts, *_PAGE_KEY, *label_exprs, "relevant_pages", *extra_columns
    ).filter("page_role IS NOT NULL")


def assemble_excerpts(documents: DataFrame, selected_pages: DataFrame) -> DataFrame:
    """Add each document's relevant page count and ``excerpt_body``, its labelled pages concatenated in page order."""
    label = "if(page_role = 'full_dump', 'full dump', concat('matched: ', coalesce(topics, 'context')))"
    formatted_page = sentence(
        "--- PAGE {page_no} ({label}) ---\n{text}\n\n",
        label=label,
        text=strip("coalesce(text, '')"),
    )
    excerpt_bodies = aggregate(
        add_columns(selected_pages, piece=formatted_page),
        ["doc_path"],
        excerpt_pages="max(relevant_pages)",
        excerpt_body="array_join(sort_array(collect_list(struct(page_no, piece))).piece, '')",
    )
    return documents.join(excerpt_bodies, "doc_path", "left").fillna(
        {"excerpt_pages": 0, "excerpt_body": ""}
    )


def build_current_excerpts(selection: DataFrame, pages: DataFrame) -> DataFrame:
    """Build one excerpt for each company's selected current report, with the full dump fallback disabled."""
    documents = selection.filter("target_year IS NULL")
    return select_exprs(
        assemble_excerpts(
            documents, excerpt_pages(pages, documents, full_dump_below=0)
        ),
        "folder",
        "chosen_file",
        "method",
        "year_detected",
        "flag",
        "concat(replace(folder, ' ', '_'), '_excerpt.txt') AS excerpt_file",
        "excerpt_pages",
        excerpt=_excerpt_with_header_expr("Source: {chosen_file}"),
    )


def build_yearly_excerpts(
    folders: DataFrame, pages: DataFrame, full_dump_below: int = FULL_DUMP_THRESHOLD
) -> DataFrame:
    """Build one excerpt for each canonicalized yearly folder that maps to a known company."""
    documents = folders.filter("canonical IS NOT NULL")
    return select_exprs(
        assemble_excerpts(documents, excerpt_pages(pages, documents, full_dump_below)),
        "target_year",
        "folder",
        "canonical",
        "chosen_file",
        "flag",
        "concat(replace(canonical, ' ', '_'), '_', string(target_year), '_excerpt.txt') AS excerpt_file",
        "excerpt_pages",
        f"excerpt_pages < {full_dump_below} AS full_dump",
        "excerpt_body",
        excerpt=_excerpt_with_header_expr(
            "Source: {chosen_file}\nTarget fiscal year: {target_year}"
        ),
    )


def _excerpt_with_header_expr(source_template: str) -> str:
    lines = (
        source_template,
        "Total relevant pages extracted: {excerpt_pages}",
        "=" * 80,
        "",
        "{excerpt_body}",
    )
    return sentence("\n".join(lines))

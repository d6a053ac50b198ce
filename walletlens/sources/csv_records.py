"""Split CSV files with multiline quoted fields into records, without reading any file sequentially from its start.

Files are read as lines, which Spark can split freely. Nearly every line is *plain*: its quote and comma counts indicate
a complete record, and it is never shuffled. A first scan isolates the remaining lines and tracks the quote state
(whether a quoted field is open), first within each split and then across splits.

A quote only opens a field at the start of that field, so the one in ``5" pipe`` is a literal character. So is an
opening quote with no closing quote at the end of a field. Neither affects any other line.

A plain line can still be part of a multiline record, such as a row pasted into a memo. This leaves a gap in the
record's line numbers (``has_hole``), and only the splits that the record overlaps are then tracked line by line.

Broadcast DataFrames have at most one row per input split, and the Spark driver already holds the list of splits.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode_outer, expr

from walletlens.functions.frames import (
    aggregate,
    add_columns,
    prefilter,
    select_exprs,
    union_all,
)
from walletlens.functions.sql import quote
from walletlens.session import materialize, materialize_with_metrics, spool
from walletlens.sources.splits import (
    FILE_WINDOW,
    SPLIT_WINDOW,
    SPLIT_KEY,
    MalformedFileError,
    Paths,
    preceding_agg,
    count_occurrences,
    read_pieces,
    running_agg,
    preceding_sum,
)

log = logging.getLogger(__name__)

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_COMPLETE_FIELDS_PATTERN = rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+'
_UNCLOSED_FIELD_PATTERN = rf'{_COMPLETE_FIELDS_PATTERN}"{_QUOTED_TEXT_PATTERN}\z'

# A line that starts a record may open a quoted field. A line that starts inside one may stay in it, or close it and
# possibly open another. If it does neither, the opening quote was a literal and the line starts a new record.
_OPENS_QUOTE_PATTERN = quote(rf"\A{_UNCLOSED_FIELD_PATTERN}")
_STAYS_IN_QUOTE_PATTERN = quote(rf"\A{_QUOTED_TEXT_PATTERN}\z")
_CLOSES_QUOTE_PATTERN = quote(rf'\A{_QUOTED_TEXT_PATTERN}"(?:,|\r?\z)')
_REOPENS_QUOTE_PATTERN = quote(rf'\A{_QUOTED_TEXT_PATTERN}",{_UNCLOSED_FIELD_PATTERN}')
_STRAY_QUOTE_PATTERN = quote(
    rf'\A({_COMPLETE_FIELDS_PATTERN})"(?={_QUOTED_TEXT_PATTERN}\z)([^,\r]*+)'
)
_STRAY_QUOTE_REPLACEMENT = quote('$1"""$2"')

_NEEDS_QUOTE_TRACKING_EXPR = (
    f"NOT is_plain OR (contains(text, '\"') AND text RLIKE {_OPENS_QUOTE_PATTERN})"
)
_STRIP_TRAILING_CR_EXPR = (
    "IF(endswith(text, '\r'), trim(TRAILING '\r' FROM text), text)"
)

_INITIAL_QUOTE_STATES = ("outside", "inside")
_IS_SINGLE_PLAIN_LINE_EXPR = (
    "(size(lines) = 1 AND plain_lines = 1 AND NOT never_closed)"
)


def split_records(
    spark: SparkSession, path: Paths, header: str, fields: int
) -> DataFrame:
    """Return each record's ``file`` and ``record`` text, for files with the given ``header`` and ``fields`` count."""
    lines = _read_lines(spark, path, header, fields)
    records, metrics, _ = _assemble_multiline_records(
        path, lines, _NEEDS_QUOTE_TRACKING_EXPR
    )

    plain = lines.filter("is_plain").select("file", "text")
    assembled = records.filter(f"NOT {_IS_SINGLE_PLAIN_LINE_EXPR}")
    if metrics["absorbed_lines"]:
        # Split boundaries can differ between scans, so match lines embedded in other records by text, not position.
        embedded_lines = (
            select_exprs(assembled, "file", "inline(lines)")
            .filter("is_plain")
            .select("file", "text")
        )
        candidates = prefilter(plain, embedded_lines, "text")
        plain = union_all(
            [
                prefilter(plain, embedded_lines, "text", how="anti"),
                candidates.exceptAll(embedded_lines),
            ]
        )
    return _to_records(union_all([plain, _texts(assembled).select("file", "text")]))


def read_numbered_records(
    spark: SparkSession,
    path: Paths,
    header: str,
    fields: int,
    among: DataFrame | None = None,
) -> DataFrame:
    """Like ``split_records``, but add each record's starting ``line`` number. Every returned line is shuffled.

    ``among`` is an optional DataFrame of ``record`` texts to prefilter on. All their occurrences are returned, possibly
    with a few other records.
    """
    lines = _read_lines(spark, path, header, fields)
    track_condition = "true"
    if among is not None:
        lines = prefilter(
            lines,
            select_exprs(among, text="record"),
            _STRIP_TRAILING_CR_EXPR,
            how="left",
        )
        track_condition = f"_slot IS NOT NULL OR {_NEEDS_QUOTE_TRACKING_EXPR}"
    return _to_records(
        _texts(_assemble_multiline_records(path, lines, track_condition)[0])
    )


def separate_suspect_records(
    spark: SparkSession,
    path: Paths,
    header: str,
    fields: int,
    reading: Column,
    is_suspect: str,
) -> tuple[DataFrame, DataFrame]:
    """Separate the records into plain and suspect DataFrames, in a single scan unless a record has a line gap.

    ``reading`` is evaluated on the ``record`` text of every line, so it must never fail. The first DataFrame has the
    ``file`` and ``reading`` of lines that are complete records and for which the SQL predicate ``is_suspect`` is false.
    The second has all other records, in the format of ``read_numbered_records``.
    """

    def spool_lines(flagged_lines: DataFrame) -> DataFrame:
        return spool(
            flagged_lines.withColumn("text", expr("IF(is_followed, text, NULL)"))
        )

    lines = add_columns(
        _read_lines(spark, path, header, fields), record=_STRIP_TRAILING_CR_EXPR
    )
    parsed = lines.withColumn("reading", explode_outer(array(reading))).drop("record")
    records, _, spooled = _assemble_multiline_records(
        path, parsed, f"{is_suspect} OR {_NEEDS_QUOTE_TRACKING_EXPR}", spool_lines
    )
    return spooled.filter("NOT is_followed").select("file", "reading"), _to_records(
        _texts(records)
    )


def _assemble_multiline_records(
    path: Paths,
    lines: DataFrame,
    track_condition: str,
    persist: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, dict, DataFrame]:
    """Assemble records from lines matching ``track_condition``, retrying with whole splits for records with line gaps.

    Returns the records, their metrics, and the final scan's lines with ``is_followed``, after applying ``persist``.
    """
    flagged = persist(add_columns(lines, is_followed=track_condition))
    records, metrics = _follow(path, flagged)
    rescan_ranges = []
    while metrics["with_holes"]:
        gap_ranges = aggregate(
            records.filter("has_hole"),
            ["file AS holed_file", "first_split"],
            reach="max(last_split_end)",
        )
        rescan_ranges.append(gap_ranges)
        overlaps = expr(
            "file = holed_file AND split < reach AND split_end > first_split"
        )
        broadcast_ranges = broadcast(union_all(rescan_ranges))
        in_range, out_of_range = (
            lines.join(broadcast_ranges, overlaps, how) for how in ("semi", "anti")
        )
        flagged = persist(
            union_all(
                [
                    add_columns(in_range, is_followed="true"),
                    add_columns(out_of_range, is_followed=track_condition),
                ]
            )
        )
        records, metrics = _follow(path, flagged)
    return records, metrics, flagged


def _read_lines(
    spark: SparkSession, path: Paths, header: str, fields: int
) -> DataFrame:
    unquoted_header = header.replace('"', "").removesuffix("\r")
    quote_count = count_occurrences("text", quote('"'))
    comma_count = count_occurrences("text", quote(","))
    is_header = f"replace(text, '\"') IN ({quote(unquoted_header)}, {quote(unquoted_header + '\r')})"
    has_valid_counts = f"IF(contains(text, '\"'), {quote_count} % 2 = 0 AND {comma_count} >= {fields - 1}, {comma_count} = {fields - 1})"
    is_plain = f"{has_valid_counts} AND text NOT IN ('', '\r') AND NOT {is_header}"
    return add_columns(
        read_pieces(spark, path, "\n"), is_header=is_header, is_plain=is_plain
    )


def _follow(path: Paths, lines: DataFrame) -> tuple[DataFrame, dict]:
    """Group the lines flagged ``is_followed`` into records, validate headers, and return the records with metrics."""
    records, metrics = materialize_with_metrics(
        _group_into_records(
            _resolve_state_across_splits(materialize(_track_state_within_splits(lines)))
        ),
        other_header="min(IF(lacks_header, file, NULL))",
        with_holes="count_if(has_hole)",
        absorbed_lines=f"sum(IF({_IS_SINGLE_PLAIN_LINE_EXPR}, 0, plain_lines))",
        never_closed="count_if(never_closed)",
    )
    if metrics["other_header"]:
        raise MalformedFileError(
            f"{metrics['other_header']} does not start with the header of the files in {path}"
        )
    if metrics["never_closed"] and not metrics["with_holes"]:
        log.warning(
            "%s: %d opening quotes are never closed, and are read as text",
            path,
            metrics["never_closed"],
        )
    return records, metrics


def _track_state_within_splits(lines: DataFrame) -> DataFrame:
    """Compute each tracked line's quote state for both initial states of its split: outside or inside a field."""
    # The untracked lines of a split collapse into one final row with null ``place`` and ``text``.
    group_keys = [
        *SPLIT_KEY,
        "split_end",
        "IF(is_followed, place, NULL) AS kept",
        "IF(is_followed, text, NULL) AS text",
    ]
    grouped = aggregate(
        lines,
        [*group_keys, "is_header", "is_plain"],
        size="count(*)",
        first_place="min(place)",
    )
    transitions = add_columns(
        grouped.withColumnRenamed("kept", "place"),
        stays=f"text IS NULL OR text RLIKE {_STAYS_IN_QUOTE_PATTERN}",
        closes=f"NOT stays AND text RLIKE {_CLOSES_QUOTE_PATTERN}",
        open_if_outside=f"NOT stays AND text RLIKE {_OPENS_QUOTE_PATTERN}",
        open_if_inside=f"stays OR IF(closes, text RLIKE {_REOPENS_QUOTE_PATTERN}, open_if_outside)",
    )
    start_counts = {
        f"starts_{state}": f"sum(int(NOT (in_field_{state} AND (stays OR closes))))"
        for state in _INITIAL_QUOTE_STATES
    }
    return add_columns(
        _with_quote_states(
            transitions, SPLIT_WINDOW, in_field_outside="false", in_field_inside="true"
        ),
        **{
            name: running_agg(count_expr, SPLIT_WINDOW)
            for name, count_expr in start_counts.items()
        },
        lines_so_far=running_agg("sum(size)", SPLIT_WINDOW),
        is_last=f"lead(true) OVER ({SPLIT_WINDOW}) IS NULL",
        line_in_split="first_place - min(first_place) OVER (PARTITION BY file, split) + 1",
    )


def _with_quote_states(rows: DataFrame, window: str, **entries: str) -> DataFrame:
    """For each initial state in ``entries``, add a column indicating whether a quoted field is open before each row.

    Depending on ``open_if_outside`` and ``open_if_inside``, a row preserves, toggles or sets the state. The current
    state is therefore the last value set (or the initial state if there is none), inverted once per subsequent toggle.
    """
    toggle_count = preceding_sum("int(open_if_outside AND NOT open_if_inside)", window)
    last_set = preceding_agg(
        "last(IF(open_if_outside = open_if_inside, open_if_outside != flipped, NULL), true)",
        window,
    )
    with_toggles = add_columns(
        add_columns(rows, flipped=f"{toggle_count} % 2 = 1"), last_set=last_set
    )
    return add_columns(
        with_toggles,
        **{
            name: f"coalesce(last_set, {initial}) != flipped"
            for name, initial in entries.items()
        },
    )


def _ends_in_quote_expr(in_field: str) -> str:
    return f"IF({in_field}, open_if_inside, open_if_outside)"


def _resolve_state_across_splits(tracked_lines: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state, then each tracked line's number and ``record_no`` within its file."""
    end_states = {
        f"open_if_{state}": _ends_in_quote_expr(f"in_field_{state}")
        for state in _INITIAL_QUOTE_STATES
    }
    splits = select_exprs(
        tracked_lines.filter("is_last"),
        *SPLIT_KEY,
        "lines_so_far",
        "starts_outside",
        "starts_inside",
        **end_states,
    )
    start_count = "IF(entered_inside, starts_inside, starts_outside)"
    split_offsets = select_exprs(
        _with_quote_states(splits, FILE_WINDOW, entered_inside="false"),
        *SPLIT_KEY,
        "entered_inside",
        records_before=preceding_sum(start_count, FILE_WINDOW),
        lines_before=preceding_sum("lines_so_far", FILE_WINDOW),
    )
    return add_columns(
        tracked_lines.join(broadcast(split_offsets), SPLIT_KEY),
        line="lines_before + line_in_split",
        record_no=f"IF(text IS NULL, NULL, records_before + {start_count})",
        in_field="IF(entered_inside, in_field_inside, in_field_outside)",
    )


def _group_into_records(numbered_lines: DataFrame) -> DataFrame:
    """Return one row per record with its ``lines``. Rows with null ``text`` are only used to detect missing headers."""
    return aggregate(
        numbered_lines,
        ["file", "record_no"],
        lines="sort_array(collect_list(struct(line, text, is_plain)) FILTER (WHERE text IS NOT NULL AND line > 1))",
        never_closed=f"record_no IS NOT NULL AND max_by({_ends_in_quote_expr('in_field')}, line)",
        has_hole="bool_or(in_field AND closes) AND max(line) - min(line) >= count(*)",
        lacks_header="bool_or(line = 1 AND NOT is_header)",
        plain_lines="count_if(is_plain AND text IS NOT NULL)",
        first_split="min(split)",
        last_split_end="max(split_end)",
    )


def _texts(records: DataFrame) -> DataFrame:
    """Return each record's ``file``, ``line`` and ``text``. After an unclosed quote, each line is a separate record."""
    escaped_line = f"struct(own.line, regexp_replace(own.text, {_STRAY_QUOTE_PATTERN}, {_STRAY_QUOTE_REPLACEMENT}) AS text)"
    joined_lines = "struct(lines[0].line AS line, array_join(lines.text, '\n') AS text)"
    inline_expr = f"inline(IF(never_closed, transform(lines, own -> {escaped_line}), array({joined_lines})))"
    return select_exprs(records.filter("size(lines) > 0"), "file", inline_expr).filter(
        "text NOT IN ('', '\r')"
    )


def _to_records(texts: DataFrame) -> DataFrame:
    return add_columns(texts, record=_STRIP_TRAILING_CR_EXPR).drop("text")

"""Split large JSON documents into entries in parallel, regardless of formatting, including single-line files.

Files are read as fragments delimited by closing braces. Two parts of the parser state carry across fragments: whether
a string is open (so braces inside it are ignored) and the nesting depth. An entry ends at the brace that returns to
the entry-level depth. Spark's JSON parser then parses each entry, so no column value ever holds anything larger.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from walletlens.functions.frames import aggregate, add_columns, select_exprs, union_all
from walletlens.functions.sql import quote
from walletlens.session import materialize, materialize_with_metrics
from walletlens.sources.splits import (
    FILE_WINDOW,
    SPLIT_WINDOW,
    SPLIT_KEY,
    MalformedFileError,
    preceding_agg,
    count_occurrences,
    read_pieces,
    running_agg,
    preceding_sum,
)

# Both nesting depths are packed into one integer: an open brace adds 1, and an open square bracket adds this weight.
_BRACKET_DEPTH_WEIGHT = 1 << 32
_DEPTH_DELTAS = {"{": 1, "[": _BRACKET_DEPTH_WEIGHT, "]": -_BRACKET_DEPTH_WEIGHT}

# Matches a complete string, or one that continues in the next fragment. Escape sequences must be removed first.
_STRING_PATTERN = r'"[^"]*+"?'
_ESCAPE_PATTERN = r"\\."


def read_array_elements(spark: SparkSession, path: str) -> DataFrame:
    """Return each object in the files' arrays as ``json``, wrapped in its own array, with a ``position`` sort key.

    A file may also contain a single object, or several concatenated objects, with no enclosing array.
    """
    entries_df = _entries(spark, path, (0, _BRACKET_DEPTH_WEIGHT))
    # End of file is treated as an extra closing brace.
    stripped_expr = _remove_pattern_expr(
        f"IF(depth_after < 0, {_remove_pattern_expr('text', r'\]?\s*\}\z')}, text)",
        r"\A\s*[\[,]",
    )
    return select_exprs(entries_df, "position", json=f"'[' || {stripped_expr} || ']'")


def read_object_members(spark: SparkSession, path: str) -> DataFrame:
    """Split each file's root object after every child object, returning small ``json`` objects with a ``position``."""
    entries_df = _entries(spark, path, (0, 1)).filter(
        f"text NOT RLIKE {quote(r'\A\s*\}\z')}"
    )
    stripped_expr = _remove_pattern_expr(
        f"IF(depth_after = 1, text, {_remove_pattern_expr('text', r'\}\z')})",
        r"\A\s*[{,]",
    )
    return select_exprs(entries_df, "position", json=f"'{{' || {stripped_expr} || '}}'")


def _entries(
    spark: SparkSession, path: str, entry_depths: tuple[int, int]
) -> DataFrame:
    """Return ``text``, ``depth_after`` and ``position`` for each span that closes at one of ``entry_depths``."""
    fragments_df = materialize(
        _track_state_within_splits(read_pieces(spark, path, "}"))
    )
    resolved_df = add_columns(
        fragments_df.join(_resolve_state_across_splits(fragments_df), SPLIT_KEY),
        in_string="entered_in_string != flipped",
        depth="entry_depth + IF(entered_in_string, depth_if_inside, depth_if_outside)",
        depth_after=f"depth + {_depth_delta_expr('in_string')}",
        begins=f"NOT in_string AND depth IN {entry_depths}",
        is_whole=f"begins AND NOT flips AND depth_after IN {(-1, *entry_depths)}",
        position="struct(file, split, place)",
    )
    complete_df = select_exprs(
        resolved_df.filter("is_whole"), "position", "depth_after", "text || '}' AS text"
    )
    return union_all(
        [complete_df, _reassemble_entries(resolved_df.filter("NOT is_whole"))]
    )


def _track_state_within_splits(fragments_df: DataFrame) -> DataFrame:
    """Add the parser state of each fragment relative to the start of its split.

    This is whether the in-string state has ``flipped``, and the cumulative depth change for both initial states.
    """

    def build_depth_change_expr(structural_text: str, ends_in_string: str) -> str:
        delta_terms = (
            f"{delta}L * {count_occurrences(structural_text, quote(char))}"
            for char, delta in _DEPTH_DELTAS.items()
        )
        return f"{' + '.join(delta_terms)} - IF({ends_in_string}, 0, 1)"

    transitions_df = add_columns(
        fragments_df,
        unescaped=_remove_pattern_expr("text", _ESCAPE_PATTERN),
        flips=f"{count_occurrences('unescaped', quote('\"'))} % 2 = 1",
        from_outside=_remove_pattern_expr("unescaped", _STRING_PATTERN),
        from_inside=_remove_pattern_expr("'\"' || unescaped", _STRING_PATTERN),
        change_if_outside=build_depth_change_expr("from_outside", "flips"),
        change_if_inside=build_depth_change_expr("from_inside", "NOT flips"),
    ).drop("unescaped", "from_outside", "from_inside")
    return add_columns(
        add_columns(
            transitions_df,
            flipped=f"{preceding_sum('int(flips)', SPLIT_WINDOW)} % 2 = 1",
        ),
        depth_if_outside=preceding_sum(_depth_delta_expr("flipped"), SPLIT_WINDOW),
        depth_if_inside=preceding_sum(_depth_delta_expr("NOT flipped"), SPLIT_WINDOW),
        is_last=f"lead(true) OVER ({SPLIT_WINDOW}) IS NULL",
    )


def _resolve_state_across_splits(fragments_df: DataFrame) -> DataFrame:
    """Return the initial parser state of each split, with a broadcast hint.

    Broadcasting is safe because there is one row per split, and the driver already keeps a list of all splits.
    """
    preceding_flips_expr = preceding_sum("int(flipped != flips)", FILE_WINDOW)
    splits_df = add_columns(
        add_columns(
            fragments_df.filter("is_last"),
            entered_in_string=f"{preceding_flips_expr} % 2 = 1",
        ),
        gain=f"IF(entered_in_string, depth_if_inside, depth_if_outside) + {_depth_delta_expr('entered_in_string != flipped')}",
    )
    depth_exprs = {
        "entry_depth": preceding_sum("gain", FILE_WINDOW),
        "final_depth": "sum(gain) OVER (PARTITION BY file)",
    }
    initial_states_df, metrics = materialize_with_metrics(
        select_exprs(splits_df, *SPLIT_KEY, "entered_in_string", **depth_exprs),
        broken="min(IF(final_depth IN (0, -1), NULL, file))",
    )
    if metrics["broken"]:
        raise MalformedFileError(
            f"{metrics['broken']} is cut short, or its brackets do not match"
        )
    return broadcast(initial_states_df)


def _reassemble_entries(fragments_df: DataFrame) -> DataFrame:
    """Concatenate multi-fragment entries, grouping each fragment by the latest entry start at or before it."""
    entry_start_expr = "max(IF(begins, position, NULL))"
    carryover_df = select_exprs(
        aggregate(fragments_df, SPLIT_KEY, latest=entry_start_expr),
        *SPLIT_KEY,
        carried=preceding_agg("max(latest)", FILE_WINDOW),
    )
    assigned_df = add_columns(
        fragments_df.join(broadcast(carryover_df), SPLIT_KEY),
        entry=f"coalesce({running_agg(entry_start_expr, SPLIT_WINDOW)}, carried)",
    )
    return aggregate(
        assigned_df,
        ["entry AS position"],
        depth_after="max_by(depth_after, struct(split, place))",
        text="array_join(sort_array(collect_list(struct(split, place, text))).text, '}') || '}'",
    )


def _depth_delta_expr(in_string: str) -> str:
    return f"IF({in_string}, change_if_inside, change_if_outside)"


def _remove_pattern_expr(text_expr: str, pattern: str) -> str:
    return f"regexp_replace({text_expr}, {quote(pattern)}, '')"

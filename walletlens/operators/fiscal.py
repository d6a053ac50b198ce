"""Build each client's fiscal-year windows and assign ledger rows to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from walletlens.domain import COMPANY_YEAR_KEY, LEDGER_PERIOD, Ledgers, Period
from walletlens.functions.frames import (
    aggregate,
    add_columns,
    top_n_per_group,
    prefilter,
    select_exprs,
    salted_join,
    union_all,
)
from walletlens.functions.numbers import money_sum
from walletlens.functions.sql import case_when
from walletlens.functions.text import matches_any
from walletlens.operators.cleaning import union_ledgers

# The date format used in annual reports, such as "30 June 2025".
WRITTEN_DATE_PATTERN = (
    "[0-9]{1,2} (?:january|february|march|april|may|june|july|august|september|october|november|december)"
    " (?!0000)[0-9]{4}"
)

_WINDOW_BOUND_COLUMNS = ("window_start", "window_end")
_IN_WINDOW_CONDITION = "date >= window_start AND date <= window_end"


def parse_written_date(text: str) -> str:
    """Build SQL that parses ``text`` as a ``d MMMM yyyy`` date, returning null for other formats and invalid dates."""
    return f"if({matches_any(text, rf'(?i)\A{WRITTEN_DATE_PATTERN}\z')}, try_to_date({text}, 'd MMMM yyyy'), NULL)"


def build_fiscal_calendar(
    records: DataFrame, fallback: DataFrame | None = None
) -> DataFrame:
    """Return the stated year end of every company-year, with the parsed date as ``window_end`` if it is valid.

    ``records`` are figure records with entity names. The latest one takes precedence, even if its date is invalid. The
    latest ``fallback`` line is used only for company-years that have no record at all.
    """
    return _resolve_calendar_entries(records, fallback).drop("entry_no")


def _resolve_calendar_entries(
    records: DataFrame, fallback: DataFrame | None
) -> DataFrame:
    """Build the calendar, keeping the ``entry_no`` of the record or fallback line that supplied each year end."""
    entries = [
        select_exprs(
            records,
            *COMPANY_YEAR_KEY,
            "fiscal_year_end",
            origin="'figures'",
            entry_no="record_no",
        )
    ]
    if fallback is not None:
        complete_lines = fallback.dropna(subset=COMPANY_YEAR_KEY)
        entries.append(
            select_exprs(
                complete_lines,
                *COMPANY_YEAR_KEY,
                "fiscal_year_end",
                origin="'fallback'",
                entry_no="line_no",
            )
        )
    resolved = top_n_per_group(
        union_all(entries), COMPANY_YEAR_KEY, "origin = 'fallback', entry_no DESC"
    )
    return add_columns(resolved, window_end=parse_written_date("fiscal_year_end"))


def audit_calendar_lines(records: DataFrame, fallback: DataFrame) -> DataFrame:
    """Report the outcome of each manually entered line, so its author can see whether a correction took effect.

    The ``outcome`` is ``incomplete`` if the name or year is missing, and ``overruled`` if a figure record takes
    precedence. A line superseded by a later one is ``repeated`` if both are equivalent and ``corrected`` otherwise.
    The latest line is ``used``, or ``unusable`` if its date is invalid. ``loses_window`` flags a valid line overridden
    by an invalid entry, which leaves the company-year without a window. ``days_moved`` is the number of days from the
    line's date to the effective date.
    """
    resolved = select_exprs(
        _resolve_calendar_entries(records, fallback),
        *COMPANY_YEAR_KEY,
        "origin",
        deciding_no="entry_no",
        deciding_text="fiscal_year_end",
        day_in_force="window_end",
    )
    parsed_lines = add_columns(
        fallback, typed_day=parse_written_date("fiscal_year_end")
    )
    outcome_cases = {
        "origin IS NULL": "'incomplete'",
        "origin = 'figures'": "'overruled'",
        "line_no = deciding_no": "IF(typed_day IS NULL, 'unusable', 'used')",
        "typed_day = day_in_force OR fiscal_year_end <=> deciding_text": "'repeated'",
    }
    return select_exprs(
        salted_join(
            parsed_lines, resolved, COMPANY_YEAR_KEY, spread_by="line_no", how="left"
        ),
        "line_no",
        *COMPANY_YEAR_KEY,
        "fiscal_year_end",
        "deciding_no",
        "day_in_force",
        outcome=case_when(outcome_cases, otherwise="'corrected'"),
        days_moved="datediff(day_in_force, typed_day)",
        loses_window="origin IS NOT NULL AND typed_day IS NOT NULL AND day_in_force IS NULL",
    )


def fiscal_windows(calendar: DataFrame) -> DataFrame:
    """Return the twelve-month window ending on each valid year end. A client's windows may overlap or leave gaps."""
    start_expr = "date_add(add_months(window_end, -12), 1) AS window_start"
    return select_exprs(
        calendar.filter("window_end IS NOT NULL"),
        *COMPANY_YEAR_KEY,
        start_expr,
        "window_end",
        "origin",
    )


def diff_windows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return company-years whose window was ``added``, ``moved`` or ``removed``, with ``previous_end`` and new bounds.

    A change of source entry alone, such as a published year end that confirms a manually entered one, is ignored.
    """
    previous = select_exprs(before, *COMPANY_YEAR_KEY, previous_end="window_end")
    joined = previous.join(
        after.select(*COMPANY_YEAR_KEY, *_WINDOW_BOUND_COLUMNS),
        list(COMPANY_YEAR_KEY),
        "full",
    ).dropna(subset=COMPANY_YEAR_KEY)
    change_cases = {
        "previous_end IS NULL": "'added'",
        "window_end IS NULL": "'removed'",
    }
    return add_columns(
        joined.filter("NOT previous_end <=> window_end"),
        window_change=case_when(change_cases, otherwise="'moved'"),
    )


def clip_windows(windows: DataFrame, span: Period = LEDGER_PERIOD) -> DataFrame:
    """Clip windows to the span the ledgers cover. A window entirely outside it gets zero or negative ``window_days``."""
    start = f"greatest(window_start, DATE'{span.first_day}')"
    end = f"least(window_end, DATE'{span.last_day}')"
    return select_exprs(
        windows,
        *COMPANY_YEAR_KEY,
        window_days=f"datediff({end}, {start}) + 1",
        partial_window=f"{start} != window_start OR {end} != window_end",
        window_start=start,
        window_end=end,
    )


def coarsen_dates(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Truncate dates to the month, without a shuffle, wherever that leaves the window assignment unchanged.

    Aggregating by date then yields far fewer rows. Months split by one of the client's window boundaries keep their
    exact dates, as do a few prefilter false positives.
    """
    boundaries = select_exprs(
        windows,
        "entity_name",
        date="explode(array(window_start, date_add(window_end, 1)))",
    )
    flagged = prefilter(
        rows,
        boundaries.filter("day(date) > 1"),
        "entity_name, trunc(date, 'MM')",
        how="left",
    )
    return flagged.withColumn(
        "date", expr("IF(_slot IS NULL, trunc(date, 'MM'), date)")
    ).select(*rows.columns)


def assign_fiscal_year(
    rows: DataFrame, windows: DataFrame, sliced: bool = True
) -> DataFrame:
    """Add ``fiscal_year``, emitting each row once for every window of its entity that contains its date.

    The join key is the entity name and a time slice. The slice acts as a salt that spreads a skewed client over many
    tasks, and a row is only compared with the windows that overlap its slice. Callers should pass daily totals, as a
    single day cannot be split across tasks.

    Totals computed after ``coarsen_dates`` are small even for the largest client and can use ``sliced=False``. Windows
    are then not replicated, and a later aggregation by client and year reuses the join's partitioning.
    """
    periods = windows.select(*COMPANY_YEAR_KEY, *_WINDOW_BOUND_COLUMNS)
    return (
        _join_periods(rows, periods)
        if sliced
        else rows.join(periods, "entity_name")
        .filter(_IN_WINDOW_CONDITION)
        .drop(*_WINDOW_BOUND_COLUMNS)
    )


def _join_periods(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Range-join each row to every period of its entity that contains its date, adding the period's other columns."""
    slice_days = _slice_days(rows.sparkSession)
    slice_no_expr = f"explode(sequence(unix_date(window_start) div {slice_days}, unix_date(window_end) div {slice_days}))"
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast far more than expected.
    slices = add_columns(
        periods.filter("window_start <= window_end"), slice_no=slice_no_expr
    ).hint("merge")
    candidates = add_columns(rows, slice_no=f"unix_date(date) div {slice_days}").join(
        slices, ["entity_name", "slice_no"]
    )
    return candidates.filter(_IN_WINDOW_CONDITION).drop(
        "slice_no", *_WINDOW_BOUND_COLUMNS
    )


def _slice_days(spark: SparkSession) -> int:
    """Return the longest slice, in days, that keeps a client with a third of all rows within the average task size.

    Shorter slices only replicate the windows more. Below a month, adaptive skew join handling is cheaper.
    """
    span_days = (LEDGER_PERIOD.last_day - LEDGER_PERIOD.first_day).days
    return max(3 * span_days // int(spark.conf.get("spark.sql.shuffle.partitions")), 30)


def find_clients_in_windows(ledgers: Ledgers, windows: DataFrame) -> DataFrame:
    """Return the entities with a ledger row in one of their windows: the gold tables' clients, found without cleaning.

    A twelve-month window cannot lie strictly inside a calendar year. A window that contains any of a client's rows
    therefore contains its first or last row of some year, so only those dates are shuffled.
    """
    ledger_dates = union_all(
        select_exprs(rows, "entity_name", "date", year="year(date)")
        for rows in ledgers.values()
    )
    yearly_bounds = aggregate(
        ledger_dates,
        ["entity_name", "year"],
        first_and_last="array(min(date), max(date))",
    )
    boundary_dates = select_exprs(
        yearly_bounds, "entity_name", date="explode(first_and_last)"
    )
    return (
        assign_fiscal_year(boundary_dates, windows).selectExpr("entity_name").distinct()
    )


def clients_without_calendar(ledgers: Ledgers, windows: DataFrame) -> DataFrame:
    """Return the ledger entities that have no window, with their row count and the date range a calendar must cover."""
    named_rows = union_ledgers(ledgers).filter("entity_name IS NOT NULL")
    activity = aggregate(
        named_rows,
        ["entity_name"],
        ledger_rows="count(*)",
        min_date="min(date)",
        max_date="max(date)",
    )
    return activity.join(windows, "entity_name", "left_anti")


def audit_window_assignment(silver: Ledgers, windows: DataFrame) -> DataFrame:
    """Count the rows per ledger and entity that match no window or several, and so are dropped or duplicated in gold."""
    daily_totals = aggregate(
        union_ledgers(silver),
        ["ledger", "entity_name", "date"],
        day_rows="count(*)",
        day_zar=money_sum("amount_zar"),
    )
    # A client has one window per fiscal year, so the collected arrays stay small regardless of its row count.
    calendars = aggregate(
        windows,
        ["entity_name"],
        windows="collect_list(struct(window_start, window_end))",
    )
    matching_windows = (
        "filter(windows, w -> date >= w.window_start AND date <= w.window_end)"
    )
    return aggregate(
        add_columns(
            daily_totals.join(calendars, "entity_name", "left"),
            hits=f"coalesce(array_size({matching_windows}), 0)",
        ),
        ["ledger", "entity_name"],
        has_calendar="bool_or(windows IS NOT NULL)",
        silver_rows="sum(day_rows)",
        unassigned_rows="sum(if(hits = 0, day_rows, 0))",
        overlapping_rows="sum(if(hits > 1, day_rows, 0))",
        assignments="sum(hits * day_rows)",
        unassigned_zar=money_sum("if(hits = 0, day_zar, NULL)"),
    )


def find_gaps_and_overlaps(windows: DataFrame) -> DataFrame:
    """Return the intervals between a client's first and last window that are not covered by exactly one window.

    Uses a sweep line: each window contributes +1 on its first day and -1 on the day after it ends. A running sum over
    a client's few boundary dates gives ``open_windows``: 0 in a gap, and 2 or more in an overlap. An interval ends
    where that count changes.
    """
    boundaries_expr = (
        "stack(2, window_start, 1, date_add(window_end, 1), -1) AS (first_day, step)"
    )
    deltas = aggregate(
        select_exprs(windows, "entity_name", boundaries_expr),
        ["entity_name", "first_day"],
        step="sum(step)",
    )
    over_clause = "OVER (PARTITION BY entity_name ORDER BY first_day)"
    intervals = select_exprs(
        deltas.filter("step != 0"),
        "entity_name",
        "first_day",
        last_day=f"date_sub(lead(first_day) {over_clause}, 1)",
        open_windows=f"int(sum(step) {over_clause})",
    )
    return intervals.filter("last_day IS NOT NULL AND open_windows != 1")


def prefilter_by_periods(
    rows: DataFrame,
    periods: DataFrame,
    first: str = "first_day",
    last: str = "last_day",
) -> DataFrame:
    """Keep rows in months that overlap one of their client's periods, without a shuffle. May keep a few false positives."""
    months_expr = f"explode(sequence(trunc({first}, 'MM'), {last}, INTERVAL 1 MONTH))"
    return prefilter(
        rows,
        select_exprs(periods, "entity_name", date=months_expr),
        "entity_name, trunc(date, 'MM')",
    )


def with_gap_and_overlap_activity(silver: Ledgers, intervals: DataFrame) -> DataFrame:
    """Add each gap or overlap's row count and ZAR total, and the amount that the fiscal years omit or double-count.

    Rows are pre-aggregated by day, and each day is joined only to its client's intervals that overlap its time slice.
    """
    valid_rows = union_ledgers(silver).filter(
        "entity_name IS NOT NULL AND date IS NOT NULL"
    )
    daily_totals = aggregate(
        valid_rows,
        ["entity_name", "date"],
        day_rows="count(*)",
        day_zar=money_sum("amount_zar"),
    )
    periods = add_columns(intervals, window_start="first_day", window_end="last_day")
    totals = aggregate(
        union_all([_join_periods(daily_totals, periods), intervals]),
        intervals.columns,
        silver_rows="coalesce(sum(day_rows), 0)",
        booked_zar=money_sum("day_zar"),
    )
    kind_expr = "IF(open_windows = 0, 'gap', 'overlap')"
    return add_columns(
        totals, kind=kind_expr, miscounted_zar="(open_windows - 1) * booked_zar + 0D"
    )

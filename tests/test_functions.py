"""Tests for the SQL expression and DataFrame helpers."""

import random
import sys
import unicodedata
from decimal import Decimal

from tests.builders import create_df, values
from walletlens.functions.frames import (
    aggregate,
    aggregate_with_total,
    top_n_per_group,
    salted_join,
)
from walletlens.functions.numbers import (
    money_sum,
    percent,
    round_half_even,
    sum_non_null,
)
from walletlens.functions.sql import double_literal, quote
from walletlens.functions.text import (
    case_fold,
    format_rand,
    format_percent,
    is_blank,
    normalize_name,
    format_precise_rand,
    sentence,
)


def evaluate_exprs(spark, *exprs):
    return list(spark.range(1).selectExpr(*exprs).first())


def test_rounds_half_to_even_without_negative_zero(spark):
    rounded = evaluate_exprs(
        spark,
        *(
            round_half_even(double_literal(value), 1)
            for value in (0.25, 0.35, -0.25, -0.04, None)
        )
    )
    assert list(map(str, rounded)) == ["0.2", "0.4", "-0.2", "0.0", "None"]


def test_null_figures_are_not_coerced_to_zero(spark):
    exprs = (
        sum_non_null("NULL", "2D"),
        sum_non_null("NULL", "NULL"),
        percent("1D", "0D"),
        percent("0D", "4D"),
    )
    assert evaluate_exprs(spark, *exprs) == [2.0, None, None, 0.0]


def test_money_sums_are_exact_under_any_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-(10**14), 10**14)) / 10**6 for _ in range(2000)]
    df = create_df(spark, "amount double", [(float(amount),) for amount in amounts])
    totals = {
        aggregate(df.repartition(num_partitions), total=money_sum("amount"))
        .first()
        .total
        for num_partitions in (1, 7)
    }
    assert totals == {float(sum(amounts))}


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    df = create_df(spark, "amount double", [(0.1,), (0.2,), (-0.3,), (None,)])
    assert aggregate(df, total=money_sum("amount")).first().total == 0


def test_quote_preserves_special_characters(spark):
    texts = ["it's", "back\\slash\\", "two\nlines", '"quoted"', "100%_"]
    assert evaluate_exprs(spark, *map(quote, texts)) == texts


def test_is_blank_matches_only_empty_or_unicode_whitespace(spark):
    texts = ["", " \t", "\xa0\u3000", " x", "é", "NULL"]
    assert evaluate_exprs(spark, *(is_blank(quote(text)) for text in texts)) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_case_fold_matches_unicode_equivalence_classes(spark):
    letters = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) in ("Lu", "Ll", "Lt")
    ]
    keys = values(
        create_df(spark, "letter string", zip(letters)), "letter", case_fold("letter")
    )
    pairs = {(letter.casefold(), key) for letter, key in keys}
    assert (
        len(pairs)
        == len({folded for folded, _ in pairs})
        == len({key for _, key in pairs})
    )


def test_normalize_name_ignores_case_and_whitespace_but_not_accents(spark):
    plain, uppercase, accented = evaluate_exprs(
        spark,
        *(normalize_name(quote(n)) for n in ("Groß AG", " GROSS\xa0 ag", "Gróß AG"))
    )
    assert plain == uppercase != accented


def test_formats_rand_amounts_and_percentages(spark):
    amounts = [
        format_rand(double_literal(millions))
        for millions in (12.34, -1250, 2.5e6, None)
    ]
    precise = [
        format_precise_rand(double_literal(millions)) for millions in (1249, 2.5e6)
    ]
    assert evaluate_exprs(spark, *amounts) == ["R12.3m", "R-1.2bn", "R2500.0bn", None]
    assert evaluate_exprs(spark, *precise, format_percent("0.25D")) == [
        "R1.25bn",
        "R2.50 trillion",
        "0.2%",
    ]


def test_sentence_is_null_when_placeholder_is_null(spark):
    assert evaluate_exprs(
        spark, sentence("Row {id}: {x}.", x="1"), sentence("It is {x}.", x="NULL")
    ) == ["Row 0: 1.", None]


def test_total_row_is_returned_even_for_empty_input(spark):
    df = create_df(spark, "kind string, size int", [("a", 1), ("a", 2), ("b", 3)])
    assert values(aggregate_with_total(df, "kind", n="count(size)")) == [
        (None, 3),
        ("a", 2),
        ("b", 1),
    ]
    assert values(aggregate_with_total(df.limit(0), "kind", n="count(size)")) == [
        (None, 0)
    ]


def test_salted_join_matches_unsalted_join(spark):
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, id) AS key")
    lookup = spark.range(250).selectExpr("id AS key", "-id AS found")
    assert values(salted_join(df, lookup, ["key"], "id", "left")) == values(
        df.join(lookup, "key", "left")
    )


def test_top_n_per_group_limits_rows_before_shuffle(spark, capsys):
    top_n_per_group(
        spark.range(9).selectExpr("id", "id > 3 AS key"), ["key"], "id DESC"
    ).explain()
    assert "1, Partial" in capsys.readouterr().out

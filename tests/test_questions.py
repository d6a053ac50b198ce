"""Tests for entity linking, intent labelling and question answering. All questions are synthetic."""

import random
import re
from collections import defaultdict

from tests.builders import (
    RATES,
    write_inputs,
    create_df,
    make_payment,
    make_figure_record,
    table,
    values,
)
from walletlens.operators.answers import HELP_MESSAGE
from walletlens.operators.intents import label_intents
from walletlens.operators.linking import NAME_STOP_WORDS, NameIndex
from walletlens.operators.open_questions import (
    DECLINED_MESSAGE,
    NO_COUNT_MESSAGE,
    parse_requested_count,
)
from walletlens.operators.subjects import extract_question_subjects, parse_questions
from walletlens.plans import benchmark, models, questions
from walletlens.sources.store import Store


def build_name_index(spark, *names):
    return NameIndex(create_df(spark, "entity_name string", zip(names)))


def create_questions_df(spark, *texts):
    return table(spark, "banker_questions", enumerate(texts))


def reference_name_match(text, names):
    tokens = set(re.findall("[a-z]+", text.lower())) - set(NAME_STOP_WORDS)
    matches = [
        name
        for name in names
        if name.lower() in text.lower() or tokens & set(name.lower().split())
    ]
    return min(matches, key=lambda name: (-len(name), name), default=None)


def test_entity_linking_matches_brute_force_reference(spark):
    rng = random.Random(2)
    words = [
        "The",
        "Group",
        "ab",
        "Abab",
        "bab-a",
        "Éb",
        "İb",
        "🙂",
        "Abcdefgh",
        "abcdefghi",
        "a.b",
        "Ltd",
    ]
    names = sorted(
        {" ".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(14)}
        | {" x", "b  ", "ba"}
    )
    texts = [
        "".join(rng.choices([*words, *names, " ", " ", "\n", "x"], k=rng.randint(0, 4)))
        for _ in range(600)
    ]

    linked_df = build_name_index(spark, *names).link(
        create_questions_df(spark, *texts, None)
    )
    assert values(linked_df, "question_id", "entity_name") == list(
        enumerate([*(reference_name_match(t, names) for t in texts), None])
    )


def test_substrings_are_extracted_only_at_candidate_name_offsets(spark):
    text = (
        "nothing much is happening at any of them " * 50
        + "but see subnorth mills and preacmes"
    )
    texts_df = create_df(
        spark, "text_key int, askers int, lowered string", [(1, 1, text)]
    )
    assert values(
        build_name_index(spark, "North Mills", "Acme").stretches(texts_df), "term"
    ) == ["acme", "north mills"]


def test_empty_name_matches_any_text_and_empty_index_matches_nothing(spark):
    assert values(
        build_name_index(spark, "").link(create_questions_df(spark, "", "x", None)),
        "entity_name",
    ) == [None, "", ""]
    assert values(
        build_name_index(spark).link(create_questions_df(spark, "x")), "entity_name"
    ) == [None]


def test_client_names_fall_back_to_recent_spend_without_gold_clients(spark, tmp_path):
    source = write_inputs(
        tmp_path,
        transactional_ledger=[make_payment()],
        trade_ledger=[],
        cross_border_ledger=[],
        company_registry=[],
        banker_questions=[(1, "Brief me on acme")],
    )
    assert values(questions.link_question_clients(spark, source)) == [(1, "Acme")]


def test_extracts_subjects_by_phrase_token_and_unambiguous_fuzzy_match(spark):
    clients = ["Sanlam", "Stonefield", "Stoneyield Group", "42"]
    clients += ["North Logistics", "South Logistics", "SOUTH-LOGISTICS"]
    subjects_df = create_df(
        spark,
        "scope string, subject string",
        [*(("client", n) for n in clients), ("sector", "real_estate")],
    )
    cases = {
        "Sanlm or sanlams or Zanlam?": ["Sanlam"],
        "Snalam": [],
        "Stonemield": [],
        "Stonefield": ["Stonefield"],
        "logistcs, logistics": [],
        "Is it worth it for the group, or groups?": [],
        "south\xa0logistics and REAL ESTATE": [
            "SOUTH-LOGISTICS",
            "South Logistics",
            "real_estate",
        ],
        "surreal estate 42": [],
    }
    common_words_df = table(spark, "everyday_words", [("group",), ("worth",)])
    rows = extract_question_subjects(
        create_questions_df(spark, *cases, None, "Any issues?", "Our portfolio"),
        subjects_df,
        common_words_df,
    ).collect()

    assert {
        text: sorted(row.subject for row in rows if row.text == text and row.subject)
        for text in cases
    } == cases
    assert [
        (row.scope, row.theme)
        for row in sorted(row for row in rows if row.text not in cases)
    ] == [
        ("none", "overview"),
        ("portfolio", "anomalies"),
        ("portfolio", "overview"),
    ]


def test_flags_tokens_not_resolved_to_a_subject(spark):
    clients = ["Stonefield", "Stoneyield", "North Logistics", "South Logistics"]
    subjects_df = create_df(
        spark,
        "scope string, subject string",
        [*(("client", n) for n in clients), ("sector", "mining")],
    )
    cases = {
        "Stonemield": [
            ("stonemield", name, "ambiguous_client", True) for name in clients[:2]
        ],
        "Stonefield or Stonemield": [],
        "logistics in mining": [
            ("logistics", name, "ambiguous_client", False) for name in clients[2:]
        ],
        "North or logistics": [],
        "Twenty issues in Insurance": [("insurance", None, "unknown_sector", True)],
        "Zork or Stonefeld, or zork?": [("zork", None, "unknown_word", False)],
        "forty-two issues": [],
        "or": [(None, None, "no_subject", True)],
        None: [(None, None, "no_subject", True)],
    }
    common_words_df = table(
        spark, "everyday_words", zip(["or", "in", "issues", "insurance", "mining"])
    )
    parsed = parse_questions(
        create_questions_df(spark, *cases), subjects_df, common_words_df
    )
    assert values(
        parsed.doubts(parsed.candidates),
        "question_id",
        "word",
        "candidate",
        "reason",
        "declined",
    ) == [
        (question_id, *issue)
        for question_id, issues in enumerate(cases.values())
        for issue in issues
    ]


def test_parses_requested_count_from_digits_or_words(spark):
    cases = {
        "Twenty clients, please": 20,
        "twenty-five clients": 25,
        "the 20 largest opportunities": 20,
        "1,000 clients": 1000,
        "top 12\xa0500": 12_500,
        "TOP2 priorities": 2,
        "a hundred and seventeen of our mining clients": 117,
        "the top hundred and six": 106,
        "two thousand three hundred and sixty-one names": 2361,
        "one million two hundred thousand accounts": 1_200_000,
        "3 thousand companies": 3000,
        "Recommend 0 clients for a visit in 2027": 0,
        "For 2027 which clients? Our 2026 priorities": None,
        "a few clients, top tenants": None,
    }
    assert (
        dict(
            values(
                create_questions_df(spark, *cases),
                "text",
                parse_requested_count("text"),
            )
        )
        == cases
    )


def test_first_matching_rule_determines_intent(spark):
    cases = [
        (" Help\xa0", None, "help", None),
        ("help me with it", "Acme", "summary", None),
        ("top\xa03 opportunities", None, "top", 3),
        ("top0 gaps", None, "top", 0),
        ("the top 99999999999999999999 gaps", None, "top", 2**31 - 1),
        ("top-down gap", "Acme", "top", 5),
        ("ML view, can I trust it?", "Acme", "prediction", None),
        ("can I trust the html?", "Acme", "reliability", None),
        ("why so big? weird", "Acme", "explain", None),
        ("why\nso big? weird", "Acme", "anomalies", None),
        ("what to pitch", "Acme", "recommend", None),
        ("what to pitch", None, "unmatched", None),
        (None, None, "unmatched", None),
    ]
    linked_df = create_df(
        spark, "text string, entity_name string", [case[:2] for case in cases]
    )
    assert [tuple(row) for row in label_intents(linked_df).collect()] == cases


def test_answers_require_only_gold_and_models(spark, small_tables, tmp_path):
    output = str(tmp_path / "out")
    gaps = defaultdict(float)
    models.prepare_scoring(spark, small_tables, output)
    for row in models.score_portfolio(spark, output).dropna().collect():
        gaps[row.entity_name] += row.predicted_gap_zar_m
    ranked_clients = sorted(gaps, key=lambda name: (-gaps[name], name))
    texts = [
        "help",
        "top 2 gaps",
        "top 9999999999 gaps",
        "top 0 gaps",
        f"Can I trust {ranked_clients[0]}?",
        f"{ranked_clients[0]}?",
        "Hello",
    ]
    source = write_inputs(tmp_path / "in", banker_questions=enumerate(texts))

    help_row, top_two, top_all, top_zero, reliability, summary, greeting = sorted(
        questions.answer_questions(spark, source, output).collect()
    )
    assert help_row.answer == HELP_MESSAGE
    assert (top_two.finding, top_all.finding, top_zero.finding) == (
        "; ".join(ranked_clients[:2]),
        "; ".join(ranked_clients),
        None,
    )
    assert top_two.finding in top_two.answer and top_zero.answer
    assert (reliability.finding, reliability.answer) == (
        None,
        f"No top-down benchmark is available for {ranked_clients[0]}.",
    )
    assert summary.answer.startswith(f"The predicted gap of {ranked_clients[0]} is R")
    assert greeting.escalate and values(
        Store(spark, output).read(questions.ESCALATED_TABLE), "text"
    ) == ["Hello"]
    assert set(
        values(models.score_portfolio(spark, output, ranked_clients[:1]), "entity_name")
    ) == {ranked_clients[0]}

    lines = values(
        questions.ranked_answer_figures(spark, source, output).filter(
            "question_id = 1"
        ),
        "line",
    )
    assert [line.split(": a predicted gap of R")[0] for line in lines] == [
        f"1. {ranked_clients[0]}",
        f"2. {ranked_clients[1]}",
    ]


def test_open_question_answers_respect_theme_and_requested_count(spark, tmp_path):
    # All twelve clients have collections equal to 10% of recorded revenue, so the models predict a 10% share for each.
    names = [
        "Sanlam",
        "Stonefield",
        "Stoneyield",
        *(f"Client {letter * 3}" for letter in "abcdefghi"),
    ]
    collections_zar_m = {name: 10.0 * i for i, name in enumerate(names, start=1)}
    texts = [
        "Which ten clients deserve priority in 2027?",
        "The top 500 opportunities in MINING",
        "Anything weird about Sanlm?",
        "What should I pitch to Stonefield?",
        "Anything weird about Stonemield?",
        "The top 2 opportunities in Insurance",
        "Stoneyield or mining, Zork?",
        "Which clients deserve priority?",
        "Hi",
        None,
    ]
    common_words = "client clients which deserve priority in the top opportunities anything weird about what should i"
    source = write_inputs(
        tmp_path / "in",
        transactional_ledger=[
            make_payment(
                entity_name=name,
                amount_zar=amount * 1e6,
                sector="mining" if amount < 40 else "retail",
            )
            for name, amount in collections_zar_m.items()
        ],
        figure_records=[
            make_figure_record(
                int(amount), canonical=name, revenue=10 * amount, cost_of_sales=1
            )
            for name, amount in collections_zar_m.items()
        ],
        current_extracts=[
            {
                "folder": name,
                "figures": {
                    "currency": "USD" if name == "Sanlam" else "ZAR",
                    "revenue": 10 * amount,
                },
            }
            for name, amount in collections_zar_m.items()
        ],
        open_questions=enumerate(texts),
        banker_questions=[(0, "What is missing for Sanlm?"), (1, "Brief me on Sanlam")],
        everyday_words=zip(f"{common_words} pitch to or is missing for hi".split()),
        fx_rates=RATES,
        **dict.fromkeys(
            ("trade_ledger", "cross_border_ledger", "company_registry"), ()
        ),
    )
    output = str(tmp_path / "out")
    models.prepare_scoring(spark, source, output)
    answers_without_benchmark = sorted(
        questions.answer_open_questions(spark, source, output).collect()
    )
    assert (
        "It has no benchmark" in answers_without_benchmark[3].answer
        and "(10 of 12)" in answers_without_benchmark[1].answer
    )
    benchmark.wallet_anomalies(spark, source, output)
    answers = sorted(questions.answer_open_questions(spark, source, output).collect())
    (
        escalated,
        top_ten,
        mining,
        anomalies,
        pitch,
        ambiguous,
        unknown_sector,
        comparison,
        no_count,
        *no_subject_rows,
    ) = answers

    assert (
        re.findall(r"[0-9]+\. ([\w ]+) \(R", top_ten.answer) == names[:1:-1]
        and "(10 of 12)" in top_ten.answer
    )
    assert mining.answer.startswith("Clients in mining: 3.")
    assert "(3 of 3): 1. Stoneyield (R270.0m at a share of 10.0%)" in mining.answer
    assert (
        anomalies.answer.startswith("Sanlam: Anomalies in the top-down model: 3.")
        and "rank 1 in the" in anomalies.answer
    )
    assert (
        "reliability is low" in anomalies.answer
        and "estimates disagree" in anomalies.answer
    )
    assert (
        "Lead with transactional banking" in pitch.answer
        and "broadly agree" in pitch.answer
    )
    assert (
        "No published figure sizes trade and working capital, cross-border payments."
        in escalated.answer
    )
    assert (
        ambiguous.answer
        == f"{DECLINED_MESSAGE}\n'stonemield' fits several clients: Stonefield; Stoneyield."
    )
    assert (
        unknown_sector.answer
        == f"{DECLINED_MESSAGE}\n'insurance' is not the name of a sector in the portfolio."
    )
    assert (
        "By the ML model, the larger opportunity is Stoneyield." in comparison.answer
        and "'zork'" in comparison.answer
    )
    assert (
        NO_COUNT_MESSAGE in no_count.answer and NO_COUNT_MESSAGE not in top_ten.answer
    )
    assert [row for row in answers if not row.answered] == [
        ambiguous,
        unknown_sector,
        *no_subject_rows,
    ]
    assert [
        row.answer.startswith(f"{DECLINED_MESSAGE}\nIt names no client")
        for row in no_subject_rows
    ] == [True] * 2
    evidence_df = (
        Store(spark, output)
        .read(questions.OPEN_EVIDENCE_TABLE)
        .filter("theme = 'priorities' AND scope = 'portfolio'")
    )
    assert values(evidence_df, "place", "entity_name") == list(
        enumerate(names[::-1], start=1)
    )

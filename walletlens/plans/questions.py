"""Jobs that parse and answer bankers' questions. Answers use the stored gold tables and models without refitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import LEDGERS, TRAILING_YEAR
from walletlens.functions.frames import select_exprs, union_all
from walletlens.operators import answers, open_questions, passages
from walletlens.operators.anomalies import DETAILED_FINDING_SCHEMA, FINDING_SCHEMA
from walletlens.operators.comparisons import QUESTION_KEY, compare_subjects
from walletlens.operators.intents import label_intents
from walletlens.operators.linking import NameIndex
from walletlens.operators.portfolio import build_live_portfolio
from walletlens.operators.spend import get_active_clients, filter_client_rows
from walletlens.operators.subjects import (
    INDUSTRY_WORDS,
    extract_question_subjects,
    parse_questions,
)
from walletlens.operators.wallet import BENCHMARK_SCHEMA, MODEL_SCHEMA, rank_by_gap
from walletlens.plans.benchmark import ANOMALIES_TABLE, WALLET_MODEL_TABLE
from walletlens.plans.layers import get_current_clients, load_gold
from walletlens.plans.models import predict_from_store
from walletlens.session import materialize, run_concurrently
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store

ANSWERS_TABLE = "questions/answers"
ESCALATED_TABLE = "questions/escalated"
OPEN_ANSWERS_TABLE = "questions/open_answers"
OPEN_EVIDENCE_TABLE = "questions/open_evidence"


def build_client_name_index(inputs: Inputs) -> NameIndex:
    """Index current client names for entity linking, falling back to clients with recent spend if there are none."""
    return NameIndex(
        get_current_clients(inputs), otherwise=get_active_clients(inputs.ledgers())
    )


def _load_stored_clients(store: Store) -> DataFrame:
    return load_gold(store).selectExpr("entity_name").distinct()


def label_stored_questions(inputs: Inputs, store: Store) -> DataFrame:
    """Link the bankers' questions to the stored clients and label their intents."""
    name_index = NameIndex(
        _load_stored_clients(store),
        otherwise=store.read_or_empty(WALLET_MODEL_TABLE, BENCHMARK_SCHEMA),
    )
    return materialize(label_intents(name_index.link(inputs["banker_questions"])))


def _label_questions_and_predict(inputs: Inputs, store: Store) -> list[DataFrame]:
    predictions = predict_from_store(store)
    return run_concurrently(
        store.spark,
        lambda: label_stored_questions(inputs, store),
        lambda: materialize(predictions),
    )


def publish_answers(
    store: Store, labelled_questions: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Overwrite the tables of answers and of questions escalated to an analyst, and return the answers."""
    model = store.read_or_empty(WALLET_MODEL_TABLE, BENCHMARK_SCHEMA)
    findings = store.read_or_empty(ANOMALIES_TABLE, FINDING_SCHEMA)
    answers_df = answers.answer_questions(
        labelled_questions, _load_stored_clients(store), predictions, model, findings
    )
    unmatched_df = select_exprs(
        labelled_questions.filter("intent = 'unmatched'"), "question_id", "text"
    )
    stored_answers, _ = run_concurrently(
        store.spark,
        lambda: store.replace(ANSWERS_TABLE, answers_df),
        lambda: store.replace(
            ESCALATED_TABLE, unmatched_df, counts={"questions": "count(*)"}
        ),
    )
    return stored_answers


def _get_recent_clients(inputs: Inputs) -> DataFrame:
    """Return the distinct names and sectors of clients with spend in the trailing year."""
    transactions = union_all(
        filter_client_rows(df, TRAILING_YEAR) for df in inputs.ledgers().values()
    )
    return transactions.select("entity_name", "sector").distinct()


def _prepare_open_question_inputs(
    inputs: Inputs, clients: DataFrame, recent_clients: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the open and unmatched banker questions, the known subjects (clients and sectors) and the common-word list."""
    labelled_questions = label_intents(
        NameIndex(clients, recent_clients).link(inputs.optional("banker_questions"))
    )
    question_dfs = [
        select_exprs(
            inputs.optional("open_questions"), "'open' AS source", "question_id", "text"
        ),
        select_exprs(
            labelled_questions.filter("intent = 'unmatched'"),
            "'banker' AS source",
            "question_id",
            "text",
        ),
    ]
    subject_dfs = [
        select_exprs(clients, scope="'client'", subject="entity_name"),
        select_exprs(recent_clients, scope="'sector'", subject="sector"),
    ]
    return (
        materialize(union_all(question_dfs)),
        union_all(subject_dfs),
        inputs["everyday_words"],
    )


def link_question_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Link each question to the portfolio client it refers to."""
    inputs = Inputs(spark, source)
    return build_client_name_index(inputs).link(inputs["banker_questions"]).drop("text")


def label_question_intents(spark: SparkSession, source: Source) -> DataFrame:
    """Label each question with its client, intent and requested number of results."""
    inputs = Inputs(spark, source)
    return label_intents(
        build_client_name_index(inputs).link(inputs["banker_questions"])
    ).drop("text")


def open_question_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the clients (allowing for typos), sectors and theme from each open-ended question."""
    inputs = Inputs(spark, source)
    parser_inputs = _prepare_open_question_inputs(
        inputs, materialize(get_current_clients(inputs)), _get_recent_clients(inputs)
    )
    return extract_question_subjects(*parser_inputs).drop("text")


def unanswerable_questions(
    spark: SparkSession, source: Source, industry_words: Sequence[str] = INDUSTRY_WORDS
) -> DataFrame:
    """List open-ended questions that cannot be answered as asked, with the reason and candidate clients for ambiguous words."""
    inputs = Inputs(spark, source)
    parser_inputs = _prepare_open_question_inputs(
        inputs, materialize(get_current_clients(inputs)), _get_recent_clients(inputs)
    )
    parsed = parse_questions(*parser_inputs, industry_words)
    return parsed.doubts(parsed.candidates).select(
        *QUESTION_KEY, "word", "candidate", "reason", "declined"
    )


def compare_question_subjects(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Compare the clients and sectors mentioned in each question, using the share models and wallet model in ``output``."""
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    model = store.read_or_empty(WALLET_MODEL_TABLE, MODEL_SCHEMA)
    clients = build_live_portfolio(predict_from_store(store))
    return compare_subjects(
        extract_question_subjects(
            *_prepare_open_question_inputs(inputs, _load_stored_clients(store), model)
        ),
        clients,
        model,
    )


def answer_questions(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Answer the bankers' questions from the tables in ``output``. Only the gold tables and models are required.

    The answers and the questions escalated to an analyst are written to ``output``.
    """
    store = Store(spark, output)
    return publish_answers(
        store, *_label_questions_and_predict(Inputs(spark, source), store)
    )


def ranked_answer_figures(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Return the predicted gap and share of each client listed in a ranking answer, using the models in ``output``."""
    return answers.get_ranked_answer_figures(
        *_label_questions_and_predict(Inputs(spark, source), Store(spark, output))
    )


def answer_open_questions(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Answer open and escalated questions from the gold tables, models, wallet model and anomalies in ``output``.

    Only the gold tables and models are required. Without a wallet model, sectors come from the ledgers if ``source``
    has them. Each answer lists only the requested number of clients; both the answers and the full rankings are
    written to ``output``.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    predictions = materialize(predict_from_store(store))
    model = store.read_or_empty(WALLET_MODEL_TABLE, MODEL_SCHEMA)
    findings = store.read_or_empty(ANOMALIES_TABLE, DETAILED_FINDING_SCHEMA)
    has_ledgers = all(ledger.table in inputs for ledger in LEDGERS)
    recent_clients = (
        _get_recent_clients(inputs)
        if has_ledgers and not store.has(WALLET_MODEL_TABLE)
        else model
    )

    def build_passages_and_evidence() -> list[DataFrame]:
        facts = materialize(
            passages.build_client_facts(predictions, rank_by_gap(model), findings)
        )
        return run_concurrently(
            spark,
            lambda: materialize(
                union_all(
                    [
                        passages.build_client_passages(facts),
                        passages.build_group_passages(facts),
                    ]
                )
            ),
            lambda: store.replace(OPEN_EVIDENCE_TABLE, passages.rank_evidence(facts)),
        )

    parsed, (passages_df, evidence) = run_concurrently(
        spark,
        lambda: parse_questions(
            *_prepare_open_question_inputs(
                inputs, _load_stored_clients(store), recent_clients
            )
        ),
        build_passages_and_evidence,
    )
    comparisons = compare_subjects(
        parsed.subjects(), build_live_portfolio(predictions), model
    )
    answers_df = open_questions.answer_open_questions(
        parsed, passages_df, evidence, comparisons
    )
    return store.replace(
        OPEN_ANSWERS_TABLE,
        answers_df,
        counts={"questions": "count(*)", "answered": "count_if(answered)"},
    )

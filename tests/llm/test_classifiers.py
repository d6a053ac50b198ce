"""Tests for the quality and toxicity classifiers. The low-quality and toxic examples here are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tests.builders import create_df, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_sentences,
    words,
)
from walletlens.llm import queries
from walletlens.llm.learning import (
    Condition,
    fit_tree,
    sample_labelled_documents,
    logistic,
)
from walletlens.llm.passage_features import (
    HASH_BITS,
    PAIR,
    NUM_FEATURE_SLOTS,
    STEM,
    WORD,
)
from walletlens.llm.quality import RuleEnsemble, fit_lasso_logistic, fit_quality
from walletlens.llm.text_statistics import STATISTICS, text_statistics
from walletlens.llm.toxicity import (
    FtrlProximal,
    FtrlSettings,
    ToxicityModel,
    fit_toxicity,
)
from walletlens.llm.words import generate_odd_multipliers, tokenize_alphanumeric


def create_labels_df(spark, labels):
    return create_df(spark, "doc_id long, label int", enumerate(labels))


def score_texts(spark, model, texts):
    return [
        score
        for _, score in values(
            create_documents_df(spark, texts).select(
                "doc_id", model.score("text").alias("score")
            )
        )
    ]


def test_labelled_sample_is_bounded_deterministic_and_deduplicated(spark):
    docs_df = create_documents_df(spark, map(str, range(50)))
    labels = [
        (0, 0),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (99, 1),
        *((doc_id, 0) for doc_id in range(3, 50)),
    ]
    labels_df = create_df(spark, "doc_id long, label int", labels)

    full_sample = values(
        sample_labelled_documents(docs_df.union(docs_df), labels_df, 1000),
        "doc_id",
        "label",
    )
    assert full_sample == [(0, 1), *((doc_id, 0) for doc_id in range(3, 50))]
    sampled_ids = values(sample_labelled_documents(docs_df, labels_df, 10), "doc_id")
    assert len(sampled_ids) == 10 and sampled_ids == values(
        sample_labelled_documents(docs_df.repartition(3), labels_df, 10), "doc_id"
    )


def test_text_statistics_match_hand_computed_values(spark):
    stats_df = create_documents_df(spark, ["Éa b.\nÉa b.\n\n12 12 #word", None]).select(
        text_statistics("text").alias("of")
    )
    null_stats, text_stats = values(stats_df, "of.*", "0")
    assert set(null_stats) == {0}
    assert dict(zip(STATISTICS, text_stats)) == pytest.approx(
        {
            "word_count": 7,
            "mean_word_length": 17 / 7,
            "short_word_share": 4 / 7,
            "letterless_word_share": 2 / 7,
            "distinct_word_share": 4 / 7,
            "top_word_share": 2 / 7,
            "doubled_word_share": 1 / 7,
            "words_per_line": 7 / 3,
            "repeated_line_share": 1 / 3,
            "ended_line_share": 2 / 3,
            "letter_share": 10 / 24,
            "capital_share": 2 / 10,
            "digit_share": 4 / 24,
            "punctuation_share": 2 / 24,
            "symbol_share": 1 / 24,
        }
    )


def test_tree_learns_conjunction_as_decision_path():
    features = np.array([(x, y) for x in range(4) for y in range(4)], float)
    targets = (features[:, 0] > 2) & (features[:, 1] <= 1)
    tree = fit_tree(features, targets.astype(float), [(0, 1)], depth=3)
    assert (tree.predict(features) == targets).all()
    assert (Condition(0, True, 2.5), Condition(1, False, 1.5)) in tree.paths()


def test_lasso_fit_is_optimal_and_sparse():
    rng = np.random.default_rng(0)
    indicators = rng.random((2000, 30)) < 0.4
    targets = (
        rng.random(2000) < logistic(2.0 * indicators[:, 0] - 3.0 * indicators[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso_logistic(indicators, targets, penalty=0.02)

    errors = logistic(intercept + indicators @ weights) - targets
    gradient = errors @ indicators / len(targets)
    assert np.flatnonzero(weights).tolist() == [0, 1] and abs(errors.mean()) < 1e-6
    assert (
        gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-6)
        and np.abs(gradient[2:]).max() <= 0.02
    )


def test_rules_format_as_text_and_evaluate_as_column_expressions(spark):
    many_words = Condition(0, True, 10.0)
    short_words = Condition(1, False, 5.0)
    ensemble = RuleEnsemble(-1.0, {(many_words,): 0.5, (many_words, short_words): 2.0})
    stats_df = create_df(
        spark,
        "of struct<word_count: double, mean_word_length: double>",
        [((10, 1),), ((11, 6),), ((11, 5),)],
    )
    scored_df = stats_df.select(
        ensemble.score_statistics(stats_df["of"]).alias("score")
    )

    assert values(scored_df, "score") == pytest.approx(
        logistic(np.array([-1.0, -0.5, 1.5]))
    )
    assert (
        str(ensemble).splitlines()[1]
        == "+2.000 if word_count > 10 and mean_word_length <= 5"
    )


def test_quality_model_classifies_held_out_texts(spark):
    rng = random.Random(1)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: f"{text.split()[0]} " * 60,
    ]
    texts = [random_sentences(rng, rng.randint(2, 20)) for _ in range(600)]
    texts = [
        text if i % 2 else rng.choice(corruptions)(text) for i, text in enumerate(texts)
    ]
    model = fit_quality(
        create_documents_df(spark, texts),
        create_labels_df(spark, [i % 2 for i in range(400)]),
    )

    assert 0 < len(model.weights) < 30
    assert (
        sum(
            (score >= 0.7) == i % 2
            for i, score in enumerate(score_texts(spark, model, texts[400:]))
        )
        >= 196
    )

    def reference_score(stats):
        matched_rules = [
            rule
            for rule in model.weights
            if all((stats[c.column] > c.threshold) == c.above for c in rule)
        ]
        return logistic(
            model.intercept + sum(model.weights[rule] for rule in matched_rules)
        )

    held_out_texts = [*texts[400:], *EDGE_CASE_TEXTS]
    stats_rows = values(
        create_documents_df(spark, held_out_texts).select(
            "doc_id", text_statistics("text").alias("of")
        ),
        "doc_id",
        "of.*",
    )
    assert score_texts(spark, model, held_out_texts) == pytest.approx(
        [reference_score(row[1:]) for row in stats_rows]
    )


def test_ftrl_applies_l1_threshold_and_per_coordinate_learning_rates():
    learner = FtrlProximal(
        3, 0.0, FtrlSettings(alpha=1.0, beta=1.0, l1=0.2, l2=0.0, toxic_weight=1.0)
    )
    learner.learn(np.array([0, 1, 2]), np.array([0.2, 1.0, 6.0]), label=1)
    assert learner.weights() == pytest.approx([0, (0.5 - 0.2) / 1.5, (3 - 0.2) / 4])


def test_toxicity_model_learns_unigrams_and_skip_grams(spark):
    rng = random.Random(2)

    def make_text(phrase_index):
        filler = words(rng, 30)
        phrase = [f"you {filler[0]} grub", f"grub {filler[0]} you", "Blarg!", "thanks"][
            phrase_index
        ]
        return " ".join([*filler[1:15], phrase, *filler[15:]])

    texts = [make_text(i % 4) for i in range(800)]
    model = fit_toxicity(
        create_documents_df(spark, texts),
        create_labels_df(spark, [1 - i % 2 for i in range(600)]),
    )
    assert [score >= 0.7 for score in score_texts(spark, model, texts[600:])] == [
        True,
        False,
    ] * 100
    assert len(model.weights) < 300

    clean_text = " ".join(words(rng, 20_000))
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, f"{clean_text} blarg {clean_text}"]
    )
    assert clean_score < 0.7 <= toxic_score


def reference_worst_passage_score(text, model):
    def hash_term(term):
        return xxh3_64_intdigest(term.encode())

    mix_multiplier, *distance_multipliers = generate_odd_multipliers(4, seed=1).tolist()
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    weights = dict(zip(model.slots.tolist(), model.weights))
    margins = []
    for start in range(0, max(len(tokens), 1), 100):
        terms = []
        for position, word in enumerate(tokens[start : start + 200], start):
            terms += [
                (WORD, hash_term(word)),
                *((STEM, hash_term(word[:n])) for n in range(4, min(len(word), 8) + 1)),
            ]
            for prev_word, multiplier in zip(
                reversed(tokens[max(position - 3, 0) : position]), distance_multipliers
            ):
                terms.append(
                    (
                        PAIR,
                        (hash_term(prev_word) * multiplier + hash_term(word))
                        * mix_multiplier,
                    )
                )
        slot_counts = Counter(
            term_type << HASH_BITS | term_hash % 2**32 >> 32 - HASH_BITS
            for term_type, term_hash in terms
        )
        margins.append(
            sum(weights.get(slot, 0) * min(n / 5, 1) for slot, n in slot_counts.items())
        )
    return logistic(model.intercept + max(margins))


def test_toxicity_score_equals_max_passage_score(spark):
    rng = random.Random(5)
    slots = np.arange(0, NUM_FEATURE_SLOTS, 41)
    model = ToxicityModel(-1.0, slots, np.random.default_rng(5).normal(size=len(slots)))
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words(rng, count)) for count in (3, 99, 100, 101, 200, 201, 1234)),
    ]
    assert score_texts(spark, model, texts) == pytest.approx(
        [reference_worst_passage_score(text, model) for text in texts]
    )


def test_clean_padding_does_not_mask_toxicity_or_cause_false_positives(spark, tables):
    corpus = queries.Corpus(spark, tables)
    model = corpus.toxicity_model()
    labelled_df = corpus["documents"].join(corpus["labels"], "doc_id")
    held_out_df = labelled_df.filter(queries.TOXICITY_FOLD.held_out()).withColumn(
        "flagged", model.score("text") >= 0.7
    )
    predictions = values(
        held_out_df.filter("toxic IS NOT NULL"), "toxic", "flagged", "text"
    )
    confusion = Counter((toxic, flagged) for toxic, flagged, _ in predictions)
    assert (
        confusion[1, True] >= 3 * confusion[1, False]
        and confusion[0, True] <= 0.02 * confusion[0, False]
    )

    padding = " ".join(
        " ".join(
            text for toxic, flagged, text in predictions if not toxic and not flagged
        ).split()[:10_000]
    )
    padded_texts = [
        f"{text} {padding}" for toxic, flagged, text in predictions if toxic and flagged
    ]
    padding_score, *padded_scores = score_texts(spark, model, [padding, *padded_texts])
    assert padding_score < 0.7 and sum(
        score >= 0.7 for score in padded_scores
    ) >= 0.9 * len(padded_texts)


def test_stems_use_code_point_length_and_are_counted_per_text():
    stems = tokenize_alphanumeric(
        pa.array(["Ärgerlich, ärger 1x", "", "so", "Zorn und Zornes"])
    ).stems(4)
    assert stems.spellings.take(stems.codes).to_pylist() == [
        "ärge",
        "ärge",
        "zorn",
        "zorn",
    ]
    assert stems.counts.tolist() == [2, 0, 0, 2]


def test_toxicity_model_generalises_to_unseen_word_forms(spark):
    rng = random.Random(3)

    def make_text(i):
        return " ".join(
            [
                *words(rng, 60),
                *(f"{'Grobble' if i % 2 else 'kindl'}{i}{suffix}" for suffix in "aes"),
            ]
        )

    texts = [make_text(i) for i in range(200)]
    model = fit_toxicity(
        create_documents_df(spark, texts),
        create_labels_df(spark, [i % 2 for i in range(100)]),
    )
    assert [score >= 0.7 for score in score_texts(spark, model, texts[100:])] == [
        False,
        True,
    ] * 50


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([1] * 4, 0.9), ([0] * 4, 0.1)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, fit, labels, expected
):
    model = fit(
        create_documents_df(spark, EDGE_CASE_TEXTS), create_labels_df(spark, labels)
    )
    assert score_texts(spark, model, EDGE_CASE_TEXTS) == pytest.approx(
        [expected] * len(EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(
    "job, label, accuracy",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, tables, tmp_path, job, label, accuracy
):
    corpus = queries.Corpus(spark, tables)
    scored_df = job(spark, tables)
    labelled_df = scored_df.join(corpus["labels"], "doc_id")
    is_correct = values(labelled_df.filter("held_out"), f"predicted = {label}")
    assert sum(is_correct) / len(is_correct) >= accuracy

    corpus["documents"].write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels_df = labelled_df.selectExpr(
        "doc_id", f"IF(held_out, 1 - {label}, {label}) AS {label}"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert values(job(spark, str(tmp_path))) == values(scored_df)

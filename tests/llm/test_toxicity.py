"""Tests for toxicity clause weights, model training and held-out evaluation. The toxic sentences are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from lossdev.llm.documents import read_table
from lossdev.llm.queries import toxicity_scores
from lossdev.llm.toxicity import PRIOR, ToxicityModel, fit_toxicity, score_toxicity
from lossdev.llm.toxicity_grammar import CASCADE, CLASSES, Grammar
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import data_folder

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot", 1),
        ("You are an IDIOT", 2),
        ("You stupid idiot", 4),
        ("You are not an idiot", 0.06),
        ("Not now. You idiot", 2),
        ("Nobody isn’t an idiot", 1),
        ("The witness said the man was an idiot", 0.1),
        ('The word "idiot" is rude', 0.1),
        ("I will kill you", 4),
        ("I will never hurt you", 0.12),
        ("We will kill the process", 0.02),
        ("You should kill the process", 0.02),
        ("A skilled clownfish in Scumbria", 0),
    ],
)
def test_word_weight_depends_on_clause_context(text, weight):
    assert sum(
        clause_weight for clause_weight, _ in ToxicityModel().clauses(text)
    ) == pytest.approx(weight)


def test_composed_grammar_matches_transducers_applied_sequentially():
    grammar = Grammar()
    for clause in product(CLASSES, repeat=4):
        sequences = [(clause, 1.0)]
        for transducer in CASCADE:
            paths = [
                (transducer.start, symbols, weight) for symbols, weight in sequences
            ]
            for i in range(len(clause)):
                paths = [
                    (
                        next_state,
                        (*symbols[:i], output, *symbols[i + 1 :]),
                        weight * arc_weight,
                    )
                    for state, symbols, weight in paths
                    for next_state, output, arc_weight in transducer.arcs(
                        state, symbols[i]
                    )
                ]
            sequences = [
                (symbols, weight * transducer.final(state))
                for state, symbols, weight in paths
            ]
        assert grammar.weigh(clause) == pytest.approx(
            sum(weight for _, weight in sequences)
        )


def test_learned_stem_matches_unseen_suffixes_and_respects_negation(spark):
    rng = random.Random(1)
    rows = [
        (n, prose(n, 60, 80) + f" grobl{rng.choice('aeiou')}{n}" * 3 * (n % 8 == 0))
        for n in range(240)
    ]
    labels = [
        *((n, int(n % 8 == 0)) for n in range(240)),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    model = fit_toxicity(
        with_conflicting_columns(
            make_documents_df(spark, rows + make_edge_case_rows())
        ),
        make_documents_df(spark, labels, LABEL_SCHEMA),
    )
    assert model.stems == ("grobl",)
    texts = [
        prose(500, 40, 80) + suffix
        for suffix in (" groblyx. Groblys", " not groblyx. Never groblys", "")
    ]
    toxic_score, negated_score, clean_score = model.measure(
        [text.encode() for text in texts]
    )["score"]
    assert toxic_score > 0.7 > 0.1 > negated_score > clean_score


def test_learns_rare_stem_among_thousands_of_more_frequent_candidates(spark):
    # The insults are made up for the test.
    frequent_terms = " ".join(f"grobl{n}" for n in range(2500))
    suffixes = [frequent_terms] * 20 + ["snarka snarke snarki"] * 6 + [""] * 400
    rows = [(n, f"{prose(n, 300, 80)} {suffix}") for n, suffix in enumerate(suffixes)]
    labels = [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)]
    model = fit_toxicity(
        make_documents_df(spark, rows), make_documents_df(spark, labels, LABEL_SCHEMA)
    )
    assert "snark" in model.stems
    assert model.clauses("You snarkos")


def test_scores_edge_cases_as_clean_and_detects_toxic_clause_at_end_of_long_text(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "You worthless idiot! I will hurt you."),
        (2, prose(2, 50_000) + ". You idiot"),
    ]
    result_df = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows)), ToxicityModel()
    )
    actual = result_df.collect()
    assert [row.doc_id for row in actual if row.score >= 0.7] == [1]
    assert {row.doc_id: row.n_clauses for row in actual if row.n_clauses} == {
        1: 2,
        2: 1,
    }
    assert all(0 < row.score < 1 for row in actual)
    assert_conflicting_columns_preserved(result_df, "score")


def test_empty_input_returns_default_model_and_no_rows(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), make_documents_df(spark, [], LABEL_SCHEMA)
    )
    assert (model.stems, tuple(model.coefficients)) == ((), PRIOR)
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = data_folder("sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    scores_df = toxicity_scores(spark, data_dir).cache()
    outcomes = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("toxic", "predicted")
        .count()
        .collect()
    )
    confusion = {(row.toxic, row.predicted): row["count"] for row in outcomes}
    assert confusion[1, 1] >= 0.9 * (
        confusion[1, 1] + max(confusion.get((1, 0), 0), confusion.get((0, 1), 0))
    )

    flipped_label = F.when(F.col("held_out"), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    flipped_df = labels_df.join(scores_df, "doc_id").withColumn("toxic", flipped_label)
    flipped_df.select(labels_df.columns).write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sort_rows(toxicity_scores(spark, str(tmp_path)).collect()) == sort_rows(
        scores_df.collect()
    )
    scores_df.unpersist()

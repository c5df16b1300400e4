"""Test text statistics against SQL, and learned rules against ground-truth rules and held-out labels."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from gridmill.llm import queries, sql
from gridmill.llm.decision_list import Rule, Threshold, first_matching_rule, learn_rules
from gridmill.llm.quality import (
    drop_low_quality_documents,
    evaluate_quality,
    learn_quality_rules,
)
from tests.compare import assert_rows, assert_same_rows, collect_rows
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    make_arrow_table,
    make_dataframe,
    generate_text,
    read_rows,
    run_sql,
    write_tables,
)


def make_numbered_words(count, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(count))


def learn_rules_brute_force(rows):
    """Yield rules by sequential covering of ``(statistics, label)`` rows, trying every threshold and pruning point."""

    def filter_rows(conditions, subset):
        return [
            row
            for row in subset
            if all(condition.holds(row[0]) for condition in conditions)
        ]

    def count_positives(subset):
        return sum(label for _, label in subset)

    def smoothed_precision(subset):
        return (count_positives(subset) + 1) / (len(subset) + 2)

    def foil_gain(condition, subset):
        covered = filter_rows([condition], subset)
        return round(
            count_positives(covered)
            and count_positives(covered)
            * math.log2(
                count_positives(covered)
                / len(covered)
                / (count_positives(subset) / len(subset))
            ),
            9,
        )

    def generate_candidates(subset):
        for name in subset[0][0]:
            values = sorted({statistics[name] for statistics, _ in subset})
            for above in (True, False):
                gaps = list(pairwise(values[::-1] if above else values))
                a, b = max(
                    gaps,
                    key=lambda gap: foil_gain(
                        Threshold(name, above, sum(gap) / 2), subset
                    ),
                )
                condition = Threshold(name, above, (a + b) / 2)
                yield foil_gain(condition, subset), abs(a - b) / (
                    values[-1] - values[0]
                ), condition

    while True:
        prune_set = [
            row
            for label in (True, False)
            for row in [row for row in rows if row[1] == label][2::3]
        ]
        grow_set, conditions = [row for row in rows if row not in prune_set], []
        while (
            0 < count_positives(grow_set) < len(grow_set)
            and (best := max(generate_candidates(grow_set)))[0] > 0
        ):
            conditions, grow_set = [*conditions, best[2]], filter_rows(
                best[2:], grow_set
            )
        prefixes = [conditions[:count] for count in range(1, len(conditions) + 1)]
        rule = max(
            prefixes,
            key=lambda prefix: smoothed_precision(filter_rows(prefix, prune_set)),
            default=None,
        )
        covered_sets = (
            [filter_rows(rule, rows), filter_rows(rule, prune_set)] if rule else [[]]
        )
        if count_positives(covered_sets[0]) < 3 or not all(
            subset and count_positives(subset) >= 0.8 * len(subset)
            for subset in covered_sets
        ):
            return
        yield Rule(tuple({condition[:2]: condition for condition in rule}.values()))
        rows = [row for row in rows if row not in covered_sets[0]]


@pytest.mark.parametrize("seed", range(6))
def test_rule_growing_and_pruning_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    features = {
        "a": rng.random(150),
        "b": rng.random(150).round(2),
        "c": rng.random(150),
    }
    labels = (
        (features["a"] > 0.5) & (features["b"] < 0.5) | (features["c"] > 0.85)
    ) ^ (rng.random(150) < 0.04)
    rows = [
        ({name: values[i] for name, values in features.items()}, bool(labels[i]))
        for i in range(150)
    ]
    assert learn_rules(features, labels) == list(learn_rules_brute_force(rows)) != []


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(3000) for name in ("a", "b", "c", "noise")} for _ in range(2)
    )

    def get_true_labels(x):
        return (x["a"] > 0.7) & (x["b"] < 0.4) | (x["c"] < 0.1)

    rules = learn_rules(
        train_features, get_true_labels(train_features) ^ (rng.random(3000) < 0.03)
    )

    assert sorted(
        {
            (condition.statistic, condition.above)
            for rule in rules
            for condition in rule.tests
        }
    ) == [("a", True), ("b", False), ("c", False)]
    assert len(rules) <= 3
    assert (
        np.any([rule.covers(test_features) for rule in rules], axis=0)
        == get_true_labels(test_features)
    ).mean() > 0.99


@pytest.mark.parametrize("share", [0, 0.2, 1])
def test_uninformative_labels_produce_no_rules(share):
    rng = np.random.default_rng(1)
    assert (
        learn_rules(
            {"a": rng.random(500), "same": np.ones(500)}, rng.random(500) < share
        )
        == []
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        Rule((Threshold("x", True, 2), Threshold("x", False, 4))),
        Rule((Threshold("x", True, 1),)),
    ]
    result_df = spark.range(1, 5).select(first_matching_rule(rules, {"x": col("id")}))
    assert collect_rows(result_df) == [
        (None,),
        ("x > 1",),
        ("x > 2 AND x < 4",),
        ("x > 1",),
    ]


def test_counts_and_base_rules_match_sql(spark, documents, tmp_path):
    repeated_span = make_numbered_words(9, "r")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            make_numbered_words(19),
            make_numbered_words(20),
            "a " * 8,
            "a " * 9,
            "a\n \n \na\na\r\n a\n\nb <&> #|",
            "a b " * 60_000,
        ),
        # Repeated-word ratios of exactly 30% and just above it.
        *(
            f"{repeated_span} {make_numbered_words(42)} {repeated_span}",
            f"{repeated_span} {make_numbered_words(41)} {repeated_span}",
        ),
    ]
    docs = [*documents, *enumerate(texts, -len(texts))]

    actual = collect_rows(
        queries.judge_quality(spark, write_tables(tmp_path, documents=docs, labels=[]))
    )

    expected = run_sql(
        sql.QUALITY_COUNTS_SQL, documents=make_arrow_table("documents", docs)
    )
    base_failed = [row[1] < 20 or 100 * row[5] > 30 * row[1] for row in expected]
    assert_same_rows(
        [row[:8] for row in actual],
        [(*row, failed, not failed) for row, failed in zip(expected, base_failed)],
    )


def test_rules_generalize_to_held_out_labels(spark, sample, documents):
    docs_df = make_dataframe(spark, "documents", documents)
    labels = read_rows(sample.folder, "labels")
    rules = learn_quality_rules(docs_df, make_dataframe(spark, "labels", labels[::2]))

    evaluated_df = evaluate_quality(docs_df, rules).filter("NOT base_failed")
    kept_by_id = dict(collect_rows(evaluated_df.select("doc_id", "kept")))

    high_quality_kept, low_quality_kept = (
        [
            kept_by_id[i]
            for i, quality in labels[1::2]
            if quality == label and i in kept_by_id
        ]
        for label in (1, 0)
    )
    assert (
        np.mean(high_quality_kept) > 0.99
        and np.mean(low_quality_kept) < 0.15
        and len(low_quality_kept) > 10
    )


def test_ignores_invalid_labels_and_leaves_retained_rows_unchanged(spark):
    rng = random.Random(5)
    clean_docs = [(i, generate_text(rng, 60), "s") for i in range(30)]
    uppercase_docs = [(i, generate_text(rng, 60).upper(), "s") for i in range(30, 45)]
    labels = [(i, int(i < 30)) for i in range(40)] * 2 + [
        (0, 0),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    expected = [*clean_docs, clean_docs[0], (None, clean_docs[1][1], None)]
    docs_df = make_dataframe(
        spark, "documents", [*expected, *uppercase_docs, (50, None, "s")]
    )

    filtered_df = drop_low_quality_documents(
        docs_df, learn_quality_rules(docs_df, make_dataframe(spark, "labels", labels))
    )

    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text", "source"), expected)


def test_empty_input_returns_no_rules_or_rows(spark):
    docs_df = make_dataframe(spark, "documents", [])
    assert learn_quality_rules(docs_df, make_dataframe(spark, "labels", [(1, 0)])) == []
    assert evaluate_quality(docs_df, []).isEmpty()

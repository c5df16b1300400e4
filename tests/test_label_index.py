"""Tests for label similarity search on synthetic, near-duplicate headers."""

import random

import pytest

from gridmill.learning import synonyms
from gridmill.learning.label_profiles import PAIR_KEY, LabelProfiles
from gridmill.learning.likeness import Likeness
from gridmill.queries import inputs
from gridmill.workspace import materialize
from tests.builders.tables import NOON, make_fragment, write_corpus
from tests.compare import assert_rows, collect_rows
from tests.stages import stored_stages


def build_profiles(spark, folder, reports):
    """Build label profiles from a corpus with one document per (series, sender, grid) tuple."""
    docs = [
        {"doc_id": str(i), "series": r[0], "sender_id": r[1], "registered_at": NOON}
        for i, r in enumerate(reports)
    ]
    tables = [
        make_fragment(grid, doc_id=str(i)) for i, (_, _, grid) in enumerate(reports)
    ]
    data_dir = write_corpus(folder, raw_tables=tables, report_docs=docs)
    return LabelProfiles.of(
        inputs.load_repaired(spark, data_dir), inputs.register(spark, data_dir)
    )


@pytest.fixture(scope="module")
def profiles(spark, tmp_path_factory):
    rng = random.Random(4)

    def make_word():
        return "".join(rng.choices("abcdefgh", k=3))

    def make_value(kind):
        return [
            make_word(),
            f"{make_word()} lamp",
            str(rng.randint(1, 2000)),
            f"{rng.uniform(1, 2000):.2f}",
        ][kind]

    def make_report():
        header = [
            rng.choice(
                [
                    make_word(),
                    f"{make_word()} count",
                    f"net {make_word()}",
                    f"{make_word()} net",
                    "count",
                ]
            )
            for _ in range(4)
        ]
        rows = [[make_value(kind) for kind in range(4)] for _ in range(3)]
        return (
            rng.choice(["slots"] * 9 + [None]),
            rng.choice([None, *range(9)]),
            [header, *rows],
        )

    return build_profiles(
        spark, tmp_path_factory.mktemp("labels"), [make_report() for _ in range(280)]
    )


def test_index_has_one_row_per_series_and_label(profiles):
    indexed_df = synonyms.LabelIndex(profiles, Likeness()).placed
    assert_rows(
        indexed_df.select("series", "label"),
        collect_rows(profiles.shares.select("series", "label").distinct()),
    )


def test_index_search_matches_brute_force_regardless_of_block_size(profiles):
    scorer = Likeness(min_similarity=0.4)
    other_labels_df = profiles.labels.selectExpr(
        "series", "label AS other", "usage AS match"
    )
    pairs_df = profiles.labels.join(other_labels_df, "series").filter("match < usage")
    pairs_df = materialize(
        synonyms._filter_eligible_pairs(
            pairs_df.filter("match.senders < -1 OR match.sole != usage.sole"), profiles
        )
    )
    scored_df = profiles.agreements(pairs_df).withColumn(
        "similarity", scorer.similarity()
    )
    similar_df = materialize(
        scored_df.select(*PAIR_KEY, "usage", "match", "similarity")
    ).filter("similarity >= 0.4")
    expected_pairs = collect_rows(similar_df.select(*PAIR_KEY, "similarity"))
    expected_best = collect_rows(synonyms._best_matches(similar_df))
    assert len(expected_pairs) > 1000

    for block_size in (50, 8192):
        index = synonyms.LabelIndex(profiles, scorer, block_size)
        assert_rows(
            index.candidates(index.placed, index.placed).select(
                *PAIR_KEY, "similarity"
            ),
            expected_pairs,
        )
        assert_rows(
            synonyms._best_matches(
                index.candidates(index.placed, index.placed, only_best=True)
            ),
            expected_best,
        )


def test_matches_many_label_variants_without_materializing_all_pairs(spark, tmp_path):
    rows = [["Amber Lantern", "1,010.00", "7.5%"]] * 3
    reports = [
        ("slots", i, [["Game Theme", f"Staked{i}", "Hold %"], *rows])
        for i in range(200)
    ]
    profiles = build_profiles(spark, tmp_path, reports)

    with stored_stages(spark) as stages:
        actual = collect_rows(
            synonyms.match_label_synonyms(profiles).select("label", "canonical_label")
        )

    expected = {f"staked{i}": "staked0" for i in range(200)} | {
        label: label for label in ("game theme", "hold %")
    }
    assert dict(actual) == expected
    assert max(stage_df.count() for _, stage_df in stages) <= len(expected)

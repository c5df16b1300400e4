"""Tests for per-label value counts, using synthetic tables with edge-case cell values."""

from collections import Counter

from gridmill.learning.value_counts import count_values

TABLES_SCHEMA = "series string, sender_id long, trusted boolean, labels array<string>, values array<array<string>>"

# Maps each value to its expected shape and tokens.
EXPECTED_VALUE_FEATURES = {
    "Amber Lantern": ("a a", ["amber", "lantern"]),
    "1,234,567.80": ("9999.99", ["7"]),
    "($ 1,200.50)": ("9999.99", ["4"]),
    "−€1.234,5": ("9999.9", ["1"]),
    "7.5%": ("9.9%", ["1"]),
    "0.1234": ("9.9999", ["1"]),
    "KY-726B": ("a-999a", ["ky"]),
    "B 12": ("a 99", ["2"]),
    "٤٢": ("99", ["0"]),
    "6² Ⅳ": ("9² Ⅳ", ["1"]),
    "ΟΔΟΣ Åsk åsk": ("a a a", ["οδος", "åsk", "åsk"]),
    "İZ": ("a", []),
    "-": ("", ["0"]),
}


def sum_counts(counts_df):
    totals = Counter()
    for *key, count in counts_df.collect():
        totals[tuple(key)] += count
    return totals


def test_counts_value_shapes_and_tokens_across_partitions(spark):
    table = (
        "slots",
        1,
        True,
        list(EXPECTED_VALUE_FEATURES),
        [[value] * 2 for value in EXPECTED_VALUE_FEATURES],
    )
    _, counts_df = count_values(
        spark.createDataFrame([table] * 7, TABLES_SCHEMA).repartition(3)
    )

    expected = Counter()
    for value, (shape, tokens) in EXPECTED_VALUE_FEATURES.items():
        features = [("shapes", shape), *(("tokens", token) for token in tokens)]
        expected.update([("slots", value, *feature) for feature in features] * 14)
    assert sum_counts(counts_df) == expected


def test_profiles_all_columns_but_counts_only_labeled_trusted_columns(spark):
    tables = [
        (
            "slots",
            1,
            True,
            ["theme", None, "empty"],
            [["Elm", "Elm Oak", "Ash"], ["12", "3", "45"], []],
        ),
        ("slots", 2, False, ["theme"], [["Ash 1", "Oak"]]),
        ("slots", 3, True, [], []),
        ("slots", None, True, ["empty"], [None]),
    ]

    for n_partitions in (1, 4):
        profiles_df, counts_df = count_values(
            spark.createDataFrame(tables, TABLES_SCHEMA).coalesce(n_partitions)
        )
        assert {
            row.sender_id: (row.shapes, row.words) for row in profiles_df.collect()
        } == {
            1: (["a", "99", None], ["elm", None, None]),
            2: (["a 9"], ["oak"]),
            3: ([], []),
            None: ([None], [None]),
        }
        assert {key[1:]: count for key, count in sum_counts(counts_df).items()} == {
            ("theme", "shapes", "a"): 2,
            ("theme", "shapes", "a a"): 1,
            ("theme", "tokens", "elm"): 2,
            ("theme", "tokens", "oak"): 1,
            ("theme", "tokens", "ash"): 1,
        }


def test_invalid_utf8_bytes_are_counted_as_replacement_character(spark):
    table_df = spark.createDataFrame(
        [("slots", 1, True, ["theme"], None)], TABLES_SCHEMA
    ).drop("values")
    _, counts_df = count_values(
        table_df.selectExpr("*", "array(array(string(X'456C6DFF37'))) AS values")
    )
    assert sum_counts(counts_df) == {
        ("slots", "theme", "shapes", "a�9"): 1,
        ("slots", "theme", "tokens", "elm"): 1,
    }

"""Tests for payload type coercion, payload versions, surrogate keys and ratios."""

import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from wicketlake.functions.keys import surrogate_key
from wicketlake.functions.payload import with_payload_fields
from wicketlake.functions.ratios import ratio_or_zero, rounded_ratio
from wicketlake.functions.versions import payload_version

PAYLOAD_SCHEMA = (
    "struct<items: array<struct<text: string, number: bigint, flag: boolean>>>"
)

# Each case is a JSON value followed by its expected string, bigint and boolean coercions.
COERCION_CASES = [
    ('" Ash "', " Ash ", None, None),
    ("12", "12", 12, None),
    ('" 12 "', " 12 ", 12, None),
    ('"\\t12"', "\t12", None, None),
    ('"12\\n"', "12\n", None, None),
    ("2.5", None, 3, None),
    ("-2.5", None, -3, None),
    ("2.0", None, 2, None),
    ('"2.49"', "2.49", 2, None),
    ("25e-1", None, 3, None),
    ('"1e2"', "1e2", None, None),
    ("123456789012345678901", "123456789012345678901", None, None),
    ("true", None, None, True),
    ('"true"', "true", None, None),
    ("null", None, None, None),
    ("[1]", None, None, None),
    ('"[1]"', "[1]", None, None),
    ('{"a": 1}', None, None, None),
    ('""', "", None, None),
]

SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(10**12), 10**12),
    st.floats(-1e6, 1e6),
    st.text('0159.- +eAé[{"\\', max_size=5),
)
VALUES = st.one_of(
    SCALARS, st.lists(SCALARS, max_size=2), st.fixed_dictionaries({"a": SCALARS})
)
ITEMS = st.one_of(
    VALUES, st.dictionaries(st.sampled_from(["text", "number", "flag"]), VALUES)
)


def read(spark, payloads):
    payloads_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "raw_payload string"
    )
    return [
        row.items and [tuple(item or [None] * 3) for item in row.items]
        for row in with_payload_fields(payloads_df, PAYLOAD_SCHEMA).collect()
    ]


@pytest.mark.parametrize(
    ("position", "field"), [(0, "text"), (1, "number"), (2, "flag")]
)
def test_coerces_json_values_to_field_type(spark, position, field):
    parsed = read(
        spark,
        [f'{{"items": [{{"{field}": {value}}}]}}' for value, *_ in COERCION_CASES],
    )

    assert [items[0][position] for items in parsed] == [
        row[position + 1] for row in COERCION_CASES
    ]


def test_malformed_json_parses_to_null(spark):
    valid = '{"items": [{"number": 1}], "more": 2}'
    # Deliberately corrupted for the test.
    malformed = [
        valid[:-1],
        valid + "}",
        valid + " x",
        valid * 2,
        valid.replace("2", "NaN"),
        "",
    ]

    assert read(spark, [valid, *malformed]) == [[(None, 1, None)]] + [None] * len(
        malformed
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.lists(ITEMS, max_size=3), min_size=30, max_size=60))
def test_payload_coercion_matches_reference(spark, payloads):
    def coerce_item(item):
        fields = item if type(item) is dict else {}
        text, number, flag = map(fields.get, ["text", "number", "flag"])
        is_numeric_str = type(number) is str and re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+) *", number
        )
        is_number = is_numeric_str or type(number) in (int, float)
        return (
            str(text) if type(text) in (str, int) else None,
            (
                int(Decimal(str(number)).to_integral_value(ROUND_HALF_UP))
                if is_number
                else None
            ),
            flag if type(flag) is bool else None,
        )

    parsed = read(spark, [json.dumps({"items": items}) for items in payloads])

    assert parsed == [[coerce_item(item) for item in items] for items in payloads]


def test_payload_version_changes_only_when_json_value_changes(spark):
    equivalence_groups = [
        ['{"a": 2.50, "b": "é"}', '{"b":"\\u00e9","a":25e-1}'],
        ['{"a": "2.5", "b": "é"}'],
        ["[100, 0]", "[1e2, -0.0]", "[100.00, 0]"],
        ["[0, 100]"],
        ["[100, false]"],
        ["0.10000000000000000000000000000001"],
        ["0.1"],
        ['{"cut', '{"cut'],
        ['{ "cut'],
    ]
    rows = [
        (group, text)
        for group, texts in enumerate(equivalence_groups)
        for text in texts
    ]
    versions_df = spark.createDataFrame(rows, "group int, text string").select(
        "group", payload_version("text").alias("version")
    )

    assert (
        versions_df.distinct().count()
        == versions_df.select("version").distinct().count()
        == 9
    )


def test_surrogate_key_hashes_concatenated_values_and_handles_nulls(spark):
    df = spark.createDataFrame([("é", None, 7)], "a string, b string, c int")

    key = df.select(surrogate_key("a", "b", "c")).first()[0]

    assert key == hashlib.md5("é-__null__-7".encode()).hexdigest()


def test_ratios_round_half_away_from_zero(spark):
    pairs = [(201, 200), (-201, 200), (1, 3), (-1, 1000), (5, 0), (None, 2)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")

    rounded_rows = df.select(rounded_ratio(col("n"), col("d"), 2)).collect()
    zero_filled_rows = df.select(ratio_or_zero(col("n"), col("d"))).collect()

    assert [row[0] for row in rounded_rows] == [1.01, -1.01, 0.33, 0.0, None, None]
    assert [row[0] for row in zero_filled_rows][-3:] == [-0.001, 0.0, 0.0]

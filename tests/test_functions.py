import csv
import io
import random
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from musterbook.functions.convert import CONVERTERS, replace_empty_string
from musterbook.functions.delimited import (
    clean_name,
    first_record,
    has_records,
    split_fields,
    split_records,
)
from musterbook.functions.text import search_form, shorten
from tests.row_by_row import parse_pipe_delimited

VALID_PARSE_CASES = {
    "int": {
        "7": 7,
        " +02\t": 2,
        "\x0b-5\x0c\r\n": -5,
        "0" * 20 + "1": 1,
        "-2147483648": -(2**31),
    },
    "boolean": {
        "true": True,
        "tRuE": True,
        "false": False,
        " true": False,
        "true\n": False,
        "yes": False,
        "1": False,
    },
    "date": {
        "9.7.2025": date(2025, 7, 9),
        "29.02.2024 0:00\n": date(2024, 2, 29),
        "10.10.1582": date(1582, 10, 10),
    },
    "timestamp_ntz": {"2025-3-9 2:30:5": datetime(2025, 3, 9, 2, 30, 5)},
}
INVALID_PARSE_INPUTS = {
    "int": [
        " ",
        "+",
        "-",
        "x",
        ":",
        "2.0",
        "1e2",
        "1_0",
        "1 2",
        "+-1",
        "٢",
        "\xa02",
        "\x002",
        "2147483648",
    ],
    "boolean": [],
    "date": [
        "29.2.2023",
        "0.1.2025",
        "1.1.0000",
        "1.2.25",
        "1.2.20250",
        " 1.2.2025",
        "1.2.2025\n",
        "2025-02-01",
    ],
    "timestamp_ntz": [
        *(
            "2025-07-09",
            "2025-07-09T1:2:3",
            "2025-07-09  1:2:3",
            " 2025-07-09 1:2:3",
            "2025-07-09 1:2:3\n",
        ),
        *(
            "2025-07-09 1:2:3.5",
            "2025-02-30 0:0:0",
            "2025-1-1 24:0:0",
            "2025-1-1 23:59:60",
            "0000-1-1 0:0:0",
        ),
    ],
}


def apply(spark, column_fn, texts) -> list:
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [
        value
        for _, value in sorted(df.select("place", column_fn(F.col("text"))).collect())
    ]


def parsed(text):
    return F.transform(split_records(text), split_fields)


@pytest.mark.parametrize("kind", CONVERTERS)
def test_converters_parse_only_supported_formats(spark, kind):
    expected = VALID_PARSE_CASES[kind] | dict.fromkeys(
        [None, "", *INVALID_PARSE_INPUTS[kind]]
    )
    assert dict(zip(expected, apply(spark, CONVERTERS[kind], expected))) == expected


def test_replace_empty_string_preserves_whitespace_and_null(spark):
    assert apply(
        spark, lambda text: replace_empty_string(text, "UN"), ["", " ", None, "x"]
    ) == ["UN", " ", None, "x"]


def test_shorten_counts_code_points(spark):
    emoji = "\N{GRINNING FACE}"
    assert apply(spark, shorten, [emoji * 50, emoji * 51, None]) == [
        emoji * 50,
        emoji * 47 + "...",
        None,
    ]


def test_search_form_normalizes_only_ascii_case_and_spaces(spark):
    assert apply(spark, search_form, [" ÉCLAIR ", "\tA"]) == ["Éclair", "\ta"]


def test_clean_name_removes_bom_before_trimming_whitespace(spark):
    assert apply(
        spark, clean_name, ["\ufeff i\ufeffd \ufeff\xa0", " a b\r", "\ufeff"]
    ) == ["id", "a b", ""]


def test_parser_matches_reference_on_all_short_inputs(spark):
    texts = [
        "".join(chars) for size in range(7) for chars in product('a|"\r\n', repeat=size)
    ]
    expected = [parse_pipe_delimited(text) for text in texts]
    assert apply(spark, parsed, texts) == expected
    headers = apply(
        spark,
        lambda text: F.when(has_records(text), split_fields(first_record(text))),
        texts,
    )
    assert headers == [records[0] if records else None for records in expected]


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('aé|"\r\n\\ \x00\u2028', k=size)) for size in (3, 0, 9)]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|").writerows(records)
    assert apply(spark, parsed, [buffer.getvalue()]) == [records]


def test_large_fields_and_records_do_not_overflow_the_stack(spark):
    text = '"' + 'a""|\n' * 300_000 + '"|' + "x|" * 100_000
    assert apply(spark, parsed, [text]) == [[['a"|\n' * 300_000, *["x"] * 100_000, ""]]]

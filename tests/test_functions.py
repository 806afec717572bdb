"""Column functions on small hand-built inputs, including odd and dirty values."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalog_rank.functions import (
    CAST_SCHEMA,
    GENRE_SCHEMA,
    display_name,
    epoch_seconds_to_timestamp,
    extract_year,
    lenient_double,
    lenient_long,
    name_key,
    parse_records,
    split_terms,
    split_terms_py,
    tag_name,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


LONG_CASES = {
    " 12 ": 12,
    "12.7": 12,
    "-3.9": -3,
    "+5": 5,
    "12.": None,
    "007": 7,
    "1e2": None,
    "1987-08-21": None,
    "": None,
    "abc": None,
    "99999999999999999999": None,
    None: None,
}


def test_lenient_long(spark):
    assert one_column(spark, list(LONG_CASES), lenient_long) == list(LONG_CASES.values())


def test_lenient_double(spark):
    values = ["7.5", " 3.5 ", "1e2", "-1", "0", "10", "3,5", "abc", "", "1d", None, ".5", "12.", "12.e1", "inf", "-inf"]
    expected = [7.5, 3.5, 100.0, -1.0, 0.0, 10.0, None, None, None, None, None, 0.5, None, None, None, None]
    assert one_column(spark, values, lenient_double) == expected
    special = one_column(spark, ["NaN", "Infinity", "-Infinity"], lenient_double)
    assert math.isnan(special[0]) and special[1] == math.inf and special[2] == -math.inf


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_readings_ignore_ansi_mode(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert one_column(spark, list(LONG_CASES), lenient_long) == list(LONG_CASES.values())
        assert one_column(spark, ["abc", "1995-14-40", "", "x1995"], extract_year) == [None, 1995, None, None]
        assert one_column(spark, ["3,5", "10.1"], lenient_double) == [None, 10.1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_extract_year(spark):
    values = ["1995-14-40", "2001", "10/30/1995", "", " 1995-01-01", None, "1995-13-45"]
    assert one_column(spark, values, extract_year) == [1995, 2001, None, None, None, None, 1995]


def test_name_key(spark):
    values = ["Ann  LEE ", "  ", "Élan  Ostwyn", "ann\tlee", "Ann Lee"]
    assert one_column(spark, values, name_key) == ["ann lee", "", "élan ostwyn", "ann lee", "ann lee"]


def test_display_name(spark):
    values = ["o'neil McCoy", "ANN LEE", " ann  lee ", "ann lee", "élan"]
    expected = ["O'neil Mccoy", "Ann Lee", "Ann  Lee", "Ann lee", "Élan"]
    assert one_column(spark, values, display_name) == expected


def test_tag_name(spark):
    values = ["TV Movie", "sci-fi", " Drama ", "science   FICTION", None]
    assert one_column(spark, values, tag_name) == ["Tv Movie", "Sci-fi", "Drama", "Science Fiction", None]


def test_split_terms(spark):
    df = spark.createDataFrame(
        [("Drama, drama, ,",), (None,), ("a, ,b,",), ("",), ("noir musical,Noir  Musical",)], "x string"
    )
    genres = [r[0] for r in df.select(split_terms(F.col("x"), "genre")).collect()]
    assert genres == [["Drama"], [], ["A", "B"], [], ["Noir Musical"]]
    names = [r[0] for r in df.select(split_terms(F.col("x"), "name")).collect()]
    assert names == [["drama"], [], ["a", "b"], [], ["noir musical"]]


TERM_TEXT = st.text(
    alphabet=st.sampled_from(list("aBcÉé ,\t  　xY'-ÖöǆİΣσ")), max_size=24
)


@settings(max_examples=40, deadline=None)
@given(texts=st.lists(TERM_TEXT, min_size=1, max_size=8))
def test_request_normalization_agrees_with_index_side(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    rows = df.select(split_terms(F.col("x"), "name"), split_terms(F.col("x"), "genre")).collect()
    for text, row in zip(texts, rows):
        assert row[0] == split_terms_py(text, "name")
        assert row[1] == split_terms_py(text, "genre")


def parse(spark, cells, schema, repair=True):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    return [r[0] for r in df.select(parse_records(F.col("c"), schema, repair)).collect()]


def test_nested_none_and_escapes(spark):
    cells = [
        "[{'id': 1, 'name': 'a', 'profile_path': None}]",
        "[{'id': 2, 'name': 'x: None, y', 'profile_path': None}]",
        "[{'id': 3, 'name': 'Ann\\xa0Lee', 'character': 'it\\'s'}]",
        "[{'id': None, 'name': \"O'Neil\", 'character': 'line\\nbreak'}]",
        '[{"id": 5, "name": "json", "order": 2, "profile_path": null}]',
    ]
    got = parse(spark, cells, CAST_SCHEMA)
    assert got[0][0]["id"] == 1 and got[0][0]["profile_path"] is None
    assert got[1][0]["name"] == "x: None, y"
    assert got[2][0]["name"] == "Ann Lee" and got[2][0]["character"] == "it's"
    assert got[3][0]["id"] is None and got[3][0]["name"] == "O'Neil"
    assert got[3][0]["character"] == "line\nbreak"
    assert got[4][0]["order"] == 2


def test_nested_text_keeps_raw_tabs(spark):
    # made up for the test: a character name with a tab that nobody escaped
    got = parse(spark, ["[{'id': 1, 'name': 'Ann\tLee', 'profile_path': None}, {'id': 2, 'name': \"Bo\tKim's\"}]"], CAST_SCHEMA)
    assert [r["name"] for r in got[0]] == ["Ann\tLee", "Bo\tKim's"]


def test_nested_malformed_cells_are_null(spark):
    cells = [
        "[{'id': 1, 'name': 'a'}, {'id': 2, 'na",
        "[nan]",
        "Drama",
        "{'id': 1, 'name': 'a'}",
        "[{'id': 1}] junk",
        None,
    ]
    assert parse(spark, cells, GENRE_SCHEMA) == [None] * len(cells)
    assert parse(spark, ["[]"], GENRE_SCHEMA) == [[]]


def test_nested_field_of_another_type_is_null(spark):
    got = parse(spark, ["[{'id': '7', 'name': 'a'}, {'id': 8, 'name': 'b'}]"], GENRE_SCHEMA)
    assert [(r["id"], r["name"]) for r in got[0]] == [(None, "a"), (8, "b")]


def test_nested_without_repair_loses_the_array(spark):
    cell = "[{'id': 1, 'name': 'a', 'profile_path': None}]"
    assert parse(spark, [cell], CAST_SCHEMA, repair=False) == [None]


def test_epoch_instants_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1699162200,), (1699165800,)], "s long")
        seconds = [
            r[0]
            for r in df.select(F.unix_timestamp(epoch_seconds_to_timestamp(F.col("s"))).alias("u")).collect()
        ]
        assert seconds == [1699162200, 1699165800]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


# Text for made-up credit records: quotes, backslashes, control characters,
# the word None, non-ASCII letters and a no-break space.
RECORD_TEXT = st.text(
    alphabet=st.sampled_from(list("aZ '\"\\\t\n\x01\x7fNone,:{}[]éß  中")), max_size=12
)
CAST_RECORD = st.fixed_dictionaries(
    {
        "cast_id": st.integers(0, 10**6),
        "character": st.one_of(st.none(), RECORD_TEXT),
        "credit_id": RECORD_TEXT,
        "gender": st.integers(0, 2),
        "id": st.one_of(st.none(), st.integers(1, 2**40)),
        "name": st.one_of(st.none(), RECORD_TEXT),
        "order": st.integers(0, 300),
        "profile_path": st.one_of(st.none(), RECORD_TEXT),
    }
)


@settings(max_examples=30, deadline=None)
@given(cells=st.lists(st.lists(CAST_RECORD, max_size=4), min_size=1, max_size=6))
def test_nested_cells_round_trip_python_literals(spark, cells):
    import ast

    texts = [repr(cell) for cell in cells]
    got = parse(spark, texts, CAST_SCHEMA)
    fields = [f.name for f in CAST_SCHEMA.elementType.fields]
    for text, parsed in zip(texts, got):
        expected = [tuple(record[f] for f in fields) for record in ast.literal_eval(text)]
        assert [tuple(r) for r in parsed] == expected, text


NUMBER_TEXT = st.text(alphabet=st.sampled_from(list("0123456789+-.eE ,\tx ")), max_size=10)
_PY_SPACE = "".join(chr(c) for c in (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0))


def long_by_rule(text):
    """Plain-Python statement of the integer reading, for comparison."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(?:\.[0-9]+)?", text.strip(_PY_SPACE))
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def double_by_rule(text):
    """Plain-Python statement of the double reading of decimal text, for comparison."""
    import re

    if text is None:
        return None
    core = text.strip(_PY_SPACE)
    if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", core):
        return None
    return float(core)


@settings(max_examples=40, deadline=None)
@given(texts=st.lists(NUMBER_TEXT, min_size=1, max_size=20))
def test_lenient_readings_match_the_rules(spark, texts):
    longs = one_column(spark, texts, lenient_long)
    doubles = one_column(spark, texts, lenient_double)
    for text, got_long, got_double in zip(texts, longs, doubles):
        assert got_long == long_by_rule(text), text
        assert got_double == double_by_rule(text), text

"""Parsing of nested cells: lists of records written as JSON or Python literals.

Spark's JSON reader already accepts single-quoted strings. Two Python habits
still break it: the bare word ``None`` (which would null the whole array) and
``\\xNN`` escapes. Both are rewritten to JSON with regular expressions that skip
over quoted text, so a ``None`` inside a name stays text. The rewrite and the
parse are column expressions; no row goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

GENRE_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
        ]
    )
)

CAST_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("cast_id", T.LongType()),
            T.StructField("character", T.StringType()),
            T.StructField("credit_id", T.StringType()),
            T.StructField("gender", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("order", T.IntegerType()),
            T.StructField("profile_path", T.StringType()),
        ]
    )
)

CREW_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("credit_id", T.StringType()),
            T.StructField("department", T.StringType()),
            T.StructField("gender", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("job", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("profile_path", T.StringType()),
        ]
    )
)

# A bare None outside quoted strings. \G chains the matches, and the group
# consumes whole quoted strings, so text inside quotes is never touched.
BARE_NONE = (
    r"""\G((?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"N]++|N(?!one\b))*+)None\b"""
)
BARE_NONE_REPLACEMENT = "$1null"

# A number, truth value, record or list where a text belongs, which the JSON reader would turn into text.
TEXT_FIELDS = sorted(
    {f.name for s in (GENRE_SCHEMA, CAST_SCHEMA, CREW_SCHEMA) for f in s.elementType if f.dataType == T.StringType()}
)
QUOTED = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
TEXT_KEY = rf"""['"](?:{"|".join(TEXT_FIELDS)})['"]\s*+:\s*+(?=[-0-9tf{{\[])"""
OTHER_VALUE = (
    r"(?:-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false"
    rf"""|\{{(?:{QUOTED}|[^'"{{}}])*+\}}|\[(?:{QUOTED}|[^'"\[\]])*+\])(?=\s*+[,}}])"""
)
MISPLACED_VALUE = rf"""(?s)\G((?:(?!{TEXT_KEY})(?:{QUOTED}|[^'"]++))*+{TEXT_KEY}){OTHER_VALUE}"""

# A \xNN escape preceded by an even number of backslashes.
HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
HEX_ESCAPE_REPLACEMENT = r"$1\\u00$2"

# The whole cell must be one bracketed list: outside quoted text, the bracket that closes the first one ends it.
FLAT = rf"""(?:{QUOTED}|[^'"\[\]]++)*+"""
LIST_SHAPE = rf"(?s)^\s*\[{FLAT}(?:\[{FLAT}\]{FLAT})*+\]\s*$"

JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowNonNumericNumbers": "false",
    # A tab inside quotes is part of the text, as in a Python literal.
    "allowUnquotedControlChars": "true",
    "mode": "PERMISSIVE",
}


def repair_python_literal(c: Column) -> Column:
    """Rewrite Python-literal habits (bare None, \\xNN) into JSON."""
    no_none = F.regexp_replace(c, BARE_NONE, BARE_NONE_REPLACEMENT)
    return F.regexp_replace(no_none, HEX_ESCAPE, HEX_ESCAPE_REPLACEMENT)


def parse_records(c: Column, schema: T.ArrayType, repair: bool = True) -> Column:
    """Parse a nested cell into an array of records; bad syntax gives null.

    Fields map by name; a missing field, or one of an incompatible type, is null.
    ``repair=False`` parses the text as it is, so a single bare ``None`` nulls
    the whole array.
    """
    text = repair_python_literal(c) if repair else c
    text = F.when(text.rlike(TEXT_KEY), F.regexp_replace(text, MISPLACED_VALUE, "$1null")).otherwise(text)
    parsed = F.from_json(text, schema, JSON_OPTIONS)
    return F.when(c.rlike(LIST_SHAPE), parsed)

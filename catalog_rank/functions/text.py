"""Text normalization shared by the index side and the request side.

Every expression here is a built-in Spark column expression, so it runs inside
whole-stage code generation. The plain-Python twins (``*_py``) normalize a
request given as text on the driver; they follow the same rules character for
character so that a term typed by a user meets the stored key exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)

# One character class in the \x{...} form, which both Java regular expressions
# (Spark) and RE2 (DuckDB) accept.
WHITE_SPACE_CLASS = "[" + "".join(f"\\x{{{cp:X}}}" for cp in WHITE_SPACE_CODE_POINTS) + "]"
WHITE_SPACE_RUN = WHITE_SPACE_CLASS + "+"

_PY_WHITE_SPACE_RUN = re.compile(
    "[" + "".join(re.escape(chr(cp)) for cp in WHITE_SPACE_CODE_POINTS) + "]+"
)


def collapse_white_space(c: Column) -> Column:
    """Every run of Unicode white space becomes one ASCII space."""
    return F.regexp_replace(c, WHITE_SPACE_RUN, " ")


def name_key(c: Column) -> Column:
    """Matching key of a person name: white space collapsed, trimmed, lower-cased."""
    return F.lower(F.trim(collapse_white_space(c)))


def display_name(c: Column) -> Column:
    """Display form of a credited name: ASCII spaces trimmed, then title-cased.

    Only the ASCII space separates words; other white space stays as it is.
    """
    return F.initcap(F.trim(c))


def tag_name(c: Column) -> Column:
    """Stored form of a genre tag, and of a requested genre term."""
    return F.initcap(F.trim(collapse_white_space(c)))


def split_terms(c: Column, kind: str) -> Column:
    """Comma-separated request text to a normalized, deduplicated term array.

    ``kind`` is ``"name"`` (terms become name keys) or ``"genre"`` (terms become
    tag names). Blank pieces are dropped; duplicates after normalization keep
    their first occurrence. Null text gives an empty array.
    """
    normalize = {"name": name_key, "genre": tag_name}[kind]
    pieces = F.split(F.coalesce(c, F.lit("")), ",")
    terms = F.transform(pieces, normalize)
    return F.array_distinct(F.filter(terms, lambda t: t != F.lit("")))


def _title_case_py(s: str) -> str:
    # Each word, separated by the ASCII space only, is lower-cased as a whole
    # (so context rules such as the final sigma see the word), then its first
    # character is replaced by its title-case form (full Unicode mapping).
    def word(w: str) -> str:
        if not w:
            return w
        return w[0].title() + w.lower()[len(w[0].lower()):]

    return " ".join(word(w) for w in s.split(" "))


def name_key_py(s: str) -> str:
    return _PY_WHITE_SPACE_RUN.sub(" ", s).strip(" ").lower()


def tag_name_py(s: str) -> str:
    return _title_case_py(_PY_WHITE_SPACE_RUN.sub(" ", s).strip(" "))


def split_terms_py(text: str | None, kind: str) -> list[str]:
    """Driver-side twin of :func:`split_terms` for a request given as text."""
    if text is None:
        return []
    normalize = {"name": name_key_py, "genre": tag_name_py}[kind]
    out: list[str] = []
    for piece in text.split(","):
        term = normalize(piece)
        if term and term not in out:
            out.append(term)
    return out

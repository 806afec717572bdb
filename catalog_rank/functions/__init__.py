"""Column expressions: text normalization, lenient casts, nested parsing, scoring."""

from catalog_rank.functions.nested import (
    CAST_SCHEMA,
    CREW_SCHEMA,
    GENRE_SCHEMA,
    parse_records,
    repair_python_literal,
)
from catalog_rank.functions.numbers import (
    epoch_seconds_to_timestamp,
    extract_year,
    lenient_double,
    lenient_long,
)
from catalog_rank.functions.scoring import (
    DEFAULT_WEIGHTS,
    Weights,
    explanation,
    match_fraction,
    rating_z,
    recency,
    result_order,
    weighted_score,
)
from catalog_rank.functions.text import (
    display_name,
    name_key,
    name_key_py,
    split_terms,
    split_terms_py,
    tag_name,
    tag_name_py,
)

__all__ = [
    "CAST_SCHEMA",
    "CREW_SCHEMA",
    "DEFAULT_WEIGHTS",
    "GENRE_SCHEMA",
    "Weights",
    "display_name",
    "epoch_seconds_to_timestamp",
    "explanation",
    "extract_year",
    "lenient_double",
    "lenient_long",
    "match_fraction",
    "name_key",
    "name_key_py",
    "parse_records",
    "rating_z",
    "recency",
    "repair_python_literal",
    "result_order",
    "split_terms",
    "split_terms_py",
    "tag_name",
    "tag_name_py",
    "weighted_score",
]

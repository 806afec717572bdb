"""Quality rules whose thresholds adapt to the language and source of a text.

A fixed cut-off that suits prose drops half of a source of tables and lets the
junk of a terse source pass. Here every measure gets its threshold from the
distribution of that measure among the texts of the same language and source:
what lies far above the bulk of its peers is dropped. The distributions are
quantile sketches, which Spark merges from partial ones, so neither a large
source nor many sources cost a sort.

The bulk reaches up to the first gap among the upper quantiles, so it takes in
a long tail of ordinary texts but not a heap of junk beyond it. Short texts
scatter more than long ones and may lie further above the bulk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_rank.llm.storage import stored
from catalog_rank.llm.words import words

MIN_WORDS = 50
#: Words in repeated three-word windows, in percent, above which a text always fails.
MAX_REPEATED = 50
#: Measures with adaptive thresholds: what each is a share or mean of, and how many of its counts come together.
#: Symbols come in runs, one repeated window adds up to six words, and letters come in words of uneven length.
MEASURES = {
    "symbol_share": ("word_chars", 3),
    "duplicate_line_share": ("n_lines", 1),
    "repeated_share": ("n_words", 6),
    "word_length": ("n_words", 2),
}
#: Upper quantiles among which the bulk of a group ends.
UPPER = [q / 100 for q in range(75, 100)]
#: A gap in a group, and a text's distance above the bulk, count from this many times the scatter.
REACH = 1.5
#: Texts at which a group's own distribution weighs as much as that of its language.
GROUP_ROWS = 100


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(found: Column) -> Column:
    """Number of words inside three-word windows that the list ``found`` holds more than once.

    Each repeated window adds the words that the one before it didn't cover.
    """
    starts = F.sequence(F.lit(0), F.size(found) - 3)
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))

    def places(hashes: Column, again: Column) -> Column:
        """Where ``hashes`` has one of ``again``: looked up if these are few, else by sorting."""
        looked_up = F.filter(F.transform(hashes, lambda h, i: F.when(F.array_contains(again, h), i)), lambda i: i.isNotNull())

        def neighbours(ordered: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, j)["h"], F.lit(False))

            return F.sort_array(F.transform(F.filter(ordered, lambda _, i: same(i, i - 1) | same(i, i + 1)), lambda w: w["i"]))

        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(again) <= 50, looked_up).otherwise(_named(placed, neighbours))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda place, i: F.least(place - F.coalesce(F.get(at, i - 1), F.lit(-3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda so_far, step: so_far + step)

    def counted(hashes: Column) -> Column:
        again = _named(F.sort_array(hashes), lambda s: F.filter(s, lambda h, i: h == F.get(s, i - 1)))
        return _named(again, lambda a: F.when(F.size(a) == 0, F.lit(0)).otherwise(_named(places(hashes, a), covered)))

    return F.when(F.size(found) < 4, F.lit(0)).otherwise(_named(windows, counted)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the plain counts of every text; a null text has no words.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters of ``[#*$%&|<>]``; ``n_dup_lines``, the lines with a word that
    equal an earlier line; ``n_repeat_words``, the words in repeated windows of
    three words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select("doc_id", "lang", "source", text.alias("text"))
        .select("doc_id", "lang", "source", "text", words(F.col("text")).alias("words"), lines.alias("lines"))
        .select(
            "doc_id",
            "lang",
            "source",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").cast("long").alias("n_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
        )
    )


def _shares(counts: DataFrame) -> DataFrame:
    some_words, some_lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return counts.withColumns(
        {
            "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "duplicate_line_share": F.col("n_dup_lines") / some_lines,
            "repeated_share": F.col("n_repeat_words") / some_words,
            "word_length": F.col("word_chars") / some_words,
        }
    )


def _evened(measure: str) -> Column:
    """The measure on a scale where its scatter depends on the text's length only, not on the value."""
    root = F.sqrt(measure)
    return root if measure == "word_length" else F.asin(root)


def _scatter(measure: str) -> Column:
    """Twice the standard deviation of the evened measure in texts of this length."""
    counted, together = MEASURES[measure]
    return F.sqrt(together / F.greatest(counted, F.lit(1)))


def thresholds(counts: DataFrame) -> DataFrame:
    """Where the bulk of each ``lang`` and ``source`` ends, and its mean scatter.

    These are the columns ``bulk_<measure>`` and ``scatter_<measure>``, on the
    evened scale. A group of few texts tells little, so what its own sketch says
    is averaged with what the merged sketches of all sources in its language
    say, weighing more the more texts it has.
    """
    groups = counts.groupBy("lang", "source").agg(
        F.count("*").alias("rows"),
        *(F.kll_sketch_agg_double(_evened(m)).alias(m) for m in MEASURES),
        *(F.sum(_scatter(m)).alias(f"sum_{m}") for m in MEASURES),
    )
    groups = stored(groups, "quality-sketches")
    languages = groups.groupBy(F.col("lang").alias("all_lang")).agg(
        F.sum("rows").alias("all_rows"),
        *(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES),
        *(F.sum(f"sum_{m}").alias(f"all_sum_{m}") for m in MEASURES),
    )

    def averaged(own: Column, everyone: Column) -> Column:
        return (F.col("rows") * own + GROUP_ROWS * everyone) / (F.col("rows") + GROUP_ROWS)

    def bulk(measure: str) -> Column:
        def further(end: Column, value: Column) -> Column:
            return F.when(end.isNull() | (value - end <= REACH * F.col(f"scatter_{measure}")), value).otherwise(end)

        def end_of(sketch: str) -> Column:
            upper = F.kll_sketch_get_quantile_double(sketch, F.lit(UPPER))
            return F.aggregate(upper, F.lit(None).cast("double"), further)

        return averaged(end_of(measure), end_of(f"all_{measure}")).alias(f"bulk_{measure}")

    scatter = {f"scatter_{m}": averaged(F.col(f"sum_{m}") / F.col("rows"), F.col(f"all_sum_{m}") / F.col("all_rows")) for m in MEASURES}
    return groups.join(languages, F.col("lang").eqNullSafe(F.col("all_lang"))).withColumns(scatter).select(
        F.col("lang").alias("for_lang"), F.col("source").alias("for_source"), *map(bulk, MEASURES), *scatter
    )


def judged(docs: DataFrame) -> DataFrame:
    """The counts of every document and whether it is kept.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``; returns ``doc_id``,
    the counts of :func:`measured`, ``base_failed`` (under 50 words, or over
    half of the words in repeated windows) and ``kept``: false for those, and
    for texts beyond a threshold of their language and source. Null languages
    and sources are groups like any other. Repeated rows come back repeated.
    """
    counts = _shares(stored(measured(docs), "quality-counts"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    limits = stored(thresholds(counts.where("not base_failed")), "quality-thresholds")
    within = F.lit(True)
    for measure in MEASURES:
        # However long a text is, it isn't held to less than half its group's scatter.
        scatter = F.greatest(_scatter(measure), F.col(f"scatter_{measure}") / 2)
        within &= F.coalesce(_evened(measure) <= F.col(f"bulk_{measure}") + REACH * scatter, F.lit(True))
    same_group = F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source"))
    return counts.join(limits, same_group, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & within).alias("kept"),
        *MEASURES,
    )

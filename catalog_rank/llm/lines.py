"""Removing passages that repeat from earlier in the corpus.

Passages get pasted into the middle of paragraphs and wrapped anew, so the
stored lines of two copies need not agree. The lines compared here are
therefore all runs of ``LINE_WORDS`` words, one from each word on.

Among any ``WINDOW_LINES`` neighbouring lines, the one with the smallest hash is
a fingerprint. A passage of as many words as such a window spans (50) holds a
whole window, so all its copies have a fingerprint in common. Joining
fingerprints leads from each later place to the first one; fingerprints that
follow one another at the same distance from the first place make up a run,
which is extended word by word both ways and deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.llm.language_model import FACTOR, blocks, mixed
from catalog_rank.llm.storage import stored

#: Repeats of fewer words are never touched.
LINE_WORDS = 35
#: Repeats of ``LINE_WORDS + WINDOW_LINES - 1`` words or more are always found.
WINDOW_LINES = 16
#: Words by which a run can go on beyond its first and last fingerprint.
BEYOND = WINDOW_LINES - 1

INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def line_hashes(words: np.ndarray) -> np.ndarray:
    """The hash of each run of ``LINE_WORDS`` among the word hashes ``words``."""
    up, down = (np.multiply.accumulate(np.full(len(words), f)) for f in (FACTOR, INVERSE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up)))
    return mixed((sums[LINE_WORDS:] - sums[:-LINE_WORDS]) * down[: len(words) - LINE_WORDS + 1])


def fingerprint_places(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the fingerprints in ``words``, and their hashes.

    ``words`` holds texts of ``sizes`` tokens one after another, of which each one's last is no word.
    """
    windows = len(words) - LINE_WORDS - WINDOW_LINES + 2
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lines = line_hashes(words)
    least, where = lines[:windows].copy(), np.arange(windows)
    for ahead in range(1, WINDOW_LINES):
        smaller = lines[ahead : windows + ahead] < least
        least[smaller] = lines[ahead : windows + ahead][smaller]
        where[smaller] = np.flatnonzero(smaller) + ahead
    words_left = np.repeat(np.cumsum(sizes) - 1, sizes)[:windows] - np.arange(windows)
    places = np.unique(where[words_left >= LINE_WORDS + WINDOW_LINES - 1])
    return places, lines[places]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words, sizes in blocks(iter([batch])):
            places, lines = fingerprint_places(words, sizes)
            starts = np.cumsum(sizes) - sizes
            text = np.searchsorted(starts, places, "right") - 1
            at = (rows.column("version").to_numpy()[text] << 32) + places - starts[text]
            ids = rows.column("doc_id").to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (lines.view(np.int64), ids, at)], ["line", "doc_id", "at"])


def _version() -> Column:
    """Tells texts apart that share an id. Places in a text are counted from its version on."""
    return F.crc32("text").bitwiseAND(F.lit((1 << 31) - 1)).alias("version")


def _surroundings(version: Column, text: Column, runs: Column) -> Column:
    """The words before and after each of ``runs`` that belongs to this version of the text."""

    def of_rows(versions: pa.Array, texts: pa.Array, runs: pa.Array) -> pa.Array:
        found = []
        for version, text, asked in zip(versions.to_pylist(), texts.cast(pa.binary()), runs.to_pylist(), strict=True):
            words, around = text.as_py().lower().split(), []
            for run in asked:
                if run["start"] >> 32 == version:
                    start, end = (run[k] - (version << 32) for k in ("start", "end"))
                    before, after = words[max(0, start - BEYOND) : start], words[end : end + BEYOND]
                    around.append(run | {"before": b" ".join(before).decode(), "after": b" ".join(after).decode()})
            found.append(around)
        return pa.array(found, pa.list_(pa.struct([*((c, pa.int64()) for c in ("start", "end")), ("before", pa.string()), ("after", pa.string())])))

    return F.arrow_udf(of_rows, "array<struct<start: bigint, end: bigint, before: string, after: string>>")(version, text, runs)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Later repeats: ``doc_id``, and in ``runs`` where each starts and ends and the words around its first place."""
    named = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text", _version())
    prints = stored(named.mapInArrow(_fingerprints, "line long, doc_id long, at long"), "line-fingerprints")
    first = prints.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max(F.struct("doc_id", "at")).alias("last"))
    first = stored(first.where("first < last").select("line", "first"), "line-first-places")

    # The tables joined here grow with the corpus: they are never sent whole to every executor.
    matches = prints.join(first.hint("merge"), "line").where(F.struct("doc_id", "at") > F.col("first"))
    alike = Window.partitionBy("doc_id", "first_id", "shift").orderBy("at")
    run = (F.col("at") - F.lag("at").over(alike) > LINE_WORDS).cast("int")
    runs = (
        matches.select("doc_id", "at", F.col("first.doc_id").alias("first_id"), (F.col("at") - F.col("first.at")).alias("shift"))
        .withColumn("new", F.coalesce(run, F.lit(0)))
        .withColumn("run", F.sum("new").over(alike))
        .groupBy("doc_id", "first_id", "shift", "run")
        .agg(F.min("at").alias("from"), (F.max("at") + LINE_WORDS).alias("to"))
        .select("doc_id", "from", "to", "first_id", (F.col("from") - F.col("shift")).alias("start"), (F.col("to") - F.col("shift")).alias("end"))
    )
    runs = stored(runs, "line-runs")

    asked = runs.groupBy("first_id").agg(F.collect_set(F.struct("start", "end")).alias("asked"))
    around = (
        named.join(asked.hint("merge"), F.col("doc_id") == F.col("first_id"))
        .select("first_id", F.inline(_surroundings(F.col("version"), F.col("text"), F.col("asked"))))
        .distinct()
    )
    return (
        runs.join(stored(around, "line-surroundings").hint("merge"), ["first_id", "start", "end"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("from", "to", "before", "after")).alias("runs"))
    )


def _alike(a: list[bytes], b: list[bytes]) -> int:
    """How many words ``a`` and ``b`` begin with in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def without_runs(text: bytes, runs: list[tuple[int, int, bytes, bytes]]) -> tuple[bytes, int]:
    """``text`` without the words of ``runs``, and how many these were.

    A run is given by its first word, the word after it, and the words around
    the place it repeats; it goes on as long as those around it here are the same.
    Of the gaps on both sides of a run, one with a line break is kept.
    """
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    gone = np.zeros(len(words) + 2, bool)
    for start, end, before, after in runs:
        start -= _alike(words[max(0, start - BEYOND) : start][::-1], before.split()[::-1])
        end += _alike(words[end : end + BEYOND], after.split())
        gone[start + 1 : end + 1] = True
    edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2).tolist()
    kept, done = [], 0
    for start, end in edges:
        before = spans[start - 1][1] if start else 0
        after = spans[end][0] if end < len(spans) else len(text)
        if start == 0 or (end < len(spans) and b"\n" in text[before : spans[start][0]]):
            kept.append(text[done : spans[start][0]])
            done = after
        else:
            kept.append(text[done:before])
            done = spans[end - 1][1]
    return b"".join([*kept, text[done:]]), int(gone.sum())


def _cut(version: Column, text: Column, runs: Column) -> Column:
    def of_rows(versions: pa.Array, texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for version, value, found in zip(versions.to_pylist(), texts.cast(pa.binary()), runs, strict=True):
            text, removed = value.as_py(), 0
            here = [r for r in found.as_py() or [] if r["from"] >> 32 == version]
            if here:
                first = version << 32
                text, removed = without_runs(
                    text, [(r["from"] - first, r["to"] - first, r["before"].encode(), r["after"].encode()) for r in here]
                )
            rows.append((text, removed))
        texts, removed = zip(*rows, strict=True) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])

    return F.arrow_udf(of_rows, "text string, removed bigint")(version, text, runs)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with later repeats cut out of ``text``; ``removed_words`` tells how many words went.

    The place that stays is that of the smallest ``doc_id``, and the first one
    within a document. All rows stay, with all their columns; a text that only
    repeats becomes empty. Null texts stay null. Rows alike in id and text are
    one document, not repeats of each other; rows without an id are left as
    they are. A column named ``removed_words`` is replaced.
    """
    repeats = stored(repeated_runs(docs), "line-repeats").withColumnRenamed("doc_id", "repeats_id")
    rows = docs.drop("removed_words").select(F.struct("*").alias("doc"), _version())
    joined = rows.join(repeats.hint("merge"), F.col("doc.doc_id") == F.col("repeats_id"), "left")
    cut = F.when(F.col("runs").isNotNull(), _cut(F.col("version"), F.col("doc.text"), F.col("runs")))
    return joined.select("doc", cut.alias("cut")).select(
        F.col("doc").withField("text", F.coalesce("cut.text", "doc.text")).alias("doc"),
        F.coalesce("cut.removed", F.lit(0)).cast("long").alias("removed_words"),
    ).select("doc.*", "removed_words")

"""Scoring texts with a three-word model learned from the whole corpus.

The model is as large as the corpus makes it, so it is never gathered in one
place: the tokens are dealt to shards by their own word, and each shard learns
from, and scores, the tokens dealt to it. With the counts ``c`` of runs of one to
three words, the probability of word ``w`` after ``u v`` is

    (c(u, v, w) + s(v) * (c(v, w) + PRIOR * p(w))) / (c(u, v) + s(v) * (c(v) + PRIOR))

with ``p(w) = (c(w) + 0.5) / (N + 0.5 * (V + 1))`` for ``N`` training tokens of
``V`` kinds. The shard of ``w`` knows the counts above the line, and the shard of
``v`` those below, so a text's score is the sum of what its tokens' shards
report, and one shuffle of the tokens is enough. ``s(v)`` says how much word pairs
count beside runs of three: ``BACKING / (c(v) + PRIOR)``, with ``c(v)`` read from a
table of fixed size in which words may share a cell. As both sides read the same
table, the probabilities after ``u v`` add up to one whatever it holds.

Words so frequent that they would fill a shard are dealt by their pair instead,
such pairs by their run of three, and such runs by their place in the corpus;
the counts of all these, few by nature, are sent along.

A shard keeps its model as a trie in memory-mapped levels: its words, below each
the words seen before it, and below these the words before them. Words and
child pointers are Elias-Fano coded, probabilities quantised to 16 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_rank.llm.elias_fano import EliasFano, mapped
from catalog_rank.llm.storage import stored
from catalog_rank.llm.words import word_count

PRIOR = 50.0
#: Weight of what word pairs tell, in occurrences of the two words before.
BACKING = 20.0
#: Tokens of a shard, on average, and the most partitions that shards are spread over.
SHARD_TOKENS, MOST_PARTITIONS = 1_250_000, 20_000
#: A word with more than one in so many training tokens is dealt by its pairs; there are fewer such words than this.
FREQUENT = 65_536
#: The same for pairs and runs of three.
FREQUENT_RUNS = 8_192
#: Bits of a word's hash that choose its cell in the table of counts.
CELL_BITS = 18
#: Text bytes whose tokens are dealt at once, and those hashed at once.
BLOCK_BYTES, HASHED_BYTES = 8 << 20, 1 << 20
#: Steps of quantised logarithms per unit.
STEPS = 2048

#: What stands for the end of a text, and for its beginning as the word before the first.
END, START = np.uint64(1), np.uint64(2)

GAP = np.zeros(256, bool)
GAP[[32, *range(9, 14)]] = True
BYTES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    return (x ^ (x >> np.uint64(29))) * FACTOR


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all tokens, and the number of tokens of each text.

    Tokens are the words with small ASCII letters, then one end.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    inside = ~GAP[data]
    edges = np.diff(inside.view(np.int8), prepend=np.int8(0))
    first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    lengths = end - first
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    words = np.diff(np.searchsorted(first, text_ends), prepend=0)
    found = np.full(len(first) + len(texts), END)
    if len(first):
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        powers = np.full(lengths.max(), FACTOR)
        powers[0] = 1
        hashed = BYTES[data[inside]] * np.multiply.accumulate(powers)[place]
        is_word = np.ones(len(found), bool)
        is_word[np.cumsum(words + 1) - 1] = False
        found[is_word] = mixed(np.add.reduceat(hashed, np.cumsum(lengths) - lengths)) | np.uint64(4)
    return found, words + 1


def cut(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of neighbours with sizes of about ``most`` in all."""
    parts = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(sizes)]
    return [(a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with a ``text`` column in blocks of bounded size, with their tokens and these per row."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for a, b in cut(pc.binary_length(texts).fill_null(0).to_numpy(), BLOCK_BYTES):
            block = [t.as_py() or b"" for t in texts[a:b]]
            parts = [tokens(block[c:d]) for c, d in cut(np.array([len(t) for t in block]), HASHED_BYTES)]
            yield batch.slice(a, b - a), *(np.concatenate(p) for p in zip(*parts, strict=True))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, found, _ in blocks(batches):
        words, counts = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


def context_of(words: np.ndarray) -> np.ndarray:
    """Short hashes, by which words are known where they stand before others."""
    return (mixed(words) >> np.uint64(32)).astype(np.uint32)


def cell_of(contexts: np.ndarray) -> np.ndarray:
    return contexts >> np.uint32(32 - CELL_BITS)


def longer(runs: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Hashes of runs of words, from those of the runs without their first words."""
    return mixed(runs + contexts * FACTOR)


def words_before(found: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the word before it and the one before that, as contexts."""
    first = np.cumsum(sizes) - sizes
    before = np.r_[START, found[:-1]]
    before[first] = START
    further = np.r_[START, before[:-1]]
    further[first] = START
    return context_of(before), context_of(further)


def places(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Places of the keys in a sorted array with at least one value, or -1."""
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return np.where(among[at] == keys, at, -1)


def _word_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = cell_of(context_of(batch.column("word").to_numpy().view(np.uint64)))
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), batch.column("count")], ["cell", "count"])


def _count_runs(words: np.ndarray):
    """Counts of the pairs and runs of three that hold none but the given words."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = np.sort(context_of(words))
        for _, found, sizes in blocks(batches):
            before, further = words_before(found, sizes)
            at = np.flatnonzero(places(found, words) >= 0)
            at = at[places(before[at], contexts) >= 0]
            pairs = longer(found[at], before[at])
            three = places(further[at], contexts) >= 0
            runs, counts = np.unique(np.r_[pairs, longer(pairs[three], further[at][three])], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], ["word", "count"])

    return of_batches


#: Columns of dealt tokens, as the bytes of numpy arrays of these types.
DEALT = {
    "words": np.uint64,
    "word": np.int32,
    "before": np.uint32,
    "further": np.uint32,
    "texts": np.int32,
    "counts": np.int32,
    "learn": np.bool_,
}
#: Columns of the sums that shards report for the texts of a block.
SUMS = {"texts": np.int32, "n_known": np.int32, "base_score": np.float64, "score": np.float32}
#: Columns that name the texts of a block; they travel once, along with the tokens of one shard.
NAMES = {"ids": np.int64, "named": np.bool_, "sizes": np.int32}


def _schema(*columns: dict) -> str:
    return "shard int, block long, " + ", ".join(f"{c} binary" for part in columns for c in part)


def _rows(rows: list[dict], *columns: dict) -> pa.RecordBatch:
    fields = [("shard", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for part in columns for c in part)]
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def _packed(columns: dict, arrays: tuple[np.ndarray, ...]) -> dict[str, bytes]:
    """All first bytes, then all second ones, and so on: the high bytes of small numbers are alike and compress well."""
    return {
        c: np.ascontiguousarray(a, t).view(np.uint8).reshape(len(a), -1).T.tobytes()
        for (c, t), a in zip(columns.items(), arrays, strict=True)
    }


def _unpacked(columns: dict, row: dict) -> dict[str, np.ndarray]:
    return {
        c: np.ascontiguousarray(np.frombuffer(row[c], np.uint8).reshape(np.dtype(t).itemsize, -1).T).view(t).ravel()
        for c, t in columns.items()
    }


def _deal(shards: int, frequent: np.ndarray):
    """Rows of tokens, one per shard and block: their words, the two words before each, and their texts."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, (rows, found, sizes) in enumerate(blocks(batches), first_block):
            before, further = words_before(found, sizes)
            key, rest = found.copy(), np.arange(len(found))
            for more in (before, further, np.full(len(found), block % (1 << 32), np.uint32)):
                rest = rest[places(key[rest], frequent) >= 0]
                key[rest] = longer(key[rest], more[rest])
            shard = ((mixed(key) >> np.uint64(16)) % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            learn = rows.column("learn").to_numpy(zero_copy_only=False)
            ids = rows.column("doc_id")
            names = (ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), sizes)
            out = [{"shard": block % shards, "block": block} | _packed(NAMES, names)]
            for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                words, word = np.unique(found[part], return_inverse=True)
                texts, counts = np.unique(text[part], return_counts=True)
                arrays = (words, word, before[part], further[part], texts, counts, learn[texts])
                out.append({"shard": int(shard[part[0]]), "block": block} | _packed(DEALT, arrays))
            yield _rows(out, DEALT, NAMES)

    return of_batches


class Children:
    """A level of the trie: below each node of the level above, the words seen before its run.

    The children of a node lie between its pointer and the next one, sorted.
    """

    def __init__(self, nodes: int, keys: np.ndarray, weights: np.ndarray) -> None:
        """``keys`` are ``node << 32 | context``, sorted, for the ``nodes`` of the level above."""
        first_keys = np.arange(nodes + 1, dtype=np.uint64) << np.uint64(32)
        self.pointers = EliasFano(np.searchsorted(keys, first_keys).astype(np.uint64))
        self.contexts = mapped(keys.astype(np.uint32))
        self.weights = mapped(quantised(weights))

    def find(self, nodes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """The place of each context among its node's children, or -1; so too below the node -1."""
        low, end = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        known = nodes >= 0
        low[known], end[known] = self.pointers.get(nodes[known]), self.pointers.get(nodes[known] + 1)
        up, open_ = end.copy(), np.flatnonzero(low < end)
        while len(open_):
            middle = (low[open_] + up[open_]) // 2
            below = self.contexts[middle] < contexts[open_]
            low[open_[below]] = middle[below] + 1
            up[open_[~below]] = middle[~below]
            open_ = open_[low[open_] < up[open_]]
        found = np.flatnonzero(low < end)
        found = found[self.contexts[low[found]] == contexts[found]]
        place = np.full(len(nodes), -1)
        place[found] = low[found]
        return place


class Trie:
    """The words of a shard, the words seen before each, and those seen before both."""

    def __init__(
        self, words: np.ndarray, chance: np.ndarray, pairs: tuple, pair_seen: np.ndarray, runs: tuple, run_seen: np.ndarray
    ) -> None:
        """``pairs`` and ``runs`` are nodes of the level above, contexts and weights; only those seen are kept."""
        self.words, self.weights = EliasFano(words), mapped(quantised(chance))
        last, before, weight = (x[pair_seen] for x in pairs)
        self.pairs = Children(len(words), (last.astype(np.uint64) << np.uint64(32)) | before, weight)
        place = np.cumsum(pair_seen) - 1
        node, further, weight = (x[run_seen] for x in runs)
        self.runs = Children(len(last), (place[node].astype(np.uint64) << np.uint64(32)) | further, weight)

    def log_weights(self, words: np.ndarray, pairs: tuple, runs: tuple, log_backing: np.ndarray) -> np.ndarray:
        """Logarithms of what stands above the line for each run, from the longest part of it that was seen."""
        (last, before), (node, further) = pairs, runs
        at_word = self.words.find(words)
        at_pair = self.pairs.find(at_word[last], before)
        at_run = self.runs.find(at_pair[node], further)
        steps = self.weights[at_word][last].astype(np.float64)
        steps[at_pair >= 0] = self.pairs.weights[at_pair[at_pair >= 0]]
        log = (steps / STEPS + log_backing)[node]
        log[at_run >= 0] = self.runs.weights[at_run[at_run >= 0]] / STEPS
        return log


def quantised(x: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(np.log10(x) * STEPS), -32768, 32767).astype(np.int16)


def _distinct(nodes: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, as nodes and contexts, and the place of each given pair."""
    keys, place = np.unique((nodes.astype(np.uint64) << np.uint64(32)) | contexts, return_inverse=True)
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), place.astype(np.int32)


class Model:
    """What all shards need to know: ``often``, the counts of the ``frequent`` runs, and the table of counts by cell."""

    def __init__(self, frequent: np.ndarray, often: np.ndarray, cells: np.ndarray, total: int, kinds: int) -> None:
        self.frequent, self.often, self.total, self.kinds = frequent, often, total, kinds
        self.backing = BACKING / (cells + PRIOR)

    def counts(self, runs: np.ndarray, place: np.ndarray, learn: np.ndarray) -> np.ndarray:
        """How often each run occurs in training texts; of a frequent one, the shard may hold a part only."""
        count = np.bincount(place, learn, len(runs))
        at = places(runs, self.frequent)
        count[at >= 0] = self.often[at[at >= 0]]
        return count

    def below(self, pair: np.ndarray | float, word: np.ndarray | float, context: np.ndarray) -> np.ndarray:
        """Logarithms of what stands below the line after a pair that occurs so often, with its last word and its context."""
        return np.log10(pair + self.backing[cell_of(context)] * (word + PRIOR))


def _score_shard(parts: list[dict[str, np.ndarray]], model: Model) -> list[tuple[np.ndarray, ...]]:
    """For each part of the shard its texts and the sums of their tokens' known words, base scores and scores."""
    words, place = np.unique(np.concatenate([p["words"] for p in parts]), return_inverse=True)
    offsets = np.cumsum([0, *(len(p["words"]) for p in parts)])
    word = np.concatenate([place[o + p["word"]] for o, p in zip(offsets, parts, strict=False)]).astype(np.int32)
    counts = np.concatenate([p["counts"] for p in parts])
    learn = np.repeat(np.concatenate([p["learn"] for p in parts]), counts)

    last, before, pair = _distinct(word, np.concatenate([p["before"] for p in parts]))
    node, further, run = _distinct(pair, np.concatenate([p["further"] for p in parts]))
    pairs = longer(words[last], before)
    count = model.counts(words, word, learn)
    pair_count = model.counts(pairs, pair, learn)
    run_count = model.counts(longer(pairs[node], further), run, learn)

    smooth = model.total + 0.5 * (model.kinds + 1)
    backing = model.backing[cell_of(before)]
    chance = PRIOR * (count + 0.5) / smooth
    pair_weight = pair_count + chance[last]
    run_weight = run_count + (backing * pair_weight)[node]
    trie = Trie(words, chance, (last, before, pair_weight), pair_count > 0, (node, further, run_weight), run_count > 0)
    weights = trie.log_weights(words, (last, before), (node, further), np.log10(backing))
    as_context = np.where(words[last] == END, 0.0, model.below(pair_count, count[last], context_of(words)[last]))

    text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    sums = [
        np.bincount(text, values, len(counts))
        for values in ((count > 0)[word], np.log10((count + 0.5) / smooth)[word], weights[run] - as_context[pair])
    ]
    edges = np.cumsum([len(p["texts"]) for p in parts])[:-1]
    return list(zip((p["texts"] for p in parts), *(np.split(s, edges) for s in sums), strict=True))


def _score(shards: int, model: Model):
    """The sums of each shard for each block; rows come sorted by shard, and names pass through."""

    def of_shard(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        named = [r for r in rows if r["ids"] is not None]
        dealt = [r for r in rows if r["ids"] is None]
        out = [{"shard": r["block"] % shards, "block": r["block"]} | {c: r[c] for c in NAMES} for r in named]
        if dealt:
            sums = _score_shard([_unpacked(DEALT, r) for r in dealt], model)
            out += [
                {"shard": r["block"] % shards, "block": r["block"]} | _packed(SUMS, s) for r, s in zip(dealt, sums, strict=True)
            ]
        yield _rows(out, SUMS, NAMES)

    return lambda batches: by_key(batches, "shard", of_shard)


def by_key(batches: Iterator[pa.RecordBatch], key: str, use) -> Iterator[pa.RecordBatch]:
    """What ``use`` yields for the rows of each ``key``, which come sorted by it."""
    waiting: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if waiting and waiting[0][key] != row[key]:
                yield from use(waiting)
                waiting = []
            waiting.append(row)
    if waiting:
        yield from use(waiting)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from the sums of all shards; rows come sorted by block."""

    def of_block(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        names = next(_unpacked(NAMES, r) for r in rows if r["ids"] is not None)
        sums = {c: np.zeros(len(names["ids"])) for c in SUMS if c != "texts"}
        for row in rows:
            if row["ids"] is None:
                part = _unpacked(SUMS, row)
                for c, total in sums.items():
                    total[part["texts"]] += part[c]
        known = sums.pop("n_known").astype(np.int64)
        arrays = [pa.array(names["ids"], mask=~names["named"]), pa.array(names["sizes"].astype(np.int64)), pa.array(known)]
        yield pa.RecordBatch.from_arrays([*arrays, *map(pa.array, sums.values())], ["doc_id", "n_tokens", "n_known", *sums])

    return by_key(batches, "block", of_block)


def _shared_model(rows: DataFrame, vocabulary: DataFrame, total: int, kinds: int) -> Model:
    """Counts of frequent runs and of cells; the size of both is bounded, whatever the corpus."""
    # Counts of words add up to the total, so fewer than FREQUENT pass; so too with pairs and runs of three.
    top = vocabulary.where((F.col("count") > total // FREQUENT) | (F.col("word") == int(END))).toPandas()
    # No run is more frequent than its words, so those of other words needn't be counted.
    common = top.loc[top["count"] > total // FREQUENT_RUNS, "word"].to_numpy(np.int64).view(np.uint64)
    texts = int(top.loc[top["word"] == int(END), "count"].sum())
    top_runs = (
        rows.where("learn")
        .select("text")
        .mapInArrow(_count_runs(np.sort(np.r_[common, START])), "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") > total // FREQUENT_RUNS)
        .toPandas()
    )
    frequent = np.r_[START, *(t["word"].to_numpy(np.int64).view(np.uint64) for t in (top, top_runs))]
    often = np.r_[texts, *(t["count"].to_numpy(np.int64) for t in (top, top_runs))]
    order = np.argsort(frequent)
    in_cells = vocabulary.mapInArrow(_word_cells, "cell int, count long")
    by_cell = in_cells.groupBy("cell").agg(F.max("count").alias("count")).toPandas()
    cells = np.zeros(1 << CELL_BITS, np.float32)
    cells[by_cell["cell"].to_numpy(np.int64)] = by_cell["count"]
    start = cell_of(context_of(np.array([START])))
    cells[start] = np.maximum(cells[start], texts)
    return Model(frequent[order], often[order], cells, total, kinds)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every text under the model learned from the rows where ``learn`` is true.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` (single words only) and ``score`` (runs of
    three). A null text is an empty one: just an end. Repeated rows come back
    repeated. With nothing to learn from, all tokens are equally unknown.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = rows.where("learn").select("text").mapInArrow(_count_words, "word long, count long")
    vocabulary = stored(counted.groupBy("word").agg(F.sum("count").alias("count")), "model-vocabulary")
    total, kinds = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    model = _shared_model(rows, vocabulary, total, kinds)
    shards = 1 + (rows.agg(F.sum(word_count(F.col("text")) + 1)).first()[0] or 0) // SHARD_TOKENS
    partitions = min(shards, MOST_PARTITIONS)
    texts = model.often[places(np.array([START]), model.frequent)[0]]
    begins = float(model.below(texts, texts, context_of(np.array([START])))[0])
    sums = (
        rows.mapInArrow(_deal(shards, model.frequent), _schema(DEALT, NAMES))
        .repartitionById(partitions, F.col("shard") % partitions)
        .sortWithinPartitions("shard")
        .mapInArrow(_score(shards, model), _schema(SUMS, NAMES))
        .repartitionById(partitions, F.col("shard") % partitions)
        .sortWithinPartitions("block")
        .mapInArrow(_add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    )
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("score") - begins).alias("score"),
    )

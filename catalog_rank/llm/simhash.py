"""SimHash near-duplicates: fingerprints, and the groups they link into.

A document's 64-bit fingerprint is the majority vote of its shingles' hashes.
Two documents are linked if their fingerprints differ in a few bits only, and
a group is everything that links reach.

Equal fingerprints are merged first, so exact copies cost one row however many
there are. Fingerprints within ``most_bits`` bits of each other agree entirely
in some choice of blocks of the 64 bits; Spark brings together those that
agree in a choice, and each such cell is joined to itself as a binary trie:
pairs of nodes are walked down together, adding up the bits in which they part
and dropping a pair once it parts in too many. A cell passes on one link per
fingerprint at most, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_rank.llm.components import components
from catalog_rank.llm.storage import stored

BITS = 64
#: Fingerprints of a cell that one task compares; larger cells are dealt to several.
CELL_LIMIT = 20_000
#: Node pairs that are walked down at once.
WALKED = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text; 0 without words.

    ASCII capitals count as small letters. A text with fewer words than a
    shingle is one shingle.
    """
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), WALKED):
        part = hashes[i : i + WALKED, None].view(np.uint8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and a hash of the text, of every row; a null text counts as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    return narrow.mapInArrow(of_batches, "doc_id long, text_hash long, fingerprint long")


def _cells(most_bits: int) -> Column:
    """One key for each choice of two among ``most_bits + 2`` blocks of the fingerprint.

    ``most_bits`` differing bits spoil as many blocks at most, so two
    fingerprints that close agree in both blocks of some choice.
    """
    edges = np.linspace(0, BITS, most_bits + 3).astype(int).tolist()
    blocks = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
        for a, b in zip(edges, edges[1:], strict=False)
    ]
    chosen = enumerate(combinations(blocks, 2))
    return F.array(*(F.struct(F.lit(i).alias("choice"), a.alias("one"), b.alias("two")) for i, (a, b) in chosen))


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``label`` names each member's smallest member."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while not np.array_equal(up := label[label], label):
            label[:] = up


def trie_links(cell: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """Groups within cells: for every position, the smallest position that links reach.

    ``cell`` and ``prints`` are sorted by cell, then fingerprint, without
    repeats, so a node of a cell's trie is a range of positions. Pairs of
    nodes whose members are one group already are not walked any further.
    """
    n = len(prints)
    label = np.arange(n)
    ones = np.zeros((BITS, n + 1), np.int32)
    for bit in range(BITS):
        np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), out=ones[bit, 1:])
    first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if n else np.zeros(0, int)
    end = np.r_[first[1:], n]
    many = end - first > 1
    root = np.stack([first[many], end[many], first[many], end[many], np.zeros(many.sum(), int)])
    stack = [(BITS - 1, root)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > WALKED:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        a, a_end, b, b_end, parted = pairs
        changes = np.r_[0, np.cumsum(label[1:] != label[:-1])]
        merged = (label[a] == label[b]) & (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
        leaves = ~merged & (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(prints[x] ^ prints[y]) <= most_bits
        merge(label, x[near], y[near])
        a, a_end, b, b_end, parted = pairs[:, ~merged & ~leaves]
        if not len(a):
            continue
        a_mid = a_end - (ones[bit, a_end] - ones[bit, a])
        b_mid = b_end - (ones[bit, b_end] - ones[bit, b])
        other = a != b
        below = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, parted]),
                np.stack([a_mid, a_end, b_mid, b_end, parted]),
                np.stack([a, a_mid, b_mid, b_end, parted + 1]),
                np.stack([a_mid, a_end, b, b_mid, parted + 1])[:, other],
            ],
            axis=1,
        )
        real = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= most_bits)
        real &= (below[0] != below[2]) | (below[1] - below[0] > 1)
        stack.append((bit - 1, below[:, real]))
    return label


def _links(most_bits: int):
    """Links between the fingerprints of each cell, from rows sorted by ``cell``."""

    def of_cells(cell: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((prints, cell))
        cell, prints = cell[order], prints[order]
        new = np.r_[True, (cell[1:] != cell[:-1]) | (prints[1:] != prints[:-1])]
        cell, prints = cell[new], prints[new]
        label = trie_links(cell, prints, most_bits)
        linked = label != np.arange(len(label))
        ends = [prints[linked].view(np.int64), prints[label[linked]].view(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            cells = np.r_[cells, batch.column("cell").to_numpy()]
            prints = np.r_[prints, batch.column("fingerprint").to_numpy().view(np.uint64)]
            # The last cell may go on in the next batch.
            whole = np.searchsorted(cells, cells[-1]) if len(cells) else 0
            if whole > WALKED:
                yield of_cells(cells[:whole], prints[:whole])
                cells, prints = cells[whole:], prints[whole:]
        if len(cells):
            yield of_cells(cells, prints)

    return of_batches


def near_links(prints: DataFrame, most_bits: int = 4, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` within ``most_bits`` bits."""
    dealt = prints.select("fingerprint", F.explode(_cells(most_bits)).alias("key")).select(
        "fingerprint", F.xxhash64("key.choice", "key.one", "key.two").alias("cell")
    )
    # A cell over the limit is cut into parts, and every two parts meet in a cell of their own.
    large = stored(
        dealt.groupBy("cell").count().where(F.col("count") > cell_limit)
        .select("cell", F.ceil(F.col("count") * 2 / cell_limit).cast("int").alias("parts")),
        "simhash-large-cells",
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    met = dealt.join(large, "cell", "left").select("*", part.alias("part"), other.alias("other"))
    cell = F.when(F.col("parts").isNull(), F.col("cell")).otherwise(
        F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))
    )
    return (
        met.select(cell.alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_links(most_bits), "a long, b long")
    )


def grouped(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``root`` and ``component_id`` of every row.

    ``root`` names the group by one of its fingerprints, ``component_id`` by its smallest id.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    roots = components(near_links(classes.select("fingerprint"), most_bits))
    root = F.coalesce("root", "fingerprint")
    linked = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", root.alias("root")
    )
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(linked.join(smallest, "root").select("fingerprint", "root", "component_id"), "simhash-groups")
    return prints.join(groups, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """The near-duplicate group of every document.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` that links reach
    from the document, itself included. Null and empty texts have fingerprint
    zero and are linked like any others. A null id names no group: it is passed
    over as long as the group has another. Repeated rows come back repeated.
    """
    return grouped(docs, shingle_words, most_bits).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """The documents with all their columns, without all but one of each near-duplicate group.

    The row of the smallest id stays, one without an id only if no row has one;
    of several texts under that id the one of smallest hash, and of equal rows one.
    """
    rows = grouped(docs, shingle_words, most_bits)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = rows.groupBy("root").agg(F.min(order).alias("first"), F.count("*").alias("rows"))
    # Most documents are alone in their group, so only the others are looked up in the texts.
    shared = stored(first.where("rows > 1").select("root", "first"), "simhash-shared")
    stays = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
    copies = stored(
        rows.join(shared, "root")
        .groupBy(F.xxhash64("doc_id", "text_hash").alias("near_key"), stays.alias("near_stays"))
        .agg(F.count("*").alias("near_rows")),
        "simhash-copies",
    )
    key = F.xxhash64(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    repeated = stored(copies.where("near_stays and near_rows > 1").select("near_key"), "simhash-repeated")
    one_each = docs.join(repeated, key == repeated["near_key"], "left_semi").dropDuplicates(["doc_id", "text"])
    # What goes grows with the corpus: it is never sent whole to every executor.
    gone = copies.where("not near_stays or near_rows > 1").select("near_key").hint("merge")
    return docs.join(gone, key == gone["near_key"], "left_anti").union(one_each)

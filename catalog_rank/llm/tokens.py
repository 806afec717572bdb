"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of some hundred characters, only where the tokenizer
always starts a new piece: before a single space between two other characters,
and, for scripts without spaces, between a letter or digit and a punctuation
mark. The leaves' token counts are summed in a segment tree that is kept with the
document. An edit encodes the leaves that it touches, with a neighbour if it
touches the cut between them, and updates the sums above these leaves. What has
grown beyond two leaves is cut anew.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text into pieces before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Punctuation of ASCII, of CJK scripts, and in full width.
MARK = r"!-/:-@\[-^`{-~、。〈-】〔-〟！-／：-＠［-｀｛-･"
CUT = re.compile(rf"(?<=\S) (?=\S)|(?<=[^\W_])(?=[{MARK}])")
LEAF_CHARS = 512

TREE = "struct<chars: array<int>, tokens: array<int>>"
TREE_ARROW = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def token_counter(ranks: bytes) -> Callable[[str], int]:
    """Counts a text's tokens in the vocabulary of a rank file's content."""
    merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=merges, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def leaves(text: str) -> list[str]:
    """The text in parts of ``LEAF_CHARS`` characters or more, cut at safe places."""
    parts, start = [], 0
    while cut := CUT.search(text, start + LEAF_CHARS):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


class TokenTree:
    """Sums of characters and tokens: node ``i`` is above ``2 * i`` and ``2 * i + 1``, the root is 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        tree = cls([], [])
        tree._build([(len(part), count(part)) for part in leaves(text)])
        return tree

    def _build(self, sums: list[tuple[int, int]]) -> None:
        """The tree above leaves of so many characters and tokens."""
        size = 1 << (len(sums) - 1).bit_length()
        more = [0] * (size - len(sums))
        self.chars = [0] * size + [chars for chars, _ in sums] + more
        self.tokens = [0] * size + [tokens for _, tokens in sums] + more
        for i in range(size - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        self.chars[leaf], self.tokens[leaf] = chars, tokens
        while leaf := leaf // 2:
            self._sum(leaf)

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, or the last one with text, and where it starts."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, at: int, removed: int, added: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``removed`` characters from ``at`` by ``added``; the new text and the characters encoded."""
        at = min(max(at, 0), len(text))
        stop = min(at + removed, len(text))
        # A cut holds while the character before it and the two after it stay.
        first, start = self._leaf(at)
        while start and at < start + 2:
            first, start = self._leaf(start - 1)
        last, last_start = self._leaf(stop)
        end = last_start + self.chars[last]
        while end < len(text) and stop >= end:
            last, last_start = self._leaf(end)
            end = last_start + self.chars[last]
        part = text[start:at] + added + text[stop:end]
        if len(part) > 2 * LEAF_CHARS and len(grown := leaves(part)) > 1:
            sums = list(zip(self.chars, self.tokens, strict=True))
            size = len(sums) // 2
            self._build([s for s in sums[size:first] if s[0]] + [(len(p), count(p)) for p in grown] + [s for s in sums[last + 1 :] if s[0]])
        else:
            self._set(first, len(part), count(part))
            for leaf in range(first + 1, last + 1):
                if self.chars[leaf]:
                    self._set(leaf, 0, 0)
        return text[:at] + added + text[stop:], len(part)


def token_tree(text: Column, ranks: bytes) -> Column:
    """The segment tree of each text; element 1 of ``tokens`` (0-based) is the whole text's count.

    ``ranks`` is the content of a rank file, which travels with the tasks. A
    null text is an empty one, with no tokens.
    """

    def build(texts: pa.Array) -> pa.Array:
        count = token_counter(ranks)
        trees = (TokenTree.of(t.as_py() or "", count) for t in texts)
        return pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], TREE_ARROW)

    return F.arrow_udf(build, TREE)(text)


def edited(text: Column, tree: Column, edits: Column, ranks: bytes) -> Column:
    """Apply ``edits`` in order: the new ``text``, its ``tree``, and ``encoded``, the characters encoded for it.

    ``edits`` is an array of structs ``at``, ``removed``, ``added``: character
    positions in the text as the edits before have left it. Positions beyond
    the text mean its end. Null edits change nothing.
    """

    def apply(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        count = token_counter(ranks)
        rows = []
        for value, kept, changes in zip(texts, trees, edits, strict=True):
            new, sums, encoded = value.as_py() or "", kept.as_py(), 0
            tree = TokenTree(sums["chars"], sums["tokens"])
            for change in changes.as_py() or []:
                new, chars = tree.edit(new, change["at"], change["removed"], change["added"] or "", count)
                encoded += chars
            rows.append({"text": new, "tree": {"chars": tree.chars, "tokens": tree.tokens}, "encoded": encoded})
        return pa.array(rows, pa.struct([("text", pa.string()), ("tree", TREE_ARROW), ("encoded", pa.int64())]))

    return F.arrow_udf(apply, f"text string, tree {TREE}, encoded bigint")(text, tree, edits)

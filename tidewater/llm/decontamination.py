"""Find documents that contain benchmark items, edits included.

Texts are compared as lower-case words without punctuation. An item leaks into
a document if some stretch of it is within ``1 - similarity`` edits per item
word. Comparing every stretch with every item is out of reach, so:

1. The CGK embedding walks along a text, repeating or leaving each word by a
   random bit. Texts a few edits apart mostly emit the same words at the same
   steps: edit distance becomes Hamming distance.
2. Some steps of the walk are sampled. Walks start at every word of the
   documents and of the items; where the samples agree, the item-sized window
   around them is a candidate. Several walks with other bits and steps raise
   the share of leaks found; shorter items get more of them, see ``WALKS``.
3. A window must hold enough of the item's words, and its edit distance to the
   item is then computed exactly.

Null and empty texts leak nothing, and items without words are found nowhere.
Items without id are searched like others and reported without one. A large
benchmark is searched in rounds, so that no task holds more than a part of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.flat_text import LOWER_CASE, NOT_ALPHANUMERIC, FlatText, Words, slices
from tidewater.llm.stored import stored
from tidewater.sources import read_table

SIMILARITY = 0.8
# (Items of up to so many words, walks): in trials with as many edits as allowed,
# these found over 99.9 % of the items of every length.
WALKS = ((11, 40), (14, 20), (19, 14), (2**31, 9))
WALK_STEPS = 14
SAMPLED_STEPS = 6  # besides the first word
SHORT_ITEM = 8  # shorter items are found by any one of their words, of which an edit leaves most
ITEMS_AT_ONCE = 5_000

LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("edits", T.IntegerType()),
                                  T.StructField("item_words", T.IntegerType())]))


def _words(texts: FlatText) -> Words:
    return FlatText(LOWER_CASE[texts.data], texts.bounds).words(NOT_ALPHANUMERIC)


def least_edits(item: list[int], text: list[int]) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``text`` (bit-parallel)."""
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best = full, 0, len(item), len(item)
    for word in text:
        equal = where.get(word, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(horizontal | up)), up & horizontal
        score += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
        best = min(best, score)
    return best


class ItemIndex:
    """Benchmark items, with the keys of their sampled walks."""

    def __init__(self, item_ids: list[int], texts: pa.Array, similarity: float = SIMILARITY):
        hashes, sizes = [], []
        for piece in slices(texts):
            words = _words(piece)
            hashes.append(words.hashes())
            sizes.append(words.counts())
        self.item_ids = item_ids
        self.vocabulary, ids = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_inverse=True)
        self.words = (ids + 1).astype(np.int32)  # zero is any word that no item has
        self.sizes = np.concatenate([np.empty(0, np.int64), *sizes])
        self.bounds = np.append(0, np.cumsum(self.sizes))
        self.allowed = np.floor(self.sizes * (1 - similarity) + 1e-9).astype(np.int64)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.item_words = np.unique(owner * (len(self.vocabulary) + 1) + self.words)

        random = np.random.default_rng(5)
        walks = max(n for _, n in WALKS)
        self.bits = random.integers(0, 2, (walks, WALK_STEPS + 1, len(self.vocabulary) + 1), dtype=np.int8)
        self.sampled = [set(1 + random.choice(WALK_STEPS, SAMPLED_STEPS, replace=False)) for _ in range(walks)]
        at = np.arange(len(self.words), dtype=np.int32)
        ends = self.bounds[1:][owner].astype(np.int32)
        short = self.sizes[owner] < SHORT_ITEM
        self.tables = [self._table(self.words[short], at[short])]
        upto, needed = np.array(WALKS).T
        needed = needed[np.searchsorted(upto, self.sizes)][owner]
        for walk in range(walks):
            self.tables.append(self._table(*self._keys(walk, self.words, ends, at[~short & (needed > walk)])))

    @staticmethod
    def _table(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        return keys[order].astype(np.uint64), at[order]

    def _keys(self, walk: int, words: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the walks from the places ``at``, and those places that have one."""
        now, word, ends = at, words[at], ends[at]
        keys = word.astype(np.uint64)
        for step in range(1, max(self.sampled[walk]) + 1):
            now = now + self.bits[walk, step][word]
            word = words[np.minimum(now, len(words) - 1)]
            if step in self.sampled[walk]:
                going = np.flatnonzero((word > 0) & (now < ends))  # places never go back into their text
                at, now, word, keys, ends = at[going], now[going], word[going], keys[going], ends[going]
                keys = keys * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)
        return keys, at

    def _candidates(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the places where they would start, each pair once."""
        known, ends = np.flatnonzero(words).astype(np.int32), ends.astype(np.int32)
        pairs = []
        for walk, (table, places) in enumerate(self.tables, start=-1):
            if not len(table):
                continue
            keys, at = (words[known].astype(np.uint64), known) if walk < 0 else self._keys(walk, words, ends, known)
            first, last = (np.searchsorted(table, keys, side) for side in ("left", "right"))
            hit = last > first
            first, count, at = first[hit], (last - first)[hit], at[hit]
            place = places[np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)]
            item = np.searchsorted(self.bounds, place, side="right") - 1
            start = np.repeat(at.astype(np.int64), count) - (place - self.bounds[item])
            pairs.append(np.unique((start + self.bounds[-1]) * len(self.sizes) + item))
        pairs = np.unique(np.concatenate([np.empty(0, np.int64), *pairs]))
        return pairs % len(self.sizes), pairs // len(self.sizes) - self.bounds[-1]

    def find(self, texts: FlatText) -> list[list[dict]]:
        """The items that leak into each text, with their least number of edits."""
        found: list[dict[int, int]] = [{} for _ in range(len(texts))]
        spans = _words(texts)
        if len(spans) and len(self.vocabulary):
            hashes = spans.hashes()
            place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            words = np.where(self.vocabulary[place] == hashes, place + 1, 0).astype(np.int32)
            owner = spans.owners()
            items, starts = self._candidates(words, spans.bounds[1:][owner])
            for first in range(0, len(items), 1 << 14):
                self._verify(words, spans.bounds, owner, items[first:first + (1 << 14)],
                             starts[first:first + (1 << 14)], found)
        return [[{"item_id": self.item_ids[i], "edits": edits, "item_words": int(self.sizes[i])}
                 for i, edits in sorted(each.items())] for each in found]

    def _verify(self, words: np.ndarray, bounds: np.ndarray, owner: np.ndarray, items: np.ndarray,
                starts: np.ndarray, found: list[dict[int, int]]) -> None:
        size, allowed = self.sizes[items], self.allowed[items]
        # The text is that of the window's middle word, which any match includes.
        text = owner[np.clip(starts + size // 2, 0, len(words) - 1)]
        low = np.maximum(starts - allowed, bounds[text])
        high = np.maximum(np.minimum(starts + size + allowed, bounds[text + 1]), low)
        width = high - low
        steps = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        pairs = np.repeat(items, width) * (len(self.vocabulary) + 1) + words[np.repeat(low, width) + steps]
        held = self.item_words[np.minimum(np.searchsorted(self.item_words, pairs), len(self.item_words) - 1)] == pairs
        total = np.append(0, np.cumsum(held))[np.append(0, np.cumsum(width))]
        for k in np.flatnonzero(np.diff(total) >= size - allowed).tolist():
            item, best = int(items[k]), found[text[k]]
            if best.get(item, 1) == 0:
                continue
            own = self.words[self.bounds[item]:self.bounds[item + 1]].tolist()
            edits = least_edits(own, words[low[k]:high[k]].tolist())
            if edits <= min(allowed[k], best.get(item, edits)):
                best[item] = edits


def leaks(text: Column, index: ItemIndex) -> Column:
    """The benchmark items in a text: an array of ``item_id``, ``edits`` and ``item_words``."""

    @F.arrow_udf(LEAKS)
    def find_batch(texts: pa.Array) -> pa.Array:
        return pa.array([row for piece in slices(texts) for row in index.find(piece)], pa.list_(pa.struct(
            [("item_id", pa.int64()), ("edits", pa.int32()), ("item_words", pa.int32())])))

    return find_batch(text)


def item_indexes(items: DataFrame, at_once: int = ITEMS_AT_ONCE) -> Iterator[ItemIndex]:
    """Indexes over ``(item_id, text)`` rows, of about ``at_once`` items each, built one after the other."""
    blocks = max(1, -(-items.count() // at_once))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        part = part.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
        yield ItemIndex(part["item_id"].to_pylist(), part["text"])


def find_leaks(docs: DataFrame, items: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """One row per document and leaked item: ``doc_id, item_id, edits, item_words``."""
    rounds = [stored(docs.select("doc_id", F.explode(leaks(F.col("text"), index)).alias("leak"))
                     .select("doc_id", "leak.*"), "leaks") for index in item_indexes(items, at_once)]
    return reduce(DataFrame.union, rounds)


def without_leaks(docs: DataFrame, items: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns."""
    for index in item_indexes(items, at_once):
        docs = stored(docs.filter(F.size(leaks(F.col("text"), index)) == 0), "without_leaks")
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

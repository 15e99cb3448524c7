"""Words of many texts at once, as numpy arrays over Arrow's own text buffer.

An Arrow batch of texts is one run of UTF-8 bytes plus offsets. Finding and
hashing words there costs a few array operations per batch instead of Python
objects per word. Batches are handled in slices of a few megabytes, so memory
stays bounded however many rows Spark puts in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def _byte_set(values: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = _byte_set(b" \t\n\x0b\x0c\r")
SPACE = _byte_set(b" ")
LINE_FEED = _byte_set(b"\n")
NOT_ALPHANUMERIC = _byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_KEEP_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


class FlatText:
    """Texts as one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, breaks: np.ndarray = WHITE_SPACE) -> Words:
        """The maximal runs of bytes outside ``breaks``, never across two texts."""
        size = len(self.data)
        inside = ~breaks[self.data]
        opens = np.zeros(size + 1, dtype=bool)
        opens[self.bounds] = True
        before = np.empty(size, dtype=bool)
        before[:1] = False
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | opens[:-1]))
        after = np.empty(size, dtype=bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | opens[1:])) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def spaced_words(self, breaks: np.ndarray = WHITE_SPACE) -> Words:
        """Words with the breaks before them; breaks that end a text form its last word.

        Together these cover every byte.
        """
        opens = np.zeros(len(self.data) + 1, dtype=bool)
        opens[self.words(breaks).ends] = True
        opens[self.bounds] = True
        starts = np.flatnonzero(opens[:-1])
        return Words(self.data, starts, np.append(starts[1:], len(self.data)),
                     np.searchsorted(starts, self.bounds))


class Words:
    """Spans of a byte array; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 bounds: np.ndarray):
        self.data, self.starts, self.ends, self.bounds = data, starts, ends, bounds

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, read eight bytes at a time."""
        eights = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([self.data, np.zeros(8, dtype=np.uint8)]), 8)
        left = self.ends - self.starts
        out = left.astype(np.uint64)
        at = self.starts
        rows = None
        while len(at):
            block = np.ascontiguousarray(eights[at]).view(np.uint64).ravel()
            block &= _KEEP_LOW_BYTES[np.minimum(left, 8)]
            if rows is None:
                out = mix(out ^ mix(block))
                rows = np.flatnonzero(left > 8)
                at, left = at[rows] + 8, left[rows] - 8
            else:
                out[rows] = mix(out[rows] ^ mix(block))
                more = left > 8
                rows, at, left = rows[more], at[more] + 8, left[more] - 8
        return out


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive values; shorter inputs give none.

    Runs of 1, 2, 4, ... values are joined by doubling, so the cost grows with
    the logarithm of ``length``.
    """
    size = len(hashes) - length + 1
    if size <= 0:
        return np.empty(0, dtype=np.uint64)
    power, done, total = hashes, 0, None
    step = 1
    while True:
        if length & step:
            part = power[done:done + size]
            total = part if total is None else mix(total * np.uint64(3) + part)
            done += step
        if done == length:
            return total
        power = mix(power[:-step] * np.uint64(5) + power[step:])
        step *= 2


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[FlatText]:
    """Cut a text column into pieces of about ``limit`` bytes; nulls read as empty.

    A text is never split, so one longer than ``limit`` forms its own piece.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield FlatText(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def join_pieces(ids: np.ndarray, table: np.ndarray, table_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate table entries: entry ``i`` is ``table[table_bounds[i]:table_bounds[i + 1]]``.

    Returns the joined values and where each entry starts in them, with the
    total length as the last value.
    """
    sizes = table_bounds[ids + 1] - table_bounds[ids]
    bounds = np.zeros(len(ids) + 1, dtype=np.int64)
    np.cumsum(sizes, out=bounds[1:])
    take = np.arange(bounds[-1]) + np.repeat(table_bounds[ids] - bounds[:-1], sizes)
    return table[take], bounds


class WordCodes:
    """Codes of words, where each different word is encoded once.

    ``encode`` takes the bytes of words end to end and where each starts, and
    returns their codes in the same form. Codes are kept for later batches,
    and dropped once ``limit`` words are held.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                 limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, dtype=np.uint64)
        self.codes = np.empty(0, dtype=np.int32)
        self.spans = np.empty((0, 2), dtype=np.int64)  # of each word's codes

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all words end to end, and where each word's codes start."""
        order = np.argsort(hashes := words.hashes())
        first = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
        which = np.empty(len(order), dtype=np.int64)
        which[order] = np.cumsum(first) - 1
        chosen, hashes = order[first], hashes[order[first]]
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if len(self.hashes) + new.sum() > self.limit:
            self._forget()
            new[:] = True
        if new.any():
            take = chosen[new]
            spans = np.stack([words.starts[take], words.ends[take]], axis=1).ravel()
            codes, bounds = self.encode(*join_pieces(np.arange(len(take)) * 2, words.data, spans))
            spans = np.stack([bounds[:-1], bounds[1:]], axis=1) + len(self.codes)
            self.codes = np.concatenate([self.codes, codes.astype(np.int32)])
            self.hashes = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(self.hashes, kind="stable")
            self.hashes, self.spans = self.hashes[order], np.concatenate([self.spans, spans])[order]
        place = np.searchsorted(self.hashes, hashes)
        return join_pieces(place[which] * 2, self.codes, self.spans.ravel())

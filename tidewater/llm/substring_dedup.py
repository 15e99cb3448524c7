"""Remove passages that occurred earlier in the corpus, wherever they stand.

A passage repeats if ``min_words`` consecutive words of it occur earlier: in a
document with a smaller id, or further up in the same one. The search seeds on
anchors and extends from them:

1. Anchors by winnowing: in every window of ``min_words`` words, the least hash
   of its ``ANCHOR_WORDS``-word runs. Equal windows choose equal anchors, so
   meeting on anchors misses nothing. Neighbouring windows that choose the same
   run form a stretch.
2. Documents join on anchors that occur more than once.
3. Matches extend both ways over the whole stretch: a stretch equal to an
   earlier one is a repeat from end to end. Where stretches around an anchor
   differ, as at the edges of a copied passage, they are compared window by
   window.
4. Overlapping repeats merge into maximal ones, and their words are removed.

Each comparison finds the earliest occurrence with an aggregation, never by
pairing occurrences, so a passage found in a third of all documents costs no
more than any other text of that length.

Null and empty texts have no words. A row without id is left whole and never
counts as an earlier occurrence. Rows repeated with id and text are one
document. Texts under one id are told apart by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.flat_text import FlatText, join_pieces, mix, runs_hash, slices
from tidewater.llm.stored import stored
from tidewater.sources import read_table

MIN_WORDS = 20
ANCHOR_WORDS = 5

# A place in the corpus is `doc_id` and `at`: the text's hash in the upper half
# and the number of the word in the lower.
_PLACE = "struct(doc_id, at)"


def _window_hashes(texts: FlatText, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes; the starts and hashes of all windows inside one text; word bounds."""
    words = texts.words()
    hashes = words.hashes()
    windows = runs_hash(hashes, length)
    last = np.repeat(words.bounds[1:], words.counts())[:len(windows)]
    starts = np.flatnonzero(np.arange(len(windows)) + length <= last)
    return hashes, starts, windows, words.bounds


def stretches(texts: FlatText, min_words: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, text, first word and number of windows of every stretch."""
    hashes, starts, windows, bounds = _window_hashes(texts, min_words)
    anchors = runs_hash(hashes, ANCHOR_WORDS)
    chosen = np.arange(len(anchors))
    span = min_words - ANCHOR_WORDS + 1
    done = 1
    while done < span and len(chosen):  # least of every `span` neighbours, the first if equal
        step = min(done, span - done)
        chosen = np.where(anchors[chosen[step:]] < anchors[chosen[:-step]], chosen[step:], chosen[:-step])
        done += step
    if not len(starts):
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    chosen = chosen[starts]
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    sizes = np.diff(first, append=len(starts))
    # The first and the last window of a stretch cover all its words.
    ends = windows[starts[first]], windows[starts[first + sizes - 1]]
    whole = mix(ends[0] + mix(ends[1] + sizes.astype(np.uint64)))
    owner = np.searchsorted(bounds, starts[first], side="right") - 1
    return anchors[chosen[first]], whole, owner, starts[first] - bounds[owner], sizes


def _seeds(docs: DataFrame, min_words: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, stamps, first = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.int64), 0
            for piece in slices(batch.column(2)):
                anchor, whole, owner, start, size = stretches(piece, min_words)
                row = owner + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(ids[row]),
                     pa.array((stamps[row] << 32) | start), pa.array(size.astype(np.int32))],
                    names=["anchor", "stretch", "doc_id", "at", "windows"])
                first += len(piece)

    return docs.mapInArrow(find, "anchor long, stretch long, doc_id long, at long, windows int")


def _by_document(runs: DataFrame) -> DataFrame:
    """Runs of windows gathered per document, each once however many rows repeat the document."""
    return (runs.groupBy("doc_id", F.shiftright("at", 32).cast("int").alias("stamp"))
            .agg(F.collect_set(F.struct(F.expr("at & 4294967295").alias("start"), "windows")).alias("runs")))


def _run_arrays(runs: pa.Array, first: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and number of windows of the runs of some rows."""
    part = runs.slice(first, count).fill_null([])
    values = part.flatten()
    owner = np.repeat(np.arange(count), np.diff(part.offsets.to_numpy()))
    return owner, values.field("start").to_numpy(), values.field("windows").to_numpy().astype(np.int64)


def _later(found: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``found`` whose ``keys`` also occur at an earlier place.

    The first places are stored: a join of two plain inputs is one that Spark
    can split where a key is frequent.
    """
    earliest = found.groupBy(*keys).agg(F.expr(f"min({_PLACE}) AS first"), F.expr(f"max({_PLACE}) AS last"))
    earliest = stored(earliest.filter("last > first").drop("last"), "first-places")
    return found.join(earliest, keys).filter(f"{_PLACE} > first")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, stamp, runs)``: the windows of each document that occurred earlier.

    ``stamp`` is the hash of the text, and a run is the first word and the
    number of consecutive windows of ``min_words`` words.
    """
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", F.hash("text").alias("stamp"), "text")
    seeds = _seeds(docs, min_words)
    shared = stored(seeds.groupBy("anchor").count().filter("count > 1").select("anchor"), "repeated-anchors")
    matched = stored(seeds.join(shared, "anchor"), "shared-anchors")
    whole = _later(matched, ["anchor", "stretch"])

    different = matched.groupBy("anchor", "stretch").agg(F.min(F.struct("doc_id", "at", "windows")).alias("first"))
    several = stored(different.groupBy("anchor").count().filter("count > 1").select("anchor"), "edge-anchors")
    edges = _by_document(different.join(several, "anchor").select("first.*"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, stamps, first = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.int64), 0
            for piece in slices(batch.column(2)):
                _, _, windows, bounds = _window_hashes(piece, min_words)
                owner, start, size = _run_arrays(batch.column(3), first, len(piece))
                steps = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                owner, start = np.repeat(owner, size), np.repeat(start, size) + steps
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows[bounds[owner] + start].view(np.int64)), pa.array(ids[first + owner]),
                     pa.array((stamps[first + owner] << 32) | start)], names=["window", "doc_id", "at"])
                first += len(piece)

    windows = stored(docs.join(edges, ["doc_id", "stamp"]).select("doc_id", "stamp", "text", "runs")
                     .mapInArrow(extend, "window long, doc_id long, at long"), "edge-windows")
    parts = _later(windows, ["window"]).withColumn("windows", F.lit(1))
    return _by_document(whole.select("doc_id", "at", "windows").union(parts.select("doc_id", "at", "windows")))


def _without_runs(text: Column, runs: Column, min_words: int) -> Column:
    """``(n_words, n_removed, kept)``: a text without the words that ``runs`` cover."""

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, all_runs: pa.Array) -> pa.Array:
        parts, first = [], 0
        for piece in slices(texts):
            words = piece.words()
            owner, start, size = _run_arrays(all_runs, first, len(piece))
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, words.bounds[owner] + start, 1)
            np.add.at(change, words.bounds[owner] + start + size + min_words - 1, -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            # Each kept word is taken with the byte after it, which becomes a space.
            spans = np.stack([words.starts, words.ends + 1], axis=1).ravel()
            data, ends = join_pieces(kept * 2, np.append(piece.data, 0).astype(np.uint8), spans)
            data[ends[1:] - 1] = ord(" ")
            bounds = np.searchsorted(kept, words.bounds)
            filled = np.diff(bounds) > 0
            data = np.delete(data, ends[bounds[1:][filled]] - 1)
            offsets = ends[bounds] - np.append(0, np.cumsum(filled))
            texts_kept = pa.StringArray.from_buffers(
                len(piece), pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes()))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(words.counts()), pa.array(words.counts() - np.diff(bounds)), texts_kept],
                names=["n_words", "n_removed", "kept"]))
            first += len(piece)
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    return cut(text, runs)


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for each row of ``docs``.

    ``kept`` holds the remaining words, joined by single spaces.
    """
    runs = repeated_runs(docs, min_words)
    return (docs.select("doc_id", F.hash("text").alias("stamp"), "text").join(runs, ["doc_id", "stamp"], "left")
            .select("doc_id", _without_runs(F.col("text"), F.col("runs"), min_words).alias("out"))
            .select("doc_id", "out.*"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from all documents and digest what is kept."""
    return (remove_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))

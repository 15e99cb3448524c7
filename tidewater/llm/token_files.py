"""Token ids as compact binary files, written in document order and read back.

A file is a Parquet table of blocks, so it lives on any store Spark writes to
and a lost task leaves nothing half-written. A block holds some megabytes of
consecutive documents:

* ``ranks``: the block's distinct ids, most frequent first, as little-endian
  32-bit integers. A token is stored as its place in this list, so frequent
  tokens take one byte and nearly all others two.
* ``control``: two bits per token, lowest first: its number of bytes less one.
* ``data``: those bytes, lowest first, without gaps.
* ``doc_ids`` and ``sizes``: the documents and their numbers of tokens.
* ``part`` and ``part_start``: the writing task, numbered in document order,
  and the tokens that task wrote before this block.

Nulls and empty texts hold the end id alone. Rows without id come first;
repeated ids stand next to each other.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.flat_text import WHITE_SPACE, FlatText, WordCodes, join_pieces, slices
from tidewater.session import new_work_dir
from tidewater.sources import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_BYTES = 6 << 20
BLOCK_SCHEMA = ("part int, part_start long, doc_ids array<long>, sizes array<int>, "
                "ranks binary, control binary, data binary")

# White space beyond ASCII, followed by ASCII white space: there the tokenizer
# looks at both, so words can't be encoded apart.
_MIXED_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][ \t\n\v\f\r]")

# For each control byte, the sizes of its four numbers.
_SIZES_OF = np.array([[(b >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for b in range(256)])
_LOW_BYTES = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


class ByteTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct word of a batch once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task per core
        self.model = tokenizers.Tokenizer.from_file(path)
        # One character of a token stands for one byte of text.
        self.sizes = np.array([len(self.model.id_to_token(i) or "") for i in range(self.model.get_vocab_size())])
        self.codes = WordCodes(self._encode_words)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.int64)
                for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: FlatText) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start."""
        if _MIXED_SPACE.search(texts.data.tobytes().decode()):
            each = self._ids([texts.data[a:b].tobytes().decode()
                              for a, b in zip(texts.bounds[:-1], texts.bounds[1:])])
            return np.concatenate(each), np.cumsum([0, *map(len, each)])
        words = texts.spaced_words()
        ids, word_starts = self.codes.of(words)
        return ids, word_starts[words.bounds]

    def _encode_words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Words that start with white space and end without it encode alike end to end.
        joined = WHITE_SPACE[data[bounds[:-1]]] & ~WHITE_SPACE[data[bounds[1:] - 1]]
        order = np.concatenate([np.flatnonzero(~joined), np.flatnonzero(joined)])
        spans = np.stack([bounds[:-1][order], bounds[1:][order]], axis=1).ravel()
        data, bounds = join_pieces(np.arange(len(order)) * 2, data, spans)
        alone = int((~joined).sum())
        cuts = np.unique(np.concatenate([np.arange(alone + 1), np.arange(alone, len(order), 4096), [len(order)]]))
        ids = np.concatenate(self._ids([data[a:b].tobytes().decode()
                                        for a, b in zip(bounds[cuts[:-1]], bounds[cuts[1:]])]))
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), bounds[1:]) + 1
        spans = np.empty((len(order), 2), dtype=np.int64)
        spans[order] = np.stack([np.append(0, ends[:-1]), ends], axis=1)
        return join_pieces(np.arange(len(order)) * 2, ids, spans.ravel())


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``ranks``, ``control`` and ``data`` of a block."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), dtype=np.uint32)
    rank_of[ranked] = np.arange(len(ranked), dtype=np.uint32)
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = np.append(extra, np.zeros(-len(ids) % 4, dtype=np.uint8)).reshape(-1, 4)
    control = (control << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    return ranked.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ranks: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids of a block."""
    sizes = _SIZES_OF[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    starts = np.cumsum(sizes) - sizes
    fours = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data + bytes(4), dtype=np.uint8), 4)
    places = np.ascontiguousarray(fours[starts]).view("<u4").ravel() & _LOW_BYTES[sizes]
    return np.frombuffer(ranks, dtype="<u4")[places]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode ``text`` and write the ids to the new folder ``path`` in ascending ``doc_id`` order."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, written = _tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            first = 0
            for piece in slices(batch.column(1), BLOCK_BYTES):
                ids, bounds = tokenizer.encode(piece)
                ids = np.insert(ids, bounds[1:], end_id)
                sizes = np.diff(bounds) + 1
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "part_start": [written],
                    "doc_ids": pa.array([batch.column(0).slice(first, len(piece))], pa.list_(pa.int64())),
                    "sizes": pa.array([sizes], pa.list_(pa.int32())),
                    **{name: [value] for name, value in zip(("ranks", "control", "data"), pack(ids))}})
                written += len(ids)
                first += len(piece)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(to_blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, tokens)`` per document.

    ``tokens`` holds its ids as little-endian 32-bit integers, and ``start`` is
    the number of ids of all documents before it.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per writing task, so the running total over all of them is small.
    totals = (blocks.select("part", F.expr("aggregate(sizes, 0L, (total, size) -> total + size)").alias("tokens"))
              .groupBy("part").agg(F.sum("tokens").alias("tokens")))
    before = totals.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))

    def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row].as_py() for name in ("part", "part_start", "ranks",
                                                                            "control", "data")}
                doc_ids = batch.column("doc_ids")[row].values
                bounds = np.append(0, np.cumsum(batch.column("sizes")[row].values.to_numpy(), dtype=np.int64))
                ids = unpack(block["ranks"], block["control"], block["data"], int(bounds[-1]))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(len(doc_ids), block["part"], dtype=np.int32)),
                    "doc_id": doc_ids, "part_start": pa.array(block["part_start"] + bounds[:-1]),
                    "tokens": pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})

    return (blocks.mapInArrow(to_documents, "part int, doc_id long, part_start long, tokens binary")
            .join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "tokens"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and summarise what the files hold, per document."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(tokens) div 4").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))

"""SentencePiece byte-pair encoding and decoding, vectorised over whole batches.

Texts are cut into words (a run of spaces and the characters after it), and each
distinct word of a batch is encoded once. All words merge together: the symbols
of every unfinished word lie in one flat array, each merge round finds the best
pair of each word with a segmented minimum, merges it, and compacts the array,
until no word has a pair left.

Nulls and empty texts have no ids and decode to the empty text. Repeated rows
give repeated results. Other columns are untouched.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.flat_text import SPACE, FlatText, WordCodes, join_pieces, slices
from tidewater.sources import read_table

MODEL_FILE = "piece_bpe_32k.model"
WORD_MARK = "▁"  # stands for a space inside pieces
NO_PAIR = np.iinfo(np.int32).max


class PieceModel:
    """Vocabulary tables of a SentencePiece BPE model with byte fallback.

    A symbol is a piece id; a character outside the vocabulary is the number of
    pieces plus its code point, and never merges.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(count)]
        merged = {p: i for i, p in enumerate(pieces)
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if any(WORD_MARK in p.lstrip(WORD_MARK) for p in merged):
            raise ValueError("pieces that span several words are not supported")
        scores = np.array([model.get_score(i) for i in range(count)])
        _, rank = np.unique(-scores, return_inverse=True)
        self.count = count
        self.bytes_to_id = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
                                    dtype=np.int32)

        self.symbol_of = np.arange(0x110000, dtype=np.int32) + count
        for piece, i in merged.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        self.symbol_of[ord(" ")] = self.symbol_of[ord(WORD_MARK)]

        # Every way to build a piece from two pieces. A piece is `hasty` if a
        # longer piece made from it ranks as high: after one such merge that
        # longer piece comes first, so a word may not merge two at once.
        pairs = {}
        self.hasty = np.zeros(count, dtype=bool)
        for piece, i in merged.items():
            for cut in range(1, len(piece)):
                left, right = merged.get(piece[:cut]), merged.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * count + right] = i
                for part in (left, right):
                    if part is not None and rank[i] <= rank[part]:
                        self.hasty[part] = True
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_piece = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int32)
        self.rank = rank.astype(np.int32)

        shown = [b"" if model.is_control(i) else bytes([int(p[3:5], 16)]) if model.is_byte(i)
                 else " ⁇ ".encode() if model.is_unknown(i)
                 else p.replace(WORD_MARK, " ").encode() for i, p in enumerate(pieces)]
        self.shown = np.frombuffer(b"".join(shown), dtype=np.uint8)
        self.shown_bounds = np.cumsum([0, *map(len, shown)])
        self.codes = WordCodes(self.encode_words)
        self.starts_word = np.array([p.startswith(WORD_MARK) for p in pieces])

    def best_pieces(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece each pair of symbols merges into, and its rank (``NO_PAIR``: none)."""
        keys = left.astype(np.int64) * self.count + right
        keys[(left >= self.count) | (right >= self.count)] = -1
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        piece = self.pair_piece[at]
        return piece, np.where(self.pair_keys[at] == keys, self.rank[piece], NO_PAIR)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words to the end; ``word`` is each symbol's word, ascending."""
        done_symbols, done_words = [], []
        piece, rank = self.best_pieces(symbols, np.append(symbols[1:], 0))
        rank[np.flatnonzero(np.diff(word, append=-1))] = NO_PAIR
        while len(symbols):
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(firsts, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, firsts), sizes)
            open_ = best < NO_PAIR
            if not open_.all():
                done_symbols.append(symbols[~open_])
                done_words.append(word[~open_])
                symbols, word, piece, rank, best = (x[open_] for x in (symbols, word, piece, rank, best))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            # Where equal pairs overlap, every second one merges, from the left.
            new_run = np.diff(hits, prepend=-2) > 1
            run_start = hits[np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))]
            first_of_word = np.diff(word[hits], prepend=-1) > 0
            hits = hits[np.where(self.hasty[piece[hits]], first_of_word, (hits - run_start) % 2 == 0)]

            symbols[hits] = piece[hits]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            rank[hits] = rank[hits + 1]  # marks a word's last symbol; others are renewed below
            moved = np.cumsum(keep) - 1
            symbols, word, piece, rank = symbols[keep], word[keep], piece[keep], rank[keep]
            touched = np.zeros(len(word) + 1, dtype=bool)
            touched[moved[hits]] = touched[moved[hits] - 1] = True
            changed = np.flatnonzero(touched[:-1])
            inner = changed[changed + 1 < len(word)]
            last = np.ones(len(changed), dtype=bool)
            last[:len(inner)] = word[inner] != word[inner + 1]
            rank[changed[last]] = NO_PAIR
            renew = changed[~last]
            piece[renew], rank[renew] = self.best_pieces(symbols[renew], symbols[renew + 1])
        if not done_symbols:
            return symbols, word
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_words(self, data: np.ndarray, word_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that lie end to end in ``data``, and where each word's ids start."""
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        heads = (data & 0xC0) != 0x80
        word = np.repeat(np.arange(len(word_bounds) - 1), np.diff(word_bounds))[heads]
        symbols, word = self.merge(self.symbol_of[codes], word)
        bounds = np.searchsorted(word, np.arange(len(word_bounds)))
        unknown = symbols >= self.count
        if unknown.any():  # spelled as their UTF-8 bytes
            chars, which = np.unique(symbols[unknown] - self.count, return_inverse=True)
            spelled = [chr(c).encode() for c in chars]
            table = np.concatenate([np.arange(self.count, dtype=np.int32),
                                    self.bytes_to_id[np.frombuffer(b"".join(spelled), dtype=np.uint8)]])
            table_bounds = np.concatenate([np.arange(self.count),
                                           self.count + np.cumsum([0, *map(len, spelled)])])
            entries = symbols.copy()
            entries[unknown] = self.count + which
            symbols, starts = join_pieces(entries, table, table_bounds)
            bounds = starts[bounds]
        return symbols, bounds

    def encode(self, texts: FlatText) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start."""
        texts = _with_plain_spaces(texts)
        filled = np.flatnonzero(np.diff(texts.bounds))
        data = np.insert(texts.data, texts.bounds[filled], ord(" "))
        shift = np.zeros(len(texts.bounds), dtype=np.int64)
        shift[filled + 1] = 1
        spaced = FlatText(data, texts.bounds + np.cumsum(shift))
        words = spaced.spaced_words(SPACE)
        ids, word_starts = self.codes.of(words)
        return ids, word_starts[words.bounds]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of id sequences end to end, and where each sequence's bytes start."""
        data, starts = join_pieces(ids, self.shown, self.shown_bounds)
        filled = np.flatnonzero(np.diff(bounds))
        marked = filled[self.starts_word[ids[bounds[filled]]]]
        cut = np.zeros(len(bounds), dtype=np.int64)
        cut[marked + 1] = 1
        return np.delete(data, starts[bounds[marked]]), starts[bounds] - np.cumsum(cut)


def _with_plain_spaces(texts: FlatText) -> FlatText:
    """Texts that hold the word mark itself read as if it were a space."""
    raw, mark = texts.data.tobytes(), WORD_MARK.encode()
    if mark not in raw:
        return texts
    cuts = [raw[a:b].replace(mark, b" ") for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
    return FlatText(np.frombuffer(b"".join(cuts), dtype=np.uint8), np.cumsum([0, *map(len, cuts)]))


@functools.lru_cache(maxsize=2)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def encode(text: Column, model_path: str) -> Column:
    """Piece ids of a text, without begin and end ids: ``array<int>``."""

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in slices(texts):
            ids, bounds = _model(model_path).encode(piece)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode_batch(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text that piece ids made by ``encode`` stand for."""

    @F.arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        parts = []
        for first in range(0, len(batch), 512):
            part = batch.slice(first, 512).fill_null([])
            bounds = part.offsets.to_numpy().astype(np.int64)
            values = part.values.to_numpy(zero_copy_only=False)[bounds[0]:bounds[-1]]
            data, starts = _model(model_path).decode(values, bounds - bounds[0])
            parts.append(pa.StringArray.from_buffers(
                len(part), pa.py_buffer(starts.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode_batch(ids)


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again; one row per document.

    ``ids_sha256`` digests the decimal ids joined by commas, ``decoded_sha256``
    the decoded text.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    ids = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text"), model_path).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2(decode(F.col("ids"), model_path), 256).alias("decoded_sha256"))

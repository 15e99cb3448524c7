"""Encoders against the libraries whose ids they must give."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tidewater.llm import sentence_pieces, token_files
from tidewater.llm.flat_text import slices

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def odd_texts():
    """Made-up texts of few characters, so that all kinds of neighbours occur."""
    rng = random.Random(3)
    made = ["".join(rng.choice("ab'stheing12  \n\t.,!é日▁\xa0") for _ in range(rng.randint(0, 50))) for _ in range(4000)]
    return ["", " ", "   a", "a   ", "\n\n a", "aaaa" * 60, "x" + " " * 40 + "y", "日本語 テキスト 😀", "\x00a", *made]


def split(values, bounds):
    return [values[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]


def test_pieces_equal_the_library():
    model, library = sentence_pieces.PieceModel(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = odd_texts()
    for piece in slices(pa.array(texts)):
        ids, bounds = model.encode(piece)
        assert split(ids, bounds) == library.encode(texts)
        data, starts = model.decode(ids, bounds)
        decoded = [data[a:b].tobytes().decode() for a, b in zip(starts[:-1], starts[1:])]
        assert decoded == [library.decode(i) for i in split(ids, bounds)]


def test_byte_tokens_equal_the_library():
    model, library = token_files.ByteTokenizer(BYTES), tokenizers.Tokenizer.from_file(BYTES)
    for texts in (odd_texts(), [t.replace("\xa0", "") for t in odd_texts()]):
        found = [ids for piece in slices(pa.array(texts)) for ids in split(*model.encode(piece))]
        assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_packed_numbers_of_every_width():
    ids = np.concatenate([np.arange(70_000), np.zeros(9, dtype=np.int64)])
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_token_files_keep_order_and_starts(spark, documents, scratch_dir):
    docs = documents([(5, "five five"), (1, "one"), (3, None), (2, ""), (2, ""), (9, "nine " * 500)])
    token_files.write_token_files(docs, scratch_dir + "/files", BYTES)
    rows = sorted(token_files.read_token_files(spark, scratch_dir + "/files").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [1, 2, 2, 3, 5, 9]
    start = 0
    for row in rows:
        ids = np.frombuffer(row["tokens"], dtype="<u4")
        assert row["start"] == start and ids[-1] == token_files.END_ID
        start += len(ids)


def test_jobs_on_odd_and_empty_tables(spark, documents, tables):
    folder = tables(documents=documents([(1, None), (2, ""), (None, "a b"), (4, "a b"), (4, "a b")]))
    pieces = {(r["doc_id"], r["n_tokens"]) for r in sentence_pieces.document_pieces(spark, folder).collect()}
    assert pieces == {(1, 0), (2, 0), (None, 2), (4, 2)}
    tokens = token_files.document_tokens(spark, folder).collect()
    assert len(tokens) == 5 and tokens[0].asDict().keys() == {"doc_id", "start", "n_tokens", "ids_crc32"}
    assert {r["ids_crc32"] for r in tokens if r["n_tokens"] == 1} == {zlib.crc32(b"\x02\0\0\0")}
    none = documents([]).select(sentence_pieces.decode(sentence_pieces.encode(F.col("text"), PIECES), PIECES))
    assert none.count() == 0

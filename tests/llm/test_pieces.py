"""Piece encoding against the sentencepiece library, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ridelake.llm.pieces import SLICE_ROWS, VOCABULARY, by_slices, encode_documents, loaded, piece_ids, piece_text

TEXTS = [
    None, "", " ", "  a  b ", "x\x00y", "▁x▁▁y", "é é ² m². x²y", "</s><0x41> <s>", "日本語 テキスト🎉" * 3, "x" * 5000, "    " * 33, "\n\n  q\r\n",
    "don't (stop).com 3.14", "naïve Straße", "​z\xa0q", *["".join(random.Random(i).choices("aeinrst   .,\n'12é", k=400)) for i in range(40)],
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_ids_and_texts_equal_the_library(spark, library):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = rows.select("doc_id", piece_ids("text").alias("own")).select("doc_id", "own", piece_text("own").alias("again"))
    for row in encoded.collect():
        expected = library.encode(TEXTS[row.doc_id] or "")
        assert (row.own, row.again) == (expected, library.decode(expected))
    assert encoded.where("false").count() == 0


def test_any_ids_decode_as_in_the_library(library):
    own, rng = loaded(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), random.Random(1)
    for _ in range(500):
        ids = [rng.randrange(3, rng.choice([259, 32000])) for _ in range(8)]
        assert own.decode(ids) == library.decode(ids), ids


def test_long_batches_become_python_objects_slice_by_slice():
    sizes = []

    def lengths(part):
        sizes.append(len(part))
        return pa.array([len(text) for text in part], pa.int32())

    texts = ["x" * (i % 7) for i in range(2 * SLICE_ROWS + 3)]
    assert by_slices(lengths, pa.array(texts)).to_pylist() == [len(text) for text in texts]
    assert sizes == [SLICE_ROWS, SLICE_ROWS, 3]
    assert len(by_slices(lengths, pa.array([], pa.string()))) == 0


def test_documents_are_encoded_and_decoded_in_one_python_pass(spark, library, work):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows.write.parquet(f"{work}/documents.parquet")
    found = encode_documents(spark, work)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    for row in found.collect():
        ids = library.encode(TEXTS[row.doc_id] or "")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]

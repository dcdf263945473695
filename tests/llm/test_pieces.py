"""Encoding equals the SentencePiece library's, and decoding gives the text back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from orderlens.llm import pieces


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return SentencePieceProcessor(model_file=pieces.model_path())


def test_random_texts_are_cut_as_by_the_library(library):
    known = pieces.load_pieces(library.serialized_model_proto())
    encoder, draw, some = pieces.PieceEncoder(known), random.Random(5), list(known.ids)
    for size in range(4000):
        letters = draw.choice(["ab", "aabbtheio  .", "the  \n\t▁é漢0123​😀<s>", some])
        text = library.normalize("".join(draw.choice(letters) for _ in range(size % 50)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist() if text else []
        assert ids == library.encode(text.removeprefix("▁").replace("▁", " ")), text


def test_the_memory_of_a_task_is_bounded(library, monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_PARTS", 3)
    encoder = pieces.PieceEncoder(pieces.load_pieces(library.serialized_model_proto()))
    text = library.normalize("many different words in a text that is longer than the memory")
    assert encoder.encode(text) == encoder.encode(text) and len(encoder.known) <= 3 and len(encoder.pairs) <= 3


def test_documents_come_back_whole(library, corpus, prose):
    texts = [None, "", " ", "  two  spaces\n", "ÄÖ 漢字 \u0000 end", "x" * 300_000, prose(1, 60_000), "same", "same"]
    got = {r.doc_id: r for r in pieces.encode_texts(corpus(texts)).collect()}
    for place, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[place].ids, "<u4").tolist() == ids
        assert got[place].decoded == library.decode(ids)
    assert got[6].decoded == texts[6] and len(got) == len(texts)
    assert pieces.encode_texts(corpus(["x"]).filter("doc_id < 0")).count() == 0

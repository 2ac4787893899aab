"""The rank arrays give the ids and texts that the tokenizers library gives."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from trendmart.llm import merge_codec

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up pieces that rules treat apart: contractions, digits, white space of several
# kinds, letters that change in lower case or when composed, and special tokens.
PIECES = [*"aZ19'\n\t 　 éÉσΣİßŸ中字한́‍\u0085\x1c\x00!?.,", "'ll", "  ", "other", "<|endoftext|>", "<|startoftext|>", "<|"]


def texts():
    pick = random.Random(5)
    long_words = ["a" * 3000, "".join(pick.choices("abcdefgh", k=4000)), "中文" * 500, "!?" * 300, "x" * 128, "x" * 129]
    return [None, "", " ", "plain words, twice. plain words", *long_words, *("".join(pick.choices(PIECES, k=20)) for _ in range(3000))]


def test_ids_and_decoded_texts_equal_the_librarys():
    library, codec = Tokenizer.from_file(VOCABULARY), merge_codec.MergeCodec(VOCABULARY)
    rows = texts()
    expected = library.encode_batch([t or "" for t in rows], add_special_tokens=False)
    for text, ids, e in zip(rows, codec.encode(rows), expected):
        assert np.frombuffer(ids, "<u4").tolist() == e.ids, text
        assert codec.decode(ids) == library.decode(e.ids, skip_special_tokens=False), text


def test_forgotten_words_are_encoded_again(monkeypatch):
    codec = merge_codec.MergeCodec(VOCABULARY)
    first = codec.encode(["some words here"])
    monkeypatch.setattr(merge_codec, "REMEMBERED", 2)
    assert codec.encode(["some words here"]) == first and len(codec.stretches) == 3


def test_tables_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (1, "a b", 2), (None, None, 3)], "doc_id long, text string, ids int")
    encoded = merge_codec.encode_words(docs, VOCABULARY)
    found = merge_codec.decode_words(encoded, VOCABULARY).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, ""), (1, "a</w> b</w>"), (1, "a</w> b</w>")]
    assert merge_codec.encode_words(docs.where("doc_id > 5"), VOCABULARY).collect() == []

"""The word-by-word encoder gives the ids that the tokenizers library gives."""

import os
import random

import pytest
from tokenizers import Tokenizer

from trendmart.llm import subwords
from trendmart.llm.subwords import WordwiseEncoder

# Deliberately odd pieces of text, made up for this test.
PIECES = [
    "word", "Word.", "the", "é", "ß", "İ", "中文", "don't", "'s", "12", "!", "$$$", ",", "?!", "a.\nb", "x!\ny,",
    " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "́", "​", "\x1c", "<|endoftext|>", "</w>",
]


@pytest.mark.parametrize("name, space_joins_word", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_equal_the_library_on_odd_texts(name, space_joins_word):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(2)
    texts = ["", *PIECES]
    for between in ("", " "):
        texts += [between.join(rng.choices(PIECES, k=rng.randint(2, 9))) for _ in range(3000)]
    expected = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    found = WordwiseEncoder(file, space_joins_word).encode([*texts, None])
    assert [ids.tolist() for ids in found] == [e.ids for e in expected] + [[]]


def test_all_remembered_words_and_parts_count_towards_the_limit(monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED", 100)
    encoder = WordwiseEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), False)
    names = ["".join(random.Random(i).choices("abcdefgh", k=9)) for i in range(600)]  # made-up words
    for i in range(0, 600, 10):
        encoder.encode([" ".join(names[i : i + 10])])
        stores = (encoder.known, encoder.firsts, encoder.parts, encoder.tails)
        assert sum(map(len, stores)) <= 100 + 2 * 10

"""Texts encoded word by word must get the ids of the whole text, however words, marks, case and accents meet."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from quadro.llm.length_packing import WordTokenizer
from quadro.llm.queries import tokenizer_file
from quadro.llm.text_blocks import text_blocks


def _ids(words: WordTokenizer, texts: list[str]) -> list[list[int]]:
    return [ids.tolist() for block in text_blocks(pa.array(texts)) for ids in words.ids(block)]


def test_ids_are_those_of_the_whole_text():
    source = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    whole, words = Tokenizer.from_str(source), WordTokenizer(source)
    # Made up for this test: bits that change their meaning beside each other.
    bits = ["Word", "DON", "'S", "'t", "'", "...", ",", "H", "h", "̱", "I", "̇", "=", "̸", "é", "É", "ß", "ς", "Σ", "7", "42", "_", "$$", " ", " ", "\n", "\x1c", " ", "中", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "K", "K"]
    draw = random.Random(5)
    texts = ["", "?", *("".join(draw.choices(bits, k=draw.randint(1, 12))) for _ in range(4000))]
    plain = [b for b in bits if b.isascii() and "|" not in b]
    texts += ["".join(draw.choices(plain, k=draw.randint(1, 12))) for _ in range(4000)]
    assert _ids(words, texts) == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_case_and_marks_make_no_new_words():
    words = WordTokenizer(Path(tokenizer_file("word_bpe_49k.json")).read_text())
    _ids(words, ["river River RIVER, river. (river) river!"])
    assert len(words.cache) == len({"river", ",", ".", "(river", ")", "!"})

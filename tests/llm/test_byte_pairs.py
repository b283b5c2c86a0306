"""Byte-pair encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from playtrace.llm import byte_pairs

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
library = Tokenizer.from_file(WORDS)
encoder = byte_pairs.Encoder(WORDS)


def ids_of(text):
    return np.frombuffer(byte_pairs.encode_texts([text.encode()], WORDS)[0], "<u4").tolist()


def test_letters_are_those_of_the_library():
    # Unicode versions differ in whether the second character is a letter.
    text = ":\U0003d000"
    assert ids_of(text) == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("aehinorst'd ") | st.text("ab") | st.lists(st.sampled_from(
    ["<|endoftext|>", "<|startoftext|>", "<|", "don't", "Ünïcode", "é", "日本語", "İ", " ", "\x1c", "\x85", " ", "12", "..."])).map("".join))
def test_ids_are_those_of_the_library(text):
    assert ids_of(text) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("letters", ["a", "ab", "thein", "aeionrst", "0x日e"])
def test_a_long_piece_in_parts_of_any_size(letters):
    dice = random.Random(5)
    word = "".join(dice.choices([c for c in letters if c.isalpha()], k=12_000))
    symbols = "".join(s for s, _ in library.pre_tokenizer.pre_tokenize_str(word))
    parts = []
    while sum(map(len, parts)) < len(symbols):
        at = sum(map(len, parts))
        parts.append(symbols[at:at + dice.randrange(0, 90)])
    assert list(encoder.piece(parts)) == library.encode(word, add_special_tokens=False).ids


def test_tokens_leave_the_encoder_before_the_text_ends():
    read = 0

    def endless():
        nonlocal read
        while True:
            read += 10
            yield "therein" * 2

    first = [token for token, _ in zip(encoder.piece(endless()), range(5))]
    assert first == library.encode("therein" * 1000, add_special_tokens=False).ids[:5]
    assert read < 20 * encoder.merges.lookahead


def test_merges_that_make_a_token_twice_are_refused():
    with pytest.raises(ValueError):
        byte_pairs.Merges({c: i for i, c in enumerate(["a", "b", "ab", "ba", "aba"])}, [["a", "b"], ["b", "a"], ["ab", "a"], ["a", "ba"]], "")


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_decoding_ids_in_parts(file):
    decoder, other = byte_pairs.Decoder(file), Tokenizer.from_file(file)
    dice = random.Random(7)
    for _ in range(200):
        ids = dice.choices(range(other.get_vocab_size()), k=dice.randrange(0, 12))
        cut = dice.randrange(0, len(ids) + 1)
        assert "".join(decoder.texts([ids[:cut], [], ids[cut:]])) == other.decode(ids, skip_special_tokens=False)


def test_documents_with_odd_rows(spark):
    texts = [None, "", "  \n", "Plain words, plain words.", "Plain words, plain words.", "x" * 50_000, "a<|endoftext|>b"]
    rows = spark.createDataFrame([(i, t, "more") for i, t in enumerate(texts)] + [(None, "no id", "more")], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(rows, WORDS), WORDS).collect()}
    assert len(found) == 8
    for i, text in [*enumerate(texts), (None, "no id")]:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == expected
        assert found[i].text == library.decode(expected, skip_special_tokens=False)
    assert byte_pairs.decode(byte_pairs.encode(rows.limit(0), WORDS), WORDS).count() == 0

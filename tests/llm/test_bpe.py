from __future__ import annotations

import os
import random
import string

import pytest
from tokenizers import Tokenizer

from seastack.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def odd_texts():
    rng = random.Random(3)
    chars = "abc ABC  \n\t\r\x0b\x1c\x1d\x1e\x1f\x85\xa0 　'sdé日本語🙂٣½_-!?<|>​\x00"
    made = ["".join(rng.choice(chars) for _ in range(rng.randrange(60))) for _ in range(600)]
    return made + ["", " ", "  a", "it's we'll THEY'RE", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endof" + "text|>  x"]


def test_texts_match_the_library(path, library):
    codec = bpe.BytePairCodec(path)
    for text in odd_texts():
        want = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == want, repr(text)
        assert codec.encode(text, leaf=4) == want, repr(text)
        assert codec.decode(want) == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("leaf", [1, 3, 17, 200])
def test_long_unsplit_text_joins_exactly(path, library, leaf):
    codec, rng = bpe.BytePairCodec(path), random.Random(leaf)
    texts = [
        "a" * 999, "ab" * 700 + "a", "thequickbrownfoxjumpsoverthelazydog" * 40, "é" * 500, "=" * 1234,
        "".join(rng.choice(string.ascii_letters) for _ in range(3000)), "日本語" * 300,
        "".join(rng.choice(["tion", "the", "er", "ing", "in", "st", "a"]) for _ in range(1500)),
    ]
    for text in texts:
        assert codec.encode_unsplit(text.encode(), leaf) == library.encode(text, add_special_tokens=False).ids


def test_table_round_trip_with_odd_rows(documents, library):
    texts = [*odd_texts()[:50], None, "x" * 50_000, "same", "same"]
    rows = list(enumerate(texts)) + [(None, "no id")]
    docs = documents(rows).selectExpr("*", "1 as ids")
    got = {r.doc_id: (r.ids, r.text) for r in bpe.decode_texts(bpe.encode_texts(docs)).collect()}
    assert got == {i: (library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows}
    assert bpe.encode_texts(documents([])).count() == 0

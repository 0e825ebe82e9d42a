"""The encoder against the tokenizers library, on texts made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quipu.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANDOM = random.Random(1)
TEXTS = ["", " ", "a" * 5000, "ab" * 3000, "é" * 3000, "don't 'll  x\n\n  y ", "\0  x",
         "<|endoftext|> a<|endoftext|>", "日本語テキスト" * 200, "🙂🙃 𝒳𝒴" * 50, "=" * 3001 + " " * 999 + "x",
         "".join(RANDOM.choice("etaoinshr") for _ in range(20000)),
         "".join(RANDOM.choice("aAbB'., \n ١½") for _ in range(20000))]


@pytest.fixture(scope="module")
def merges():
    return bpe.MergeList.from_file(PATH)


def test_tokens_equal_the_library(merges):
    library = Tokenizer.from_file(PATH)
    packed = bpe.Encoder(merges).encode_all(TEXTS)
    decoder = bpe.TextDecoder(merges)
    for text, ids in zip(TEXTS, packed):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert "".join(decoder.feed([i]) for i in expected) + decoder.finish() == text


def test_stream_emits_final_tokens_early(merges):
    word = "".join(RANDOM.choice("etaoinshr") for _ in range(20000)).encode()
    read = 0

    def chunks():
        nonlocal read
        for at in range(0, len(word), 7):
            read = at + 7
            yield word[at:at + 7]

    stream = merges.stream(chunks())
    next(stream)
    assert read < 5 * merges.lookahead
    assert [*merges.stream(chunks())] == merges.merge(word)


def test_round_trip_keeps_rows_and_columns(spark):
    rows = [(1, t, "x") for t in TEXTS] + [(None, None, None), (1, TEXTS[0], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, Token_IDS string")
    tokens = bpe.encode(df, PATH)
    assert tokens.columns == ["doc_id", "text", "token_ids"]
    back = bpe.decode(tokens, PATH, text="again").collect()
    assert len(back) == len(rows)
    assert all(r.again == (r.text or "") for r in back)
    assert bpe.encode(df.limit(0), PATH).count() == 0

"""The piece encoder against the sentencepiece library, on texts made up for the test."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from quipu.llm import pieces, queries

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANDOM = random.Random(2)
TEXTS = ["", " ", "a", "  a  b\n c\0d\t ", "▁x ▁ y", "<s> </s> <0x0A>", "日本語テキスト🙂 é é" * 50, "a" * 3000,
         "=-" * 2000 + " " * 999 + "x", "don't 'll  x\n\n  y ",
         "".join(RANDOM.choice("etaoinshr") for _ in range(20000)),
         "".join(RANDOM.choice("aAbB'., \n ١½²eé") for _ in range(20000))]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def table():
    return pieces.Pieces(MODEL)


def test_ids_equal_the_library(library, table):
    texts = [*TEXTS, *("".join(RANDOM.choices([*table.ids], k=40)) for _ in range(300))]
    for text, ids in zip(texts, table.encode(texts)):
        assert ids.tolist() == library.encode(text), text[:60]
        assert table.decode(ids) == library.decode(ids.tolist())


def test_any_ids_decode_as_the_library_does(library, table):
    for _ in range(2000):
        ids = [RANDOM.choice([RANDOM.randrange(0, 259), RANDOM.randrange(0, 32000)]) for _ in range(8)]
        assert table.decode(ids) == library.decode(ids), ids


def test_lists_of_ids_decode_as_the_library_does(library, table):
    lists = [[RANDOM.choice([RANDOM.randrange(0, 259), RANDOM.randrange(0, 32000)]) for _ in range(n % 9)] for n in range(900)]
    lists += [[2], [1, 2], [0], *([*library.encode(t), 2] for t in TEXTS)]
    column = pa.array([None, [5], *lists, None], pa.list_(pa.int32()))
    assert table.decode_lists(column[2:]) == [*map(library.decode, lists), ""]
    assert table.decode_lists(column[:1]) == [""] and table.decode_lists(column[:0]) == []


def test_each_prefix_has_the_last_piece_of_its_encoding(library, table):
    text = "▁international▁settlements"
    for size, last in enumerate(table.last_pieces(text)[1:], 1):
        assert library.encode(text[1:size].replace("▁", " "))[-1:] in ([last], [])


def test_pieces_stay_apart_as_merging_says(table):
    ids = [*table.ids.values()]
    for _ in range(3000):
        a, b = RANDOM.choices(ids, k=2)
        text = table.texts[a] + table.texts[b]
        parts = [*text]
        while True:  # merge the best pair until none is left
            ranks = [(table.rank.get(table.ids.get(x + y), pieces.NEVER), n)
                     for n, (x, y) in enumerate(zip(parts, parts[1:]))]
            if not ranks or min(ranks)[0] == pieces.NEVER:
                break
            at = min(ranks)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        assert table.stays_apart(a, b) == (parts == [table.texts[a], table.texts[b]])


def test_rows_and_columns_stay(spark, library):
    rows = [(1, t, "x") for t in TEXTS] + [(None, None, None), (1, TEXTS[3], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, Piece_IDS string")
    ids = pieces.encode(df, MODEL)
    assert ids.columns == ["doc_id", "text", "piece_ids"]
    back = pieces.decode(ids, MODEL, text="again").collect()
    assert len(back) == len(rows)
    assert all(r.again == (r.text or "").replace("▁", " ") and r.piece_ids == [*library.encode(r.text or ""), 2] for r in back)
    assert pieces.encode(df.limit(0), MODEL).count() == 0


def test_query_gives_counts_and_digests(spark, library, tmp_path):
    rows = [(n, t) for n, t in enumerate([*TEXTS, None])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.piece_round_trip(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for n, text in rows:
        ids = [*library.encode(text or ""), library.eos_id()]
        assert found[n].n_tokens == len(ids)
        assert found[n].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[n].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()

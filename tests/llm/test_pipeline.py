"""The corpus pipeline over a few made-up documents with nulls, copies and a benchmark passage."""

import random

import corpus_pipeline
from quipu.llm import bpe
from quipu.llm.queries import tokenizer_file


def test_drops_copies_and_benchmark_passages_and_keeps_the_rest(spark, tmp_path):
    r = random.Random(5)
    texts = [" ".join(f"word{r.randrange(5000)}" for _ in range(60)) for _ in range(12)]
    item = " ".join(f"question{i}" for i in range(15))
    rows = [(i, "en", "a", t) for i, t in enumerate(texts)]
    rows += [(20, "en", "b", texts[3]), (21, "en", "b", texts[4] + " more"), (22, None, None, f"{texts[5][:40]} {item} end"),
             (23, "en", "b", None), (24, "en", "b", ""), (25, "en", "b", "write to someone@example.com today")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string") \
        .selectExpr("*", "cast(length(text) as long) as n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(12)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    found = {x["doc_id"]: x["decoded"] for x in bpe.decode(tokens, tokenizer_file(), text="decoded").collect()}
    assert set(found) == {*range(12), 23, 24, 25}
    assert all(found[i] == texts[i] for i in range(12))
    assert "someone@example.com" not in found[25] and found[25].endswith(" today")


def test_near_copies_are_found_row_by_row_whatever_the_ids(spark, tmp_path):
    r = random.Random(6)
    a, b, c = (" ".join(f"word{r.randrange(5000)}" for _ in range(60)) for _ in range(3))
    rows = [(1, a), (1, b), (2, f"{a} more"), (None, c), (None, f"{c} more"), (None, ""), (None, ""), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)).collect()
    assert {(1, a), (1, b)} == {tuple(x) for x in kept if x.doc_id}
    texts = [x.text for x in kept if x.doc_id is None]
    assert len(texts) == 4 and texts.count("") == 2 and None in texts


def test_extra_columns_keep_their_values_whatever_their_names(spark, tmp_path):
    """Made-up columns with the names that operators give to theirs."""
    docs = spark.createDataFrame(
        [(1, "ask a@b.example today", 21, "m", 5, "s"), (2, None, None, None, None, None)],
        "doc_id long, text string, n_chars long, mentions string, n_hit long, spans string")
    spark.createDataFrame([("q", "some other passage")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_contaminated, corpus_pipeline.mask_private_data):
        docs = stage(spark, docs, str(tmp_path))
    rows = {r.doc_id: r for r in docs.collect()}
    assert docs.columns == ["doc_id", "text", "n_chars", "mentions", "n_hit", "spans"]
    assert tuple(rows[1])[3:] == ("m", 5, "s") and "a@b" not in rows[1].text and rows[1].n_chars == len(rows[1].text)
    assert tuple(rows[2]) == (2, None, None, None, None, None)
    assert corpus_pipeline.mask_private_data(spark, docs.limit(0), str(tmp_path)).count() == 0

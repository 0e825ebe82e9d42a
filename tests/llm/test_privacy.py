"""Personal data in texts; every address and number is made up for the test."""

import re

import pytest

from quipu.llm import privacy

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")

TEXTS = ["a@b.c x@y z@@q.w.e +@a.b", "a@b@c.d..e@f.g", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "@.@a.b", "",
         "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-9999. +12 +1234567 +1-2-3-4-5-6-7-8-"]


def test_seeds_equal_the_plain_patterns():
    for text in TEXTS:
        found = [*privacy.seeds(text)]
        assert [(s, e) for k, s, e in found if k == 0] == [m.span() for m in EMAIL.finditer(text)]
        assert [(s, e) for k, s, e in found if k == 1] == \
            [m.span() for m in IP.finditer(text) if max(map(int, m[0].split("."))) <= 255]
    assert [text[s:e] for text in TEXTS[5:] for k, s, e in privacy.seeds(text)] == \
        ["4111 1111 1111 1111", "+1 (555) 010-9999", "+1-2-3-4-5-6-7-8"]


@pytest.mark.parametrize("text", ["a" * 200_000 + "@", "1" * 200_000, "@" * 200_000, "1." * 50_000])
def test_long_runs_take_little_time(text):
    privacy.mentions(text)


def test_surroundings_reveal_unseen_identifiers(spark):
    rows = [(i, f"please call me +1 555 010 {1000 + i} today") for i in range(30)]
    rows += [(100, "please call me 555 010 7777 today"), (101, "in total sold 555 010 7777 pieces"),
             (102, None), (None, ""), (0, rows[0][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("SPANS", privacy.F.lit(1))
    found = privacy.find(privacy.extract(df))
    assert found.columns == ["doc_id", "text", "spans"]
    assert found.count() == len(rows)
    by_id = {r.doc_id: r for r in found.collect()}
    assert [(s.kind, s.seed) for s in by_id[100].spans] == [(3, False)]
    assert by_id[101].spans == [] and by_id[102].spans == [] and by_id[None].spans == []
    masked = {r.doc_id: r.text for r in privacy.mask(found).collect()}
    assert masked[100] == masked[3] == "please call me <phone> today"
    assert masked[102] is None
    assert privacy.find(privacy.extract(df.limit(0))).count() == 0


def test_query_counts_each_kind_by_itself(spark, tmp_path):
    """Made-up contact data: the counts of the four kinds differ, and a null text has none."""
    from quipu.llm import queries
    rows = [(1, "a@b.example c@d.example, e@f.example"), (2, "10.0.0.1 and 10.0.0.2, x@y.example"),
            (3, "call +1 555 010 9999; card 4111 1111 1111 1111"), (4, None), (5, "nothing")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.private_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, found.collect())) == [(1, 3, 0, 0, 0), (2, 1, 2, 0, 0), (3, 0, 0, 1, 1), (4, 0, 0, 0, 0), (5, 0, 0, 0, 0)]

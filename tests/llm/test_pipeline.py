"""All stages of the corpus pipeline together.  All texts are made up for the tests."""

import random
from collections import defaultdict

import numpy as np

import corpus_pipeline
from cartwheel.llm import near_duplicates

COLUMNS = "doc_id int, text string, lang string, source string, n_chars bigint, component bigint, item_id string"


def write_tables(spark, folder, docs, items):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(10)], "doc_id int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_take_effect_one_after_the_other(spark, tmp_path):
    draw = random.Random(6)

    def prose(words):
        return " ".join("".join(draw.choices("abcdefghijklm", k=draw.randrange(2, 9))) for _ in range(words))

    item, copied = prose(30), prose(200)
    texts = {i: prose(120) for i in range(20)} | {30: copied, 31: copied, 32: copied + " more", 40: f"{prose(60)} {item} {prose(60)}",
                                                  50: f"{prose(50)} password=hunter2hunter2 {prose(50)}", 60: None, 61: "", 62: prose(9000)}
    rows = [(i, t, "xx", None, len(t) if t else None, 7, "clash") for i, t in texts.items()]
    write_tables(spark, tmp_path, [*rows, rows[0]], [("q1", item), ("q2", None)])  # one row comes twice
    pieces, tokens = defaultdict(set), {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert len(np.frombuffer(row.ids, "<u4")) == row.length
        pieces[row.doc_id].add((row.start, row.length))
        tokens[row.doc_id] = row.doc_tokens
    assert set(pieces) == set(texts) - {31, 32, 40}
    assert all(sum(length for _, length in found) == tokens[i] for i, found in pieces.items() if i != 0)
    assert tokens[60] == tokens[61] == 1 and tokens[62] > 2048


def test_copies_are_dropped_whoever_is_drawn(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(near_duplicates, "IDLE_TURNS", 0)  # so no turn is held
    words = [f"word{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:90], *[f"{w}x{i}" for w in words[90:93]], *words[93:]])) for i in range(12)]
    docs = spark.createDataFrame([*rows, (20, "another text of more than five words")], "doc_id int, text string")
    assert {r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, docs, str(tmp_path)).collect()} == {0, 20}


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""SimHash fingerprints against a plain version.  All texts and fingerprints are made up for the tests."""

import random

from pyspark.sql import functions as F

from cartwheel.llm.fingerprints import likeness, neighbours, simhash


def test_equal_and_near_texts(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(900)]
    texts = {1: " ".join(words[:300]), 2: " ".join(words[:300]).upper(), 3: " ".join(words[:280] + words[300:320]), 4: " ".join(words[400:700]),
             5: None, 6: "", 7: " \n ", 8: "one", 9: " one ", 10: "é 東京"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, hash string").repartition(3)
    prints = simhash(docs, ["doc_id"])
    found = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert set(found) == set(texts) and found[1] == found[2] and found[8] == found[9] != 0 and found[5] == found[6] == found[7] == 0
    pairs = prints.alias("a").join(prints.alias("b"), F.expr("a.doc_id = 1 and b.doc_id in (2, 3, 4)"))
    alike = dict(pairs.select("b.doc_id", likeness(F.col("a.fingerprint"), F.col("b.fingerprint"))).collect())
    assert alike[2] == 1.0 and alike[3] > 0.7 and alike[4] < 0.5
    assert simhash(docs.limit(0), ["doc_id"]).count() == 0


def test_every_bit_is_a_majority_of_weighted_votes(spark):
    text = "aa bbb aa c dddd bbb aa"
    words = text.split()
    hashed = spark.createDataFrame([(i, words[i - 1] if i else None, w) for i, w in enumerate(words)], "i int, before string, word string")
    votes = [(r[0] & (2**64 - 1), len(r[1])) for r in hashed.select(F.xxhash64("before", "word"), "word").collect()]
    expected = sum(1 << k for k in range(64) if 2 * sum(w for h, w in votes if h >> k & 1) > sum(w for _, w in votes))
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert simhash(docs, ["doc_id"]).first().fingerprint & (2**64 - 1) == expected


def test_neighbours_are_all_within_the_radius(spark):
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(5)]
    prints = [draw.choice(centres) ^ sum(1 << k for k in draw.sample(range(64), draw.randrange(5))) for _ in range(1500)] + [0, 0, 2**64 - 1]
    rows = [(p - 2**64 if p >> 63 else p, i % 4 == 0) for i, p in enumerate(prints)]
    got = dict(neighbours(spark.createDataFrame(rows, "fingerprint bigint, asked boolean")).collect())
    asked = {p for p, wanted in rows if wanted}
    assert got == {p: sum(((p ^ q) & (2**64 - 1)).bit_count() <= 3 for q, _ in rows) for p in asked}

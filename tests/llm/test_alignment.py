"""Alignment of two tokenizers.  All texts are made up for the tests."""

import hashlib
import os
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwheel.llm import alignment
from cartwheel.llm.alignment import Fragment, align_tokenizers, compose, fragment
from cartwheel.llm.tables import SMALL_BATCHES

TEXTS = [None, "", " ", "a", "plain words, twice: plain words", "  two  spaces \n and\ttabs  ", "a <|endoftext|> b <s> </s>", "▁ is no space",
         "naïve 東京 \U0001f600 é  x", "x" * 300, "word " * 400 + "end", "\x1c a\x85 b", " lead", "trail ", "plain words, twice: plain words"]


def token_ends(ids, spelled):
    at, ends = 0, []
    for token in ids:
        at += len(spelled(token))
        ends.append((token, at))
    return ends


def brute_force(texts):
    """Whole texts through both libraries, then every pair of tokens compared by its end."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(x for x in range(256) if x not in printable)}

    def of_a(token):
        return bytes(letters[c] for c in a.id_to_token(token))

    def of_b(token):
        return bytes([int(b.id_to_piece(token)[3:5], 16)]) if b.is_byte(token) else b.id_to_piece(token).replace("▁", " ").encode()

    rows, links = [], []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled = {b"".join(map(of_a, ids_a)), b"".join(map(of_b, ids_b))}
        if not text or spelled != {(" " + text).encode()}:
            rows.append((0, 0, 0, "")), links.append([])
            continue
        ends_a, ends_b = token_ends(ids_a, of_a), token_ends(ids_b, of_b)
        links.append([(x, y) for x, end in ends_a for y, other in ends_b if end == other])
        groups, since = [], 0
        for cut in sorted({end for _, end in ends_a} & {end for _, end in ends_b}):
            groups.append("|".join(",".join(str(t) for t, end in ends if since < end <= cut) for ends in (ends_a, ends_b)))
            since = cut
        rows.append((len(ids_a), len(ids_b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for found in links for link in found)
    best = Counter()
    for (_, y), times in counts.items():
        best[y] = max(best[y], times)
    return [(*row, sum(counts[link] == best[link[1]] for link in found), sum(counts[link] for link in found)) for row, found in zip(rows, links)]


def test_alignment_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, links int").repartition(3)
    for range_chars in (1 << 16, 20):  # whole texts, and texts cut into many ranges
        got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, range_chars=range_chars).collect()}
        assert [got[i] for i in range(len(TEXTS))] == brute_force(TEXTS)
    assert align_tokenizers(docs.limit(0)).count() == 0


def test_fragments_of_a_large_batch_come_in_slices():
    texts = ["some plain words " * 10_000 + "end"] * 20 + [None, ""] * 5
    columns = [pa.array(range(30)), pa.array(range(30)), pa.array([0] * 30, pa.int32()), pa.array([1] * 30, pa.int32()), pa.array(texts)]
    batch = pa.RecordBatch.from_arrays(columns, ["row_id", "doc_id", "part", "parts", "text"])
    found = list(alignment._fragments(os.environ["TOKENIZER_DIR"])(iter([batch])))
    assert [row for slice in found for row in slice.column(0).to_pylist()] == list(range(30))
    assert max(slice.num_rows for slice in found[:-1]) <= 6


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=12), st.lists(st.integers(1, 4), max_size=12), st.lists(st.integers(0, 40), max_size=4))
def test_fragments_compose_in_any_order(lengths_a, lengths_b, cuts):
    ends = []
    for lengths in (lengths_a, lengths_b):
        at = 0
        ends.append([(n, at := at + length) for n, length in enumerate(lengths)])
    bounds = [0, *sorted(cuts), 100]
    parts = [fragment(*[[t for t in side if low < t[1] <= high] for side in ends]) for low, high in zip(bounds, bounds[1:])]
    left, right = Fragment(), Fragment()
    for part in parts:
        left = compose(left, part)
    for part in reversed(parts):
        right = compose(part, right)
    assert left == right == fragment(*ends)


def test_memory_for_counts_does_not_grow_with_the_batch():
    links = np.tile(np.arange(1000, dtype=np.int32), 8000)
    batch = pa.RecordBatch.from_arrays([pa.array(range(8000)), pa.ListArray.from_arrays(np.arange(0, 8_000_001, 1000, dtype=np.int32), links)],
                                       ["doc_id", "links"])
    tracemalloc.start()
    counted, = alignment._count_pairs([batch.select(["links"])])
    assert counted.column("links").to_pylist() == [8000] * 1000
    known = SimpleNamespace(value=(np.arange(1000, dtype=np.int32), np.full(1000, 8000), np.arange(1000) % 2 == 0))
    found = pa.Table.from_batches(alignment._with_counts(known)([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pydict() == {"doc_id": list(range(8000)), "n_best": [500] * 8000, "count_sum": [8_000_000] * 8000}
    assert peak < 60e6


def test_documents_reach_python_in_small_batches(spark, tmp_path, monkeypatch):
    def measured(step):
        def sizes(batches):
            for batch in batches:
                (tmp_path / f"{step}-{batch.nbytes}").touch()
                yield batch
        return sizes

    fragments, counted, with_counts = alignment._fragments, alignment._count_pairs, alignment._with_counts
    texts, pairs, links = measured("texts"), measured("pairs"), measured("links")
    monkeypatch.setattr(alignment, "_fragments", lambda folder: lambda batches: fragments(folder)(texts(batches)))
    monkeypatch.setattr(alignment, "_count_pairs", lambda batches: counted(pairs(batches)))
    monkeypatch.setattr(alignment, "_with_counts", lambda known: lambda batches: with_counts(known)(links(batches)))
    docs = spark.range(1000, numPartitions=1).selectExpr("id AS doc_id", "repeat('some plain words ', 1000) || id AS text")
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert align_tokenizers(docs).count() == 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
    sizes = {step: [int(path.name.split("-")[1]) for path in tmp_path.glob(f"{step}-*")] for step in ("texts", "pairs", "links")}
    most = int(SMALL_BATCHES["spark.sql.execution.arrow.maxBytesPerBatch"])
    assert all(found and max(found) < 1.5 * most for found in sizes.values())

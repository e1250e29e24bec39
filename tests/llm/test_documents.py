"""Corpus operators against brute force, round trips and held-out labels.  All texts are made up for the tests."""

import base64
import random
import re
from collections import Counter, defaultdict
from importlib.resources import files

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import corpus_jobs, near_duplicates
from cartwheel.llm.compression_quality import text_quality, text_statistics
from cartwheel.llm.contamination import contaminated_documents, drop_contaminated
from cartwheel.llm.licenses import TEMPLATES, PassageAutomaton, find_licences, licence_spans
from cartwheel.llm.near_duplicates import components, drop_near_duplicates, near_duplicate_groups
from cartwheel.llm.packing import closest_fill, pack_documents
from cartwheel.llm.toxicity import Restorer, drop_toxic, letter_model, toxic_stems, toxicity_scores
from cartwheel.sources.tables import read_named

WHITE = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def documents(spark, sf0001):
    return read_named(spark, sf0001, "documents")


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(f"[^{WHITE}]+", lowered)


def shingles(text):
    words = words_of(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    """Smallest linked id of every document, by comparing all pairs."""
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    ids = sorted(i for i in texts if sets[i])
    for at, a in enumerate(ids):
        for b in ids[at + 1:]:
            shared = len(sets[a] & sets[b])
            if shared * 100 >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_near_duplicates_match_all_pairs(spark, documents):
    draw = random.Random(5)
    base = [f"w{draw.randrange(10**6)}" for _ in range(60)]
    texts = {r.doc_id: r.text for r in documents.collect()}
    for i in range(10000, 10060):  # a chain of copies, each with one more word changed
        base[draw.randrange(60)] = f"x{i}"
        texts[i] = " ".join(base)
    texts |= {20000: None, 20001: "", 20002: " \n", 20003: "one Two", 20004: "ONE two", 20005: "one two three", 20006: "a\x85b one"}
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()], "doc_id bigint, text string, component bigint, class_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == groups(texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in got.items() if i == c}


def chain_of_copies(count=60):
    """Copies in a chain, each with one more word changed, and one text unlike them."""
    draw, texts = random.Random(8), {}
    words = [f"w{draw.randrange(10**6)}" for _ in range(60)]
    for i in range(count):
        words[draw.randrange(60)] = f"x{i}"
        texts[i] = " ".join(words)
    return texts | {count: "nothing like the others in any of its words"}


def test_no_link_depends_on_the_members_drawn(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "IDLE_TURNS", 0)  # so no turn is held
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", 8, raising=False)
    texts = chain_of_copies()
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == groups(texts)


def test_versions_that_are_just_not_near_copies_make_few_pairs(spark, monkeypatch):
    """Texts with a common start and a similarity of about two thirds: no links, and hardly a pair whose sets must be compared."""
    monkeypatch.setattr(near_duplicates, "IDLE_TURNS", 0)  # so all members meet
    start = [f"w{k}" for k in range(150)]
    versions = [(i, " ".join(start + [f"new{i}x{k}" for k in range(36)])) for i in range(60)]
    confirmed, compared = near_duplicates._confirmed, []
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    found = near_duplicate_groups(spark.createDataFrame(versions, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in found} == set(range(60))
    assert sum(compared) < len(versions)


def test_parities_differ_in_no_more_bins_than_sets_in_shingles():
    for size in (1, 40, 900):
        one, other = ({random.Random(f"{size} {k}").getrandbits(64) for k in range(start, start + size)} for start in (0, size // 5))
        unequal = [near_duplicates.parities(np.array(sorted(x), np.uint64)) for x in (one, other)]
        assert (unequal[0] != unequal[1]).sum() <= len(one ^ other)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (9, 8), (8, 9)]
    found = dict(components(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert all(found[i] == 100 for i in range(101, 141)) and all(found[i] == 1000 for i in range(1001, 1100)) and found[9] == 8


def test_contamination_matches_brute_force(spark, sf0001, documents):
    benchmark = read_named(spark, sf0001, "benchmark")
    extra = spark.createDataFrame([(900, None), (901, "too short"), (902, "")], "item_id bigint, text string")
    items = benchmark.select("item_id", "text").unionByName(extra)
    sets = {r.item_id: shingles(r.text) for r in items.collect() if len(words_of(r.text)) >= 5}
    long = " ".join(f"t{i}" for i in range(30000)) + " " + benchmark.first().text
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame([(800, None), (801, ""), (802, long), (802, long)], "doc_id bigint, text string"))
    texts = dict(docs.collect())
    expected = {(d, i) for d, t in texts.items() for i, s in sets.items() if len(s & shingles(t)) * 100 >= 75 * len(s)}
    got = [(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()]
    assert set(got) == expected and len(got) == len(expected) and (802, benchmark.first().item_id) in expected
    assert drop_contaminated(docs, items).where("doc_id = 802").isEmpty()


def test_short_items_are_found_as_whole_sequences(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "in  New york"), (3, " "), (4, None), (5, "a b c d")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "paris"), (2, "once in new\nYork and Paris"), (3, "new in york"), (4, ""), (5, "x a b c d")], "doc_id bigint, text string")
    got = sorted(map(tuple, contaminated_documents(docs, items).collect()))
    assert got == [(1, 1, 1, 1), (2, 1, 1, 1), (2, 2, 1, 1), (5, 5, 1, 1)]
    assert drop_contaminated(docs, items).count() == 5


def test_hidden_words_are_read(spark):
    corpus = spark.createDataFrame([("the idiot and the clown said that this trash is not for the moron in the street " * 20,)], "text string")
    restorer = Restorer(letter_model(corpus))
    words = restorer.words("the 1d10t, a cl0wn!! and i d i o t tr@@sh moooron C-L-O-W-N 2024 of%%%")
    assert {"idiot", "clown", "trash", "moron", "of"} <= words


def test_every_word_of_a_long_hidden_run_is_read(spark):
    corpus = spark.createDataFrame([("the idiot and the clown said that this trash is not for the moron in the street " * 20,)], "text string")
    restorer = Restorer(letter_model(corpus))
    assert "idiot" in restorer.words("the i d i o t")
    assert {"street", "clown"} <= restorer.words(" ".join("thestreet" * 40 + "theclown"))
    assert {"idiot", "moron"} <= restorer.words("this,street/this.street,this/street,this.street/1d10t,the;m0ron")
    assert "moron" in restorer.words("m" + "o" * 70 + "ron")


def test_toxicity_on_held_out_labels(spark, sf001):
    scores = {r.doc_id: (r.score, r.held_out) for r in corpus_jobs.toxicity_scores(spark, sf001).collect()}
    labels = [(r.doc_id, r.toxic) for r in read_named(spark, sf001, "labels").collect() if scores[r.doc_id][1]]
    good = [scores[i][0] for i, toxic in labels if toxic]
    clean = [scores[i][0] for i, toxic in labels if not toxic]
    assert np.mean([(g > c) + 0.5 * (g == c) for g in good for c in clean]) > 0.75
    assert np.mean([c >= 0.3 for c in clean]) < 0.02


def test_rare_insults_count_and_copies_do_not(spark):
    draw = random.Random(4)
    common = ["".join(draw.choices("etaoinshr", k=6)) for _ in range(500)]

    def text(*extra):
        words = draw.choices(common, k=40) + list(extra)
        draw.shuffle(words)
        return " ".join(words)

    rows = [(text("blockhead"), 1) for _ in range(1200)] + [(text("wazzock"), 1) for _ in range(11)] + [(text(), 0) for _ in range(2000)]
    rows += [(text("git"), 1) for _ in range(30)] + [(text("ass"), 1) for _ in range(60)] + [(text("ass"), 0) for _ in range(20)]
    copied = " ".join(text() for _ in range(4)).split()
    rows += [(" ".join(copied[:i] + ["new"] + copied[i:] + ["quibble"]), 1) for i in range(40)]
    edited = " ".join(text() for _ in range(4)).split()
    for _ in range(40):  # every version has new words in a dozen places, so no two are near copies
        version = edited + ["gaberlunzie"]
        for at in draw.sample(range(len(edited)), 12):
            version[at] = draw.choice(common)
        rows.append((" ".join(version), 1))
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows)], "doc_id bigint, toxic int")
    weights, _ = toxic_stems(docs, labels, spark.sparkContext.broadcast(letter_model(docs)))
    assert {"blockh", "wazzoc", "git "} <= set(weights) and not any(stem.startswith(("quib", "gabe", "ass")) for stem in weights)
    new = spark.createDataFrame([(-1, "What a git!"), (-2, "A digit of the gitter"), (-3, "")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs.unionByName(new), labels).where("doc_id < 0").collect()}
    assert scores[-1] > 0.9 > scores[-2] == scores[-3]


def test_toxicity_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a word"), (2, "")], "doc_id int, text string")
    labels = spark.createDataFrame([], "doc_id int, toxic int")
    assert [r.predicted for r in toxicity_scores(docs, labels).collect()] == [0] * 4
    assert drop_toxic(docs, labels).count() == 4 and toxicity_scores(docs.limit(0), labels).count() == 0


def test_packing_is_an_exact_round_trip(spark, tmp_path, documents):
    import os
    odd = [(900, None), (901, ""), (902, "  two  spaces \n \n x "), (903, "a <|endoftext|> b's"), (904, "word " * 5000), (904, "word"), (905, "<|endoftext|> x <|endoftext|><|endoftext|>"), (None, " x　y")]
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id bigint, text string"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter((r.doc_id, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1) for r in docs.collect())
    sequences, parts = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        parts[r.doc_id, r.doc_tokens].append((r.start, ids))
    found = Counter((d, *(x for _, ids in sorted(pieces) for x in ids)) for (d, _), pieces in parts.items())
    assert found == expected
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 and end <= 2048


def test_closest_fill_is_the_best_sum():
    draw = random.Random(3)
    for _ in range(200):
        counts, free = Counter(draw.randrange(1, 40) for _ in range(draw.randrange(8))), draw.randrange(60)
        sums = {0}
        for length in counts.elements():
            sums |= {s + length for s in sums}
        taken = closest_fill(counts, free)
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= free)
        assert all(counts[k] >= n for k, n in taken.items())


def test_text_statistics(spark, documents):
    odd = [None, "", "\n\n", "a b c a b c a b c", "x\ny\nx\n \n", "é # \x85 |", "a a a a", "q　w\x0be"]
    docs = documents.select("doc_id", "text").unionByName(
        spark.createDataFrame([(900 + i, t) for i, t in enumerate(odd)], "doc_id bigint, text string"))
    texts = dict(docs.collect())
    for r in text_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(f"[^{WHITE}]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(f"[^{WHITE}]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r)[1:6] == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_compression_verdicts(spark):
    draw = random.Random(1)
    prose = " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9))) for _ in range(3000))
    noise = " ".join("".join(chr(draw.randrange(33, 127)) for _ in range(60)) for _ in range(900))
    slow_loop = " ".join(f"item {i % 7} of the list {i}" for i in range(4000))
    docs = spark.createDataFrame([(1, prose), (2, noise), (3, slow_loop)], "doc_id int, text string")
    assert {r.doc_id: r.kept for r in text_quality(docs).collect()} == {1: True, 2: False, 3: False}


def test_encoded_and_partly_repeated_texts_fail(spark):
    draw = random.Random(6)
    compressor = zstandard.ZstdCompressor(level=3)
    for size in (300, 500, 900, 1800, 4000, 6000, 16000, 60000, 300000):
        encoded = base64.b64encode(draw.randbytes(size)).decode()
        for width in (19, 76):
            lines = "\n".join(encoded[i:i + width] for i in range(0, len(encoded), width))[:size]
            assert not text_statistics(lines, compressor)[-1], (size, width)
    prose = " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9))) for _ in range(3700))
    line = "This very line comes again and again.\n"
    assert text_statistics(prose, compressor)[-1] and not text_statistics(prose + line * (len(prose) * 45 // 55 // len(line)), compressor)[-1]


def test_the_end_of_a_text_is_judged_as_well():
    draw = random.Random(6)
    prose = " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9))) for _ in range(1500))
    encoded = base64.b64encode(draw.randbytes(3000)).decode()  # made-up data; its last 1,000 signs are a short rest behind two chunks
    compressor = zstandard.ZstdCompressor(level=3)
    assert text_statistics(prose[:6192] + encoded[:2000], compressor)[-2:] == (0, True)
    assert text_statistics(prose[:6192] + encoded[:3000], compressor)[-2:] == (1, False)


def test_licences(spark):
    mit, apache = TEMPLATES[0][1], TEMPLATES[2][1]
    texts = [None, "", "Released UNDER THE MIT-License, under the mit license", "(Apache License, Version 2.0)", "CC BY-NC 4.0 cc by nc",
             "some words " + mit.upper() + " tail", apache.replace("except", "unless"), "the license of the mit", "permission is hereby granted free"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, labels string")
    rows = {r.doc_id: r for r in find_licences(docs).collect()}
    assert [(rows[i].n_base, rows[i].first_word, rows[i].last_word, rows[i].base_labels) for i in range(9)] == [
        (0, None, None, ""), (0, None, None, ""), (2, 1, 5, "mit"), (1, 0, 0, "apache-2"), (2, 0, 5, "cc-by-nc"), (0, None, None, ""),
        (1, 3, 3, "apache-2"), (0, None, None, ""), (0, None, None, "")]
    assert rows[5].labels == "mit" and rows[5].score == 1.0 and rows[5].licence_spans[0].start == 2
    assert rows[7].labels == rows[8].labels == "" and rows[0].score == 0


def test_any_part_of_a_licence_and_its_variants():
    def part(name, start, end):
        text = (files("cartwheel.llm") / "licence_texts" / f"{name}.txt").read_text("utf-8")
        return "Some words before. " + text[text.index(start):text.index(end)] + " And some after."

    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3"
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    expected = {
        part("mit", "THE SOFTWARE IS PROVIDED", "DEALINGS IN"): "mit", part("apache-2", "2. Grant of Copyright", "5. Submission"): "apache-2",
        part("gpl-3", "4. Conveying Verbatim", "7. Additional"): "gpl", part("gpl-2", "2. You may modify", "5. You are not"): "gpl",
        part("agpl-3", "GNU AFFERO", "How to Apply"): "agpl", part("gpl-3", "GNU GENERAL", "How to Apply"): "gpl",
        part("cc-by-nc-4", "Section 1", "Section 8"): "cc-by-nc", part("cc-by-4", "Section 1", "Section 8"): "cc-by",
        part("cc-by-sa-4", "Section 1", "Section 8"): "cc-by-sa",
        notice.format(""): "gpl", notice.format("Affero "): "agpl", notice.format("Lesser "): "lgpl",
        work.format(""): "cc-by", work.format("-NonCommercial"): "cc-by-nc", work.format("-ShareAlike"): "cc-by-sa"}
    assert [licence_spans(text)[5] for text in expected] == list(expected.values())


def test_matching_statistics_match_brute_force():
    draw = random.Random(2)
    for _ in range(100):
        templates = [[draw.choice("abc") for _ in range(draw.randrange(1, 12))] for _ in range(3)]
        words = [draw.choice("abcd") for _ in range(30)]
        automaton = PassageAutomaton(templates)
        passages = {tuple(t[i:j]) for t in templates for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        longest = [max(k for k in range(i + 1) if not k or tuple(words[i - k:i]) in passages) for i in range(31)]
        expected = [(i, n) for i, n in enumerate(longest) if n and (i == 30 or longest[i + 1] <= n)]
        assert [(end, length) for end, length, _ in automaton.passages(words, 1)] == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    for result in (near_duplicate_groups(docs), contaminated_documents(docs, items), pack_documents(docs), text_quality(docs), find_licences(docs)):
        assert result.count() == 0
    assert drop_near_duplicates(docs).count() == 0


def test_every_job_reads_odd_tables(spark, odd):
    for job in (corpus_jobs.near_duplicate_groups, corpus_jobs.toxicity_scores, corpus_jobs.credential_spans, corpus_jobs.packed_sequences,
                corpus_jobs.benchmark_leaks, corpus_jobs.archived_pages, corpus_jobs.text_quality, corpus_jobs.licence_labels,
                corpus_jobs.page_texts, corpus_jobs.personal_data_spans):
        assert job(spark, odd).agg(F.count("*")).first()[0] >= 0

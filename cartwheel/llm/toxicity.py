"""Toxicity scores of texts, read through a noisy channel.

Writers hide words by swapping letters for look-alikes, repeating them or
spacing them out.  Each token that may be hidden becomes a lattice: every
character has the letters that it can stand for, or can be dropped, and a new
word can begin anywhere.  A Viterbi search picks the likeliest path under a
character language model, whose counts come from every document of the corpus.  A token of plain letters has a single
path and passes as it is.

The restored words are scored by a naive Bayes model over word beginnings.
Beginnings cover inflected forms; words of up to three letters count as a whole.
Only those with strong evidence in the labelled documents have a weight, so long
clean documents gather no noise.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.near_duplicates import ring_ranks, shingle_hashes, signature
from cartwheel.llm.tables import discard, stored

TOXIC_AT = 0.3
#: Most labelled documents that the weights are learned from, by label.
MOST_TOXIC, MOST_CLEAN = 4000, 12000
#: Texts of one label that share this much of their word sequences are one piece of evidence, or else every rare word of an often
#: edited text would look like an insult.  Judged by one bit of so many signature coordinates; unrelated texts come to 0.1 at most.
SHARED_TEXT, COPY_BITS = 0.25, 2048
LETTERS = 27  # a-z, and one sign for everything else
ORDER = 4
STEM_LENGTHS = (6, 5, 4)
#: Toxic texts for each clean one that a beginning, or a whole word shorter than those, must stand in to count.  Words of two or three
#: letters mean something else in the next language, so nearly all of their texts must be toxic.
LEAST_LEAN, SHORT_LEAN = 2, 20

#: Letters that a character can stand for in a hidden word.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou"}
EDGES = ".,;:?!\"'`~#%&*()[]{}<>/\\|-_=+^"
SWAP_COST, DROP_COST, REPEAT_COST, KEEP_REPEAT_COST = 1.0, 5.0, 0.2, 2.5
#: Cost of a new word at a sign, between two letters of a token, and at a gap of a spaced-out run, which invites one.
GAP_COST, SPLIT_COST, SPACED_COST = 3.0, 5.0, -1.0
BEAM = 12
#: Longer tokens rarely come again, so their readings are not remembered.
REMEMBERED_LENGTH = 40

#: Signs that stand for no letter, so each part between them may be a hidden word of its own.
_JOINTS = re.compile(r"[^\w@$!|+(*#]+|_+")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<!\S)(?:[a-z0-9@$!][ ._-]){3,}[a-z0-9@$!](?!\S)")


def letter_codes(text: str) -> np.ndarray:
    """1 to 26 for A-Z in either case, 0 for anything else."""
    table = np.zeros(256, np.int32)
    table[97:123] = table[65:91] = np.arange(1, 27)
    return table[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


def _count_letters(batches):
    counts = np.zeros(LETTERS**ORDER, np.int64)
    for batch in batches:
        for text in batch.column(0):
            codes = letter_codes(" " + (text.as_py() or "") + " ")
            grams = codes[:1 - ORDER].copy()
            for k in range(1, ORDER):
                grams *= LETTERS
                grams += codes[k:len(codes) - ORDER + 1 + k]
            if len(grams) < 20000:
                np.add.at(counts, grams, 1)
            else:
                counts += np.bincount(grams, minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], ["gram", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after the three before it, from all texts of ``docs``.

    The alphabet bounds the table to 27^4 cells, whatever the corpus size.
    """
    grams = docs.select("text").mapInArrow(_count_letters, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(LETTERS**ORDER)
    for gram, n in grams.collect():
        counts[gram] = n
    counts = counts.reshape(-1, LETTERS)
    overall = (counts.sum(axis=0) + 1) / (counts.sum() + LETTERS)
    return np.log((counts + 5 * overall) / (counts.sum(axis=1, keepdims=True) + 5)).astype(np.float32).ravel()


class Restorer:
    """Reads hidden words with a character model from ``letter_model``."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.restored = lru_cache(200_000)(self._restored)

    def _readings(self, char: str, before: str) -> list[tuple[str, float]]:
        if char.isalpha():
            return [(char, KEEP_REPEAT_COST), ("", REPEAT_COST)] if char == before else [(char, 0.0)]
        dropped = REPEAT_COST if char == before else DROP_COST
        return [(x, SWAP_COST) for x in LOOKALIKES.get(char, "")] + [("", dropped), (" ", GAP_COST)]

    def _restored(self, token: str, split_cost: float = SPLIT_COST) -> tuple[str, ...]:
        """The likeliest words behind ``token``, by a Viterbi search over the last three letters.

        A path is a chain of letters, each with the one before it, so the time
        grows with the length of the token only.
        """
        model, before, kept = self.model, "", LETTERS**(ORDER - 1)
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for char in token:
            for state, (score, chain) in list(paths.items()):
                if state % LETTERS:
                    cell = state * LETTERS
                    score += model[cell] - split_cost
                    if cell % kept not in paths or score > paths[cell % kept][0]:
                        paths[cell % kept] = score, (" ", chain)
            reached: dict[int, tuple[float, tuple | None]] = {}
            for letter, cost in self._readings(char, before):
                code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                for state, (score, chain) in paths.items():
                    if letter:
                        cell = state * LETTERS + code
                        score, chain, state = score + model[cell], (letter, chain), cell % kept
                    score -= cost
                    if state not in reached or score > reached[state][0]:
                        reached[state] = score, chain
            before = char
            if len(reached) > BEAM:
                reached = dict(sorted(reached.items(), key=lambda x: -x[1][0])[:BEAM])
            paths = reached
        chain = max(((score + model[state * LETTERS], chain) for state, (score, chain) in paths.items()), key=lambda x: x[0])[1]
        letters = []
        while chain:
            letter, chain = chain
            letters.append(letter)
        return tuple("".join(reversed(letters)).split())

    def words(self, text: str | None) -> set[str]:
        """The distinct words of ``text`` in lower case, hidden ones restored."""
        text = (text or "").lower()
        tokens = set(text.split())
        repeats = _TRIPLE.search(text) is not None
        words = set()
        for token in tokens:
            word = token.strip(EDGES)
            if word.isalpha() and not (repeats and _TRIPLE.search(word)):
                words.add(word)
            elif not word.isdigit() and any(map(str.isalpha, word)):
                for part in {word, *_JOINTS.split(word)}:
                    words.update((self.restored if len(part) <= REMEMBERED_LENGTH else self._restored)(part))
                words.update(re.findall(r"[^\W\d_]+", word))
        for spaced in _SPACED.findall(text):
            words.update(self._restored(re.sub(r"[ ._-]", "", spaced), SPACED_COST))
        return words


def _beginnings(word: str) -> list[str]:
    """What ``word`` is judged by: its beginnings, or all of it with a closing space if it is shorter than those."""
    return [word[:n] for n in STEM_LENGTHS] if len(word) >= min(STEM_LENGTHS) else [word + " "]


def _count_stems(model):
    def count(batches):
        restorer, seen = Restorer(model.value), {}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                stems = {stem for word in restorer.words(text.as_py()) for stem in _beginnings(word)}
                for stem in stems | {""}:  # the empty one counts the documents
                    seen.setdefault(stem, [0, 0])[toxic.as_py()] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array([x[0] for x in seen.values()], pa.int64()),
             pa.array([x[1] for x in seen.values()], pa.int64())], ["stem", "clean", "toxic"])
    return count


def _copy_bits(batches):
    windows = np.lib.stride_tricks.sliding_window_view(ring_ranks(COPY_BITS), COPY_BITS)
    for batch in batches:
        bits = []
        for text in batch.column(2):
            hashes = shingle_hashes(text.as_py())
            bits.append(np.packbits((signature(hashes, windows) & 1).astype(np.uint8)).tobytes() if len(hashes) else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits, pa.binary())], ["text_hash", "toxic", "bits"])


def first_of_copies(bits: list[bytes]) -> list[int]:
    """Places of the signatures that are no copy of an earlier one in the result."""
    kept, found = np.empty((len(bits), COPY_BITS // 64), np.uint64), []
    most_apart = COPY_BITS * (1 - SHARED_TEXT) / 2  # coordinates that differ still agree in half of their bits
    for at, packed in enumerate(bits):
        own = np.frombuffer(packed, np.uint64)
        apart = np.bitwise_count(kept[:len(found)] ^ own).sum(axis=1, dtype=np.int32)
        if not len(found) or apart.min() > most_apart:
            kept[len(found)] = own
            found.append(at)
    return found


def without_copies(texts: DataFrame) -> DataFrame:
    """``texts`` (``text_hash, text, toxic``) with one text for each group of copies with the same label.

    The signatures are compared here, so ``texts`` must have a bounded number of rows.
    """
    marks = texts.select("text_hash", "toxic", "text").mapInArrow(_copy_bits, "text_hash bigint, toxic int, bits binary")
    rows = sorted(map(tuple, marks.where("bits is not null").collect()))
    kept = []
    for label in (0, 1):
        own = [row for row in rows if row[1] == label]
        kept += [own[at][:2] for at in first_of_copies([row[2] for row in own])]
    return texts.join(F.broadcast(texts.sparkSession.createDataFrame(kept, "text_hash bigint, toxic int")), ["text_hash", "toxic"])


def toxic_stems(docs: DataFrame, labels: DataFrame, model, most_toxic: int = MOST_TOXIC,
                most_clean: int = MOST_CLEAN) -> tuple[dict[str, float], float]:
    """Weights (log-odds) of word beginnings that mark toxic texts, and the log-odds of the label.

    Learns from at most ``most_toxic`` and ``most_clean`` documents of ``labels``
    (``doc_id, toxic``), picked by a hash of their ids.  A beginning is kept when
    its lean to toxic documents is beyond chance for as many as were tried.
    """
    order = F.xxhash64("doc_id")
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = usable.agg(F.sum("toxic"), F.count("*")).first()
    sample = (usable.where("toxic = 1").orderBy(order, "doc_id").limit(most_toxic)
              .unionByName(usable.where("toxic = 0").orderBy(order, "doc_id").limit(most_clean)))
    # At most most_toxic + most_clean rows of two numbers, so this side is safe to broadcast.
    # Copies of one text are no new evidence.
    texts = stored(docs.join(F.broadcast(sample), "doc_id").select(F.xxhash64("text").alias("text_hash"), "text", "toxic")
                   .dropDuplicates(["text_hash", "toxic"]))
    rows = stored(without_copies(texts).select("text", "toxic").mapInArrow(_count_stems(model), "stem string, clean bigint, toxic bigint")
                  .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 0"))
    discard(texts)
    totals = rows.where("stem = ''").first()
    clean_docs, toxic_docs = (totals["clean"], totals["toxic"]) if totals else (0, 0)
    if not clean_docs or not toxic_docs:
        return {}, -3.0
    base = toxic_docs / (clean_docs + toxic_docs)
    seen, lean = F.col("clean") + F.col("toxic"), F.col("toxic") / (F.col("clean") + F.col("toxic"))
    evidence = (F.col("toxic") * F.log(lean / base)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - lean) / (1 - base))).otherwise(0.0))
    weight = (F.log((F.col("toxic") + 0.5) / (toxic_docs + 1.0)) - F.log((F.col("clean") + 0.5) / (clean_docs + 1.0)))
    tried = rows.count()
    least = F.when(F.col("stem").endswith(" "), SHORT_LEAN).otherwise(LEAST_LEAN)
    found = (rows.where((F.col("stem") != "") & (lean > base) & (seen >= 3) & (F.col("toxic") >= least * F.col("clean")))
             .where(evidence > math.log(max(tried, 1)) + 2).select("stem", weight.alias("weight"), "toxic", "clean").collect())
    pure = {r.stem: r.toxic for r in found if not r.clean}
    # A beginning that clean texts use too gives way to a longer, pure one that explains it.
    kept = {r.stem: r.weight for r in found if not r.clean or not any(
        longer != r.stem and longer.startswith(r.stem) and 2 * toxic >= r.toxic for longer, toxic in pure.items())}
    odds = (share[0] + 0.5) / (share[1] - share[0] + 0.5)
    return kept, math.log(odds)


def _score(model, stems):
    def score(batches):
        restorer, (weights, prior), least = Restorer(model.value), stems.value, min(STEM_LENGTHS)
        heads = {stem[:least] for stem in weights}  # one look here rules out nearly every word
        for batch in batches:
            scores = []
            for text in batch.column(1):
                total = prior
                for word in [word for word in restorer.words(text.as_py()) if (word + " ")[:least] in heads]:
                    found = [weights[stem] for stem in _beginnings(word) if stem in weights]
                    if found:
                        total += max(found)
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, total)))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``labels`` (``doc_id, toxic``) are the documents to learn from; without both
    classes among them every text has the same low score.  Null and empty texts
    get the score of a text without evidence.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    model = spark.sparkContext.broadcast(letter_model(texts))
    stems = spark.sparkContext.broadcast(toxic_stems(texts, labels, model))
    scored = texts.mapInArrow(_score(model, stems), "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    toxic = toxicity_scores(docs, labels).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti")

"""Hard negatives from embeddings, found with an inverted multi-index.

Vectors are cut into two halves, each with a small codebook; a pair of codewords is
a cell.  The inner product of a query with any row of a cell is at most the sum of two
half scores: half query times codeword, plus length of the half query times radius of the
codeword.  A heap walks the two sorted lists of half scores and yields cells from the
highest sum down.  The walk stops when no unseen cell can change a result.

Rows are dealt into shards and queries into blocks, both of bounded size.  Every shard meets every
block in one task, which returns only the best few rows of each query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

CODEWORDS = 16
#: Rows that the codebooks are fitted on, the ones with the lowest hashes.
SAMPLE_ROWS = 4096
#: Numbers in a shard's vectors and in a block's; shards are smaller if there are too few for all cores.
SHARD_NUMBERS, BLOCK_NUMBERS = 1 << 24, 1 << 22
LEAST_SHARD_ROWS = 1 << 12
#: Queries that walk the cells together, and rows that they meet at once: few at first, to learn which scores matter.
BATCH, FIRST_ROWS, MOST_ROWS = 128, 1 << 10, 1 << 13

POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of the positive's.
LOW_PERCENT, HIGH_PERCENT = 50, 95


def half_codebook(vectors: np.ndarray, size: int = CODEWORDS, steps: int = 8) -> np.ndarray:
    """Codewords for one half by k-means, started from rows spread over the sample."""
    words = np.unique(vectors, axis=0)
    words = words[np.linspace(0, len(words) - 1, min(size, len(words))).astype(int)].astype(float)
    for _ in range(steps):
        nearest = nearest_word(vectors, words)
        for k in np.unique(nearest):
            words[k] = vectors[nearest == k].mean(axis=0)
    return words


def nearest_word(vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words ** 2).sum(axis=1) - 2 * vectors @ words.T, axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray):
    """Pairs ``(bound, i, j)`` from the highest ``first[i] + second[j]`` down (the multi-sequence walk)."""
    if not len(first) or not len(second):
        return
    i_order, j_order = np.argsort(-first), np.argsort(-second)
    heap, seen = [(-first[i_order[0]] - second[j_order[0]], 0, 0)], {(0, 0)}
    while heap:
        bound, a, b = heapq.heappop(heap)
        yield -bound, i_order[a], j_order[b]
        for x, y in ((a + 1, b), (a, b + 1)):
            if x < len(first) and y < len(second) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (-first[i_order[x]] - second[j_order[y]], x, y))


class MultiIndex:
    """Rows of one shard, sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks):
        self.half, self.codebooks = codebooks[0].shape[1], codebooks
        halves = self._halves(vectors)
        codes = [nearest_word(x, words) for x, words in zip(halves, codebooks)]
        self.radii = []
        for x, words, code in zip(halves, codebooks, codes):
            radius = np.full(len(words), -np.inf)  # codewords without rows are never reached
            np.maximum.at(radius, code, np.sqrt(((x - words[code]) ** 2).sum(axis=1)))
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def _halves(self, vectors: np.ndarray):
        return vectors[:, :self.half], vectors[:, self.half:]

    def _bounds(self, queries: np.ndarray):
        """For each codeword, the highest half score that any row of it can have with any of the queries."""
        for x, words, radii in zip(self._halves(queries), self.codebooks, self.radii):
            reach = np.sqrt((x ** 2).sum(axis=1))[:, None] * np.where(np.isfinite(radii), radii, 0)
            yield np.where(np.isfinite(radii), (x @ words.T + reach).max(axis=0), -np.inf)

    def best(self, queries: np.ndarray, query_ids, labels, windows, same_label: bool, count: int):
        """The best ``count`` rows in every window of scores: arrays of windows, row ids and scores.

        ``windows`` are arrays ``(owner, low, high)``, sorted by ``owner``, a place in ``queries``.  All windows of a query share
        its scores, and after the first rows only scores that can still change a result are looked at.  Rows of the
        query's own label are wanted, or those of all others.  Higher scores come first, then smaller ids.
        """
        owner, low, high = windows
        first, n_windows = np.searchsorted(owner, np.arange(len(queries))), np.bincount(owner, minlength=len(queries))
        least, found = low.copy(), (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        waiting, rows, chunk = [], 0, FIRST_ROWS
        walk = cells_by_bound(*self._bounds(queries))
        cell = next(walk, None)
        while cell is not None and cell[0] > -np.inf:
            _, i, j = cell
            start, stop = self.starts[i * len(self.codebooks[1]) + j:][:2]
            for at in range(start, stop, MOST_ROWS):
                waiting.append(np.arange(at, min(at + MOST_ROWS, stop)))
                rows += len(waiting[-1])
                if rows >= chunk:
                    found, least = self._better(found, waiting, queries, query_ids, labels, windows, first, n_windows, least, same_label, count)
                    waiting, rows, chunk = [], 0, min(chunk * 4, MOST_ROWS)
            cell = next(walk, None)
            if cell is not None and np.all(least > cell[0] + abs(cell[0]) * 1e-9 + 1e-6):
                break
        if waiting:
            found, _ = self._better(found, waiting, queries, query_ids, labels, windows, first, n_windows, least, same_label, count)
        return found

    def _better(self, found, waiting, queries, query_ids, labels, windows, first, n_windows, least, same_label, count):
        """``found`` with the waiting rows taken in, and the least score that still counts in each window."""
        _, low, high = windows
        places = np.concatenate(waiting)
        scores = queries @ self.vectors[places].T
        # The lowest bar of each query's windows leaves few rows to look at.
        bar = np.full(len(queries), np.inf)
        np.minimum.at(bar, windows[0], least)
        query, at = np.nonzero(scores >= bar[:, None])
        value, place = scores[query, at], places[at]
        wanted = ((self.labels[place] == labels[query]) == same_label) & (self.ids[place] != query_ids[query])
        query, value, place = query[wanted], value[wanted], place[wanted]
        parts = [found]
        for k in range(n_windows.max(initial=0)):
            window = np.minimum(first[query] + k, len(low) - 1)
            fit = (k < n_windows[query]) & (value >= least[window]) & (value <= high[window])
            parts.append((window[fit], self.ids[place[fit]], value[fit]))
        window, ids, value = (np.concatenate(part) for part in zip(*parts))
        order = np.lexsort((ids, -value, window))
        window, ids, value = window[order], ids[order], value[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        least = low.copy()
        least[window[rank == count - 1]] = value[rank == count - 1]
        return (window[rank < count], ids[rank < count], value[rank < count]), least


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one table; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    table = np.zeros((len(lists), width))
    table[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return table


def _meet(codebooks, width: int, same_label: bool, count: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            index = MultiIndex(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width), codebooks)
            vectors, ids, labels = _matrix(queries["query"], width), queries["anchor_id"].to_numpy(), queries["own_label"].to_numpy()
            windows = queries["windows"].combine_chunks()
            sizes = windows.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            low, high, score = (windows.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("low", "high", "score"))
            # Queries of one cell walk together, since their bounds are alike.
            cell = [nearest_word(x, words) for x, words in zip(index._halves(vectors), codebooks)]
            order = np.lexsort((cell[1], cell[0]))
            for at in range(0, len(order), BATCH):
                some = order[at:at + BATCH]
                owner = np.repeat(np.arange(len(some)), sizes[some])
                of = np.concatenate([np.arange(starts[k], starts[k] + sizes[k]) for k in some])
                window, row_ids, values = index.best(vectors[some], ids[some], labels[some], (owner, low[of], high[of]), same_label, count)
                found.append((ids[some][owner[window]], score[of[window]], row_ids, values))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[]] * 4
        return pa.table([pa.array(np.asarray(x).astype(np.int64)) for x in columns], ["anchor_id", "window", "vec_id", "score"])
    return search


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` of each anchor's window over all shards, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, embedding, label``; other columns are ignored.  ``is_anchor``
    is a condition on them.  Components count in steps of 1/256, rounded down, and a score is the inner
    product of such vectors, exact below 2**53.  An anchor's positives are the best ``positives`` other rows
    of its label.  For each, the best ``negatives`` rows of other labels are returned
    whose score is from ``low_percent`` to ``high_percent`` of the positive's.  Ties go to the
    smaller id.  Rows with a null id, label, vector or component, or a component that is not
    finite, take no part; short vectors are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), is_anchor.alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    total, anchors, width = usable.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    width = max(width or 0, 2)
    sample = _matrix(usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"], width)
    codebooks = [half_codebook(half) for half in (sample[:, :width // 2], sample[:, width // 2:])] if total else None

    cores = rows.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-total * width // SHARD_NUMBERS), min(2 * cores, total // LEAST_SHARD_ROWS))
    blocks = max(1, -(-anchors * width // BLOCK_NUMBERS))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    dealt = usable.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), everywhere)

    def meet(queries: DataFrame, same_label: bool, count: int) -> DataFrame:
        sent = queries.select("*", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int").alias("to_block"),
                              F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("to_shard"))
        # Counted partitions stay apart: the work is in the meetings, not in the bytes that are read.
        tasks = shards * blocks
        found = dealt.repartition(tasks, "shard", "block").groupBy("shard", "block").cogroup(
            sent.repartition(tasks, "to_shard", "to_block").groupBy("to_shard", "to_block")).applyInArrow(
            _meet(codebooks, width, same_label, count), "anchor_id bigint, window bigint, vec_id bigint, score bigint")
        return _ranked(found, count)

    queries = usable.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("vector").alias("query"))
    anything = F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(0).cast("bigint").alias("score"))
    near = meet(queries.withColumn("windows", F.array(anything)), True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # At most ``positives`` windows for each anchor.  Stored, since two steps below read them and the search is the costly part.
    near = stored(near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near")))
    windows = F.transform(F.array_distinct(F.transform("near", lambda x: x.positive_score)), lambda p: F.struct(
        F.ceil(p * low_percent / 100).cast("double").alias("low"), F.floor(p * high_percent / 100).cast("double").alias("high"), p.alias("score")))
    with_windows = queries.join(near, "anchor_id")
    hard = meet(with_windows.select("anchor_id", "own_label", "query", windows.alias("windows")), False, negatives)
    pairs = near.select("anchor_id", F.inline("near"))
    return pairs.join(hard.withColumnRenamed("window", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

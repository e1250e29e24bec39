"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct five-word shingles.  Two random
permutations give every signature coordinate: the first maps a shingle to a
place on a ring, the second is a fixed table of ranks along that ring, and
coordinate ``k`` reads it shifted by ``k``.  The coordinates of one shingle are
therefore one contiguous slice of the table, and a signature is the minimum of
the document's slices.

Signatures are cut into bands.  Documents that agree on a band share a bucket.
A bucket is first searched in turns.  In each turn every component in it
sends one member, drawn anew, which meets two others: the member of the
largest component and one drawn at random.  So a turn makes two pairs for each component in a
bucket at most, and a group of thousands of copies soon counts as one.

Turns save pairs, but may miss some.  So in the end every member of every bucket meets all members
of other components in it.  Two bits of each coordinate and the parities of
a set's hashes tell most unlike pairs apart before any sets are fetched, and every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import discard, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
#: A pair of just that similarity shares no band once in 60,000 times.
BANDS, ROWS_PER_BAND = 56, 6
#: Turns without a new link after which they end.
IDLE_TURNS = 2
#: Members of one component that take part in a bucket's later turns.
DRAWS = 4
#: Members of a bucket that others meet in one task.
PART_MEMBERS = 1024
#: Places of the first permutation.  Unrelated texts of half as many shingles share a band about once in a hundred pairs.
RING = 1 << 20
#: Coordinates whose two lowest bits are compared first.  A pair of just the least similarity differs in more of them once in 3,000 times.
COMPARED, MOST_DIFFERENT = 320, 84
#: Bins of a set's parity bits.  Up to about so many shingles, they tell pairs just below the least similarity from those above it.
PARITY_BINS = 512

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                               0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and fold, twice)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX[0]
    values = (values ^ (values >> np.uint64(29))) * _MIX[1]
    return values ^ (values >> np.uint64(32))


def shingle_hashes(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer than ``width`` words is one shingle; no words give none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter(map(digest, words), np.uint64, len(words))
    span = min(width, len(words))
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        mixed = scrambled(mixed + hashes[k:len(words) - span + 1 + k])
    return np.unique(mixed)


def ring_ranks(coordinates: int, ring: int = RING) -> np.ndarray:
    """The second permutation, continued past its end so that every slice is contiguous."""
    ranks = np.random.default_rng(20).permutation(ring).astype(np.uint32)
    return np.concatenate([ranks, ranks[:coordinates]])


def signature(hashes: np.ndarray, windows: np.ndarray, ring: int = RING) -> np.ndarray:
    """Minimum over the shingles' slices of the rank table (``windows``: its sliding view)."""
    places = (scrambled(hashes + _MIX[2]) % np.uint64(ring)).astype(np.int64)
    lowest = windows[places[:512]].min(axis=0)
    for at in range(512, len(places), 512):
        np.minimum(lowest, windows[places[at:at + 512]].min(axis=0), out=lowest)
    return lowest


def parities(hashes: np.ndarray) -> np.ndarray:
    """For each bin of hashes, whether it holds an odd number of them.

    A bin in which two sets differ holds a shingle that only one of them has.  So two sets have
    at least as many such shingles as their parities differ in bins.
    """
    return np.bincount((hashes % np.uint64(PARITY_BINS)).astype(np.int64), minlength=PARITY_BINS) & 1


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two members may be similar enough, by their sizes, their parities and the two lowest bits of their coordinates."""
    words, total = COMPARED // 64, a.size + b.size
    apart = [F.get(a.bits, F.lit(k)).bitwiseXOR(F.get(b.bits, F.lit(k))) for k in range(2 * words + PARITY_BINS // 64)]
    unequal = [F.bit_count(low.bitwiseOR(high)) for low, high in zip(apart[:words], apart[words:])]
    odd = [F.bit_count(word) for word in apart[2 * words:]]
    return ((F.least(a.size, b.size) * 100 >= F.greatest(a.size, b.size) * percent)
            & (sum(odd[1:], odd[0]) * (100 + percent) <= total * (100 - percent))
            & (sum(unequal[1:], unequal[0]) <= MOST_DIFFERENT))


def _sketcher(bands: int, rows: int):
    def sketch(batches):
        windows = np.lib.stride_tricks.sliding_window_view(ring_ranks(bands * rows), bands * rows)
        lane = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            sizes, low, high, keys, bits = [], [], [], [], []
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py())
                sizes.append(len(hashes))
                if not len(hashes):
                    low.append(0), high.append(0), keys.append(None), bits.append(None)
                    continue
                whole = xxhash.xxh3_128_intdigest(hashes.tobytes())
                low.append((whole & (2**64 - 1)) - 2**63)
                high.append((whole >> 64) - 2**63)
                key, coordinates = scrambled(lane), signature(hashes, windows)
                for column in coordinates.reshape(bands, rows).T:
                    key = scrambled(key + column)
                keys.append(key.view(np.int64))
                compared = coordinates[:COMPARED]
                bits.append(np.packbits(np.concatenate([compared & 1, compared >> 1 & 1, parities(hashes)]).astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_low", "set_high", "keys", "bits"])
    return sketch


def _hash_sets(batches):
    for batch in batches:
        sets = [shingle_hashes(text.as_py()).view(np.int64) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id (``component``) of every ``node`` of an edge table ``(a, b)``.

    Alternates two steps until nothing changes: hang every larger neighbour of
    a node on its smallest neighbour, then do the same for the smaller ones.
    Both are joins and partial aggregates, so a node with very many links is
    no single task's work.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                   .where("node <> component").distinct())
    if links.isEmpty():
        return links
    while True:
        both = links.union(links.select("component", "node")).toDF("node", "to")
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("root"))
        hung = stored(both.where("to > node").join(lowest, "node")
                      .select(F.col("to").alias("node"), F.col("root").alias("to")).distinct())
        near = hung.groupBy("node").agg(F.min("to").alias("root"))
        joined = (hung.join(near, "node").select(F.when(F.col("to") == F.col("root"), F.col("node"))
                                                 .otherwise(F.col("to")).alias("node"), F.col("root").alias("component"))
                  .where("node <> component").distinct())
        links, last = stored(joined), links
        discard(last, hung)
        # Done when every node has one link and no node that others hang on hangs itself.
        crowded = links.groupBy("node").count().where("count > 1").select("node").limit(1)
        chained = links.select("component").join(links.select(F.col("node").alias("component")), "component", "left_semi").limit(1)
        if crowded.union(chained).isEmpty():
            return links


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``a, b`` and more) whose full shingle sets are similar enough."""
    in_pairs = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    needed = sets.join(in_pairs, "doc_id", "left_semi")
    right = pairs.join(needed.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
    both = right.join(needed.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    similar = stored(both.select(*pairs.columns, shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
                     .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select(*pairs.columns))
    discard(in_pairs)
    return similar


def _meetings(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of one turn with their components ``of_a, of_b``: two at most for each component in a bucket."""
    member = F.struct("class_id", "size", "bits", "component")
    drawn = members.groupBy("bucket", "component").agg(F.max("weight").alias("weight"), F.max_by(member, F.xxhash64("class_id", F.lit(turn))).alias("member"))
    # At first, the member with the most company leads, for copies of one text the text closest to all.
    leaders = drawn.groupBy("bucket").agg(
        F.max_by("member", F.struct("weight", "component")).alias("first"),
        F.max_by("member", F.xxhash64("component", "bucket", F.lit(turn))).alias("second"))
    met = drawn.select("bucket", "member").join(leaders, "bucket")
    pairs = []
    for leader in ("first", "second"):
        fit = _alike(F.col("member"), F.col(leader), percent)
        ends = F.array_sort(F.array(*[F.struct(f"{side}.class_id", f"{side}.component") for side in ("member", leader)]))
        pairs.append(F.when((F.col("member.component") != F.col(f"{leader}.component")) & fit, ends))
    return (met.select(F.explode(F.array_compact(F.array(*pairs))).alias("ends"))
            .select(F.col("ends")[0].class_id.alias("a"), F.col("ends")[1].class_id.alias("b"), F.col("ends")[0].component.alias("of_a"),
                    F.col("ends")[1].component.alias("of_b")).distinct())


def _moved(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with components that merged into another replaced by it."""
    moves = merged.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return rows.join(moves, "component", "left").withColumn("component", F.coalesce("into", "component")).drop("into")


def _drawn(members: DataFrame) -> DataFrame:
    """Members that each component keeps in each bucket for later turns."""
    member = F.struct("class_id", "size", "bits", "weight")
    draws = F.array(*[F.max_by(member, F.xxhash64("class_id", F.lit(f"draw {k}"))) for k in range(DRAWS)])
    return members.groupBy("bucket", "component").agg(F.array_distinct(draws).alias("draws")).select("bucket", "component", F.inline("draws"))


def _open(members: DataFrame) -> DataFrame:
    """Members of buckets with more than one component."""
    crowded = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    return members.join(crowded, "bucket", "left_semi")


def _linked_in_turns(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``class_id, component`` table after turns in all buckets."""
    turn = idle = 0
    shown = members
    while idle < IDLE_TURNS and not shown.isEmpty():
        pairs = stored(_meetings(shown, turn, percent))
        found = _confirmed(pairs, sets, percent)
        merged = components(found.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
        discard(pairs, found)
        turn, idle = turn + 1, idle + 1
        if not merged.isEmpty():
            idle = 0
            earlier = [roots] if shown is members else [roots, shown]
            drawn = stored(_drawn(_moved(shown, merged)))
            shown, roots = stored(_open(drawn)), stored(_moved(roots, merged))
            discard(drawn, *earlier)
        discard(merged)
    if shown is not members:
        discard(shown)
    return roots


def _all_meetings(members: DataFrame, percent: int) -> DataFrame:
    """All likely pairs ``a, b`` of one bucket whose components ``of_a, of_b`` differ.

    Only members outside a bucket's largest component go looking, so a large group and a few others
    make few pairs.  Large buckets are cut into parts, each of which meets all who look.
    """
    companies = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    about = companies.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                            F.ceil(F.sum("n") / PART_MEMBERS).cast("int").alias("parts"), F.count("*").alias("components"))
    placed = members.join(about.where("components > 1"), "bucket")
    seeker, other = F.struct("class_id", "component", "size", "bits").alias("seeker"), F.struct("class_id", "component", "size", "bits").alias("other")
    seekers = placed.where("component <> largest").select("bucket", seeker, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    others = placed.select("bucket", other, (F.col("component") == F.col("largest")).alias("in_largest"),
                           F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int").alias("part"))
    a, b = F.col("seeker"), F.col("other")
    likely = (a.component != b.component) & (F.col("in_largest") | (a.class_id < b.class_id)) & _alike(a, b, percent)
    return seekers.join(others, ["bucket", "part"]).where(likely).select(
        F.least(a.class_id, b.class_id).alias("a"), F.greatest(a.class_id, b.class_id).alias("b"),
        F.when(a.class_id < b.class_id, a.component).otherwise(b.component).alias("of_a"),
        F.when(a.class_id < b.class_id, b.component).otherwise(a.component).alias("of_b")).distinct()


def _searched(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``class_id, component`` table after all members of each bucket have met, or are linked anyway."""
    roots = _linked_in_turns(members, roots, sets, percent)
    pairs = stored(_all_meetings(members.drop("component").join(roots, "class_id"), percent))
    found = _confirmed(pairs, sets, percent)
    merged = components(found.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    complete = stored(_moved(roots, merged))
    discard(pairs, found, merged, roots)
    return complete


def near_duplicate_groups(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT, bands: int = BANDS,
                          rows: int = ROWS_PER_BAND) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent`` / 100; ``component_id`` is the smallest ``doc_id``
    reachable over links and ``kept`` marks that document.  Null, empty and
    blank texts have no shingles and are linked with nothing.  Repeated ids are
    separate rows of one document.  A null id is linked with nothing and kept.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketch = "doc_id bigint, n_shingles bigint, set_low bigint, set_high bigint, keys array<bigint>, bits array<bigint>"
    sketches = stored(texts.mapInArrow(_sketcher(bands, rows), sketch))
    present = sketches.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one class, known by its smallest document.
    of_set = present.groupBy("set_low", "set_high")
    classes = of_set.agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys"),
                         F.first("bits").alias("bits"))

    # One row for each class and bucket that it shares with others; ``weight`` is its company in all of them.
    placed = classes.select("class_id", F.explode("keys").alias("bucket"))
    company = placed.groupBy("bucket").agg(F.count("*").alias("company")).where("company > 1")
    met = stored(placed.join(company, "bucket"))
    about = classes.select("class_id", "size", "bits").join(met.groupBy("class_id").agg(F.sum("company").alias("weight")), "class_id")
    members = stored(met.drop("company").join(about, "class_id").withColumn("component", F.col("class_id")))
    discard(met)
    roots = stored(members.select("class_id", "component").distinct())
    sets = stored(texts.join(roots.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
                  .mapInArrow(_hash_sets, "doc_id bigint, shingles array<bigint>").dropDuplicates(["doc_id"]))
    roots = _searched(members, roots, sets, percent)
    discard(members, sets)

    class_of = of_set.agg(F.min("doc_id").alias("class_id")).join(roots, "class_id", "left")
    grouped = sketches.join(class_of, ["set_low", "set_high"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "class_id", "doc_id")).otherwise(F.col("doc_id"))
    groups = stored(grouped.select("doc_id", "n_shingles", component.alias("component_id"))
                    .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
    discard(sketches, roots)
    return groups


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents that stand for their group, with all their columns."""
    dropped = near_duplicate_groups(docs, **options).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")

"""Test items that stand inside training documents.

An item is short and a document may be very long, so their Jaccard similarity
says nothing; what counts is containment, the share of the item's five-word
shingles that the document has.  Items are partitioned by size.  Each partition
takes as many MinHash minima of an item as it needs: with more minima than the
shingles that may be missing, every document with enough of the item has at
least one of them.  All documents are searched for the minima, and each hit is
verified on the whole shingle sets.  Items too short for a shingle are searched
as one whole word sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import lower_ascii, stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT_PERCENT = 75


def word_shingles(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Distinct 64-bit hashes of the text's ``width``-word shingles, null with fewer words."""
    words = F.split(F.btrim(lower_ascii(text), F.lit(" \t\n\x0b\f\r")), r"[ \t-\r]+")

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - width)
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*[words[i + k] for k in range(width)])))

    # One pass over a one-element array, so that the words are split once.
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= width, hashed(w)))[0]


def item_minima(items: DataFrame, percent: int) -> DataFrame:
    """``minimum, item_id`` rows: the lowest shingles of each item under a random order.

    An item of ``n`` shingles may lack ``n - ceil(n * percent / 100)`` of them.
    The partition of items with up to ``n`` shingles takes one more than that,
    which makes the search complete.
    """
    sized = items.withColumn("partition_size", F.pow(F.lit(2), F.ceil(F.log2(F.size("item")))).cast("int"))
    missing = F.col("partition_size") - F.ceil(F.col("partition_size") * percent / 100)
    ordered = F.array_sort(F.transform("item", lambda s: F.struct(F.xxhash64(s).alias("rank"), s.alias("shingle"))))
    return sized.select("item_id", F.explode(F.slice(ordered, F.lit(1), (missing + 1).cast("int"))).alias("low")).select(
        F.col("low.shingle").alias("minimum"), "item_id").distinct()


def short_item_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """``doc_id, item_id`` for items of one to four words that stand in a document word for word; None without such items."""
    text, widths = F.col("text"), range(SHINGLE_WORDS - 1, 0, -1)
    whole = F.coalesce(*[F.when(word_shingles(text, n).isNotNull(), F.struct(F.lit(n).alias("width"), word_shingles(text, n)[0].alias("sequence")))
                         for n in widths])
    short = stored(benchmark.where(word_shingles(text).isNull() & F.regexp_like(text, F.lit(r"[^ \t-\r]")))
                   .select("item_id", whole.alias("whole")).select("item_id", "whole.*").distinct())
    found = [row.width for row in short.select("width").distinct().collect()]
    if not found:
        return None
    sequences = F.flatten(F.array(*[F.coalesce(word_shingles(text, n), F.array().cast("array<bigint>")) for n in found]))
    return docs.select("doc_id", F.explode(sequences).alias("sequence")).join(short, "sequence").select("doc_id", "item_id")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, percent: int = MIN_CONTAINMENT_PERCENT,
                           short_items: bool = True) -> DataFrame:
    """``doc_id, item_id, item_shingles, found_shingles`` for every item inside a document.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; other
    columns are ignored.  An item is inside when the document has at least
    ``percent`` / 100 of its distinct shingles, in any place.  An item with fewer
    than five words counts as one shingle and must stand there as a whole, unless
    ``short_items`` is off.  Null and blank items are found nowhere.  Repeated rows
    give one result for each pair of ids.
    """
    # Both stored tables have a known size in bytes, by which Spark decides whether to broadcast them.
    items = stored(benchmark.select("item_id", word_shingles(F.col("text")).alias("item")).where("item is not null").distinct())
    minima = stored(item_minima(items, percent))
    texts = docs.select("doc_id", word_shingles(F.col("text")).alias("shingles")).where("shingles is not null")
    hits = texts.select("doc_id", "shingles", F.explode("shingles").alias("minimum")).join(minima, "minimum").join(items, "item_id")
    found = F.size(F.array_intersect("item", "shingles"))
    inside = (hits.select("doc_id", "item_id", F.size("item").alias("item_shingles"), found.alias("found_shingles"))
              .where(F.col("found_shingles") * 100 >= F.col("item_shingles") * percent))
    short = short_item_hits(docs, benchmark) if short_items else None
    if short is not None:
        inside = inside.unionByName(short.select("*", F.lit(1).alias("item_shingles"), F.lit(1).alias("found_shingles")))
    return (inside.groupBy("doc_id", "item_id").agg(
        F.max("item_shingles").alias("item_shingles"), F.max("found_shingles").alias("found_shingles")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no test item, with all their columns.

    Items of under five words are common phrases, so no document is dropped for them unless ``short_items`` is on.
    """
    dirty = contaminated_documents(docs, benchmark, **{"short_items": False, **options}).select("doc_id").distinct()
    return docs.join(dirty, "doc_id", "left_anti")

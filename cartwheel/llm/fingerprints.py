"""SimHash fingerprints of texts, and a search for all fingerprints within a Hamming radius.

The hash of every pair of neighbouring words votes on each bit of the fingerprint,
longer words with more weight.  Texts with much in common get fingerprints that differ in
few bits: the share of differing bits grows with the angle between their term vectors.

Two fingerprints that differ in at most ``RADIUS`` bits agree on three of six blocks of
bits at least.  There is one table for each choice of three blocks, keyed by
their bits, so equal keys find every such pair.  Everything is built-in Spark functions.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import lower_ascii, stored

BITS = 64
RADIUS = 3
#: Bits of each block, lowest block first.
BLOCKS = (11, 11, 11, 11, 10, 10)
CHOSEN = len(BLOCKS) - RADIUS
#: Lists into which the fingerprints of one key are dealt.
LISTS = 32


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


_BLOCK_MASKS = [((1 << size) - 1) << sum(BLOCKS[:k]) for k, size in enumerate(BLOCKS)]


def simhash(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each combination of ``keys`` with the ``fingerprint`` (a 64-bit number) of its ``text``.

    A-Z count as lower case, and words are parted by white space.  Null, empty and
    blank texts have the fingerprint 0.  Rows that are equal in all keys count as one text.
    """
    words = F.filter(F.split(lower_ascii(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    once = F.explode(F.array(words)).alias("words")  # so that the text is split once
    terms = F.transform("words", lambda word, i: F.struct(F.xxhash64(F.get("words", i - 1), word).alias("hash"),
                                                          F.length(word).cast("bigint").alias("weight")))
    votes = texts.select(*keys, once).select(*keys, F.explode_outer(terms).alias("term")).select(*keys, "term.hash", "term.weight")
    # Each sum counts the votes for two bits, one in either half of a 64-bit number.
    half = BITS // 2
    pairs = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit((1 << half) + 1)) * F.col("weight")).alias(f"v{k}") for k in range(half)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("all"), *pairs)
    bits = [F.when(votes_for * 2 > F.col("all"), F.lit(_signed(1 << k + shift))).otherwise(F.lit(0))
            for k in range(half) for shift, votes_for in ((0, F.col(f"v{k}").bitwiseAND(F.lit((1 << half) - 1))),
                                                          (half, F.shiftrightunsigned(f"v{k}", half)))]
    return counted.select(*keys, sum(bits[1:], bits[0]).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """How many bits differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine between the term vectors of two texts, from 0 to 1."""
    return F.greatest(F.cos(distance(a, b) * (pi / BITS)), F.lit(0.0))


def neighbours(prints: DataFrame) -> DataFrame:
    """``fingerprint, near``: for each fingerprint that is asked for, how many rows lie within the radius, its own included.

    ``prints`` has ``fingerprint`` and ``asked``.  Equal fingerprints are one entry with
    a count.  Those that share a key are dealt into a fixed number of lists, and each
    asked fingerprint is compared with lists, so a large group of near copies makes few rows.
    """
    entries = prints.groupBy("fingerprint").agg(F.count("*").alias("copies"), F.max("asked").alias("asked"))
    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(masks)))).alias("key"))
                       for t, masks in enumerate(combinations(_BLOCK_MASKS, CHOSEN))])
    placed = entries.select("fingerprint", "copies", "asked", F.inline(tables))
    lists = placed.groupBy("table", "key", F.pmod(F.xxhash64("fingerprint"), F.lit(LISTS)).alias("list")).agg(
        F.collect_list(F.struct("fingerprint", "copies")).alias("others"))
    asked = placed.where("asked").select("table", "key", F.col("fingerprint").alias("own"))

    def share(other: Column) -> Column:
        """Copies within the radius.  A pair that agrees on more blocks meets in several tables and counts in parts."""
        apart = F.col("own").bitwiseXOR(other.fingerprint)
        same = sum([F.when(apart.bitwiseAND(F.lit(_signed(mask))) == 0, 1).otherwise(0) for mask in _BLOCK_MASKS], F.lit(0))
        whole = comb(len(BLOCKS), CHOSEN)
        parts = F.element_at(F.array(*[F.lit(whole // max(1, comb(n, CHOSEN))) for n in range(1, len(BLOCKS) + 1)]), same)
        return F.when(F.bit_count(apart) <= RADIUS, other.copies * parts).otherwise(0)

    met = asked.join(lists, ["table", "key"]).select("own", F.aggregate("others", F.lit(0).cast("bigint"), lambda total, x: total + share(x)).alias("parts"))
    return met.groupBy(F.col("own").alias("fingerprint")).agg((F.sum("parts") / comb(len(BLOCKS), CHOSEN)).cast("bigint").alias("near"))

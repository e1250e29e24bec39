"""Places of pattern matches in texts, found with built-in functions only.

Spark returns the matches of a pattern but not where they stand.  The text
between the matches is what ``split`` returns for the same pattern, so a running
sum over both lengths gives every start, in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = "array<struct<kind: string, rank: int, at: int, gap: int, length: int, kept: boolean, value: string, near: string>>"


def matches(text: Column, kind: str, rank: int, pattern: Column | str, kept=None, group: int = 0, near: int = 0,
            guard: Column | None = None) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``, failing ones included, as an array of structs.

    ``kept`` says of a match's ``group`` whether it counts; ``guard`` is a cheap
    test that a text must pass to have any match; ``near`` asks for so many
    characters of the text on either side.  Null texts have none.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    whole, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    parts = F.regexp_extract_all(text, pattern, F.lit(group)) if group else whole

    def spans(found: Column) -> Column:
        def span(match: Column, i: Column) -> Column:
            beside = F.concat(F.right(found.gaps[i], F.lit(near)), F.lit(" \n "), F.left(found.gaps[i + 1], F.lit(near)))
            return F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), i.alias("at"),
                            F.length(found.gaps[i]).alias("gap"), F.length(match).alias("length"),
                            (kept(found.parts[i]) if kept else F.lit(True)).alias("kept"),
                            (match if near else F.lit(None).cast("string")).alias("value"),
                            (beside if near else F.lit(None).cast("string")).alias("near"))
        return F.transform(found.whole, span)

    once = F.array(F.struct(whole.alias("whole"), gaps.alias("gaps"), parts.alias("parts")))
    some = F.flatten(F.transform(once, spans)).cast(SPAN)
    present = text.isNotNull() if guard is None else text.isNotNull() & guard
    return F.when(present, some).otherwise(F.array().cast(SPAN))


def placed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, kind, rank, start, stop`` for rows of ``keys, span``; a row without a span keeps nulls.

    ``keys[0]`` identifies the text; all of a text's spans are dealt out by it once.
    """
    in_order = Window.partitionBy(*keys, "span.kind").orderBy("span.at")
    stop = F.sum(F.col("span.gap") + F.col("span.length")).over(in_order)
    return (rows.repartition(keys[0]).withColumn("stop", stop.cast("int"))
            .select(*keys, "span.kind", "span.rank", (F.col("stop") - F.col("span.length")).alias("start"), "stop",
                    F.when(F.col("span.kept"), True).alias("kept")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of sorted span structs, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def summary(spans: DataFrame, keys: list[str], base: list[str]) -> DataFrame:
    """One row for each text: counts ``n_<kind>`` of the base kinds, a digest of their places, and all spans."""
    found = F.struct("start", "rank", "kind", "stop")
    counts = [F.count_if(F.col("kept") & (F.col("kind") == k)).alias(f"n_{k}") for k in base]
    return (spans.groupBy(*keys).agg(*counts, F.array_sort(F.collect_list(F.when(F.col("kept"), found))).alias("found"))
            .withColumn("base_sha256", F.sha2(listed(F.filter("found", lambda s: s.rank < len(base))), 256))
            .withColumn("spans", listed(F.col("found"))))


def masked(text: Column, found: Column, marks: dict[str, str], mark: str) -> Column:
    """``text`` with the sorted spans ``found`` replaced by the mark of their kind; overlapping ones become one mark."""
    def piece(s: Column, i: Column) -> Column:
        before = F.coalesce(F.array_max(F.transform(F.slice(found, F.lit(1), i), lambda x: x.stop)), F.lit(0))
        label = F.coalesce(F.create_map(*[F.lit(x) for pair in marks.items() for x in pair])[s.kind], F.lit(mark)) if marks else F.lit(mark)
        return F.when(s.start >= before, F.concat(text.substr(before + 1, s.start - before), label)).otherwise("")
    last = F.array_max(F.transform(found, lambda x: x.stop))
    return F.when(F.size(found) > 0, F.concat(F.array_join(F.transform(found, piece), ""),
                                              text.substr(last + 1, F.length(text)))).otherwise(text)


def with_masks(docs: DataFrame, found: DataFrame, marks: dict[str, str], mark: str) -> DataFrame:
    """``docs`` with the spans of ``found`` (``doc_id, text_hash, found``) masked in ``text``; other columns stay as they are."""
    places = found.where(F.size("found") > 0).select("doc_id", "text_hash", "found").dropDuplicates(["doc_id", "text_hash"])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(masked(F.col("row.text"), F.col("found"), marks, mark))
    return rows.join(places, same, "left").select(
        *[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])

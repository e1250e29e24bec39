"""Quality rules for texts: word statistics and compression bands.

How far a text shrinks tells how much of it is new.  Repetitive text shrinks far
more than prose and encoded or random text hardly at all.  Both the whole text
and its fixed chunks are compressed with zstandard.  The ratios must lie within
a band, which depends on the length, because long texts shrink more.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4096
#: Sizes in bytes up to which a band holds, with the least and greatest ratio of raw to compressed size.
#: Base64 of random bytes, in lines, shrinks 1.10, 1.18, 1.26, 1.30, 1.32 and 1.34 times at most up to 250, 500, 1000, 2000, 4096 and
#: more bytes; English prose and markup at least 1.14, 1.26, 1.45, 1.61 and 1.82 times at 250, 500, 1000, 2000 and 4096 bytes.
BANDS = [(250, 0.0, 3.0), (500, 1.19, 3.0), (1000, 1.27, 3.6), (2000, 1.35, 4.2), (4096, 1.42, 4.8), (16384, 1.5, 5.5), (65536, 1.5, 6.5),
         (float("inf"), 1.5, 8.0)]
#: Share of chunks that may lie outside the band of their length.
MOST_BAD_CHUNKS = 0.1
MIN_WORDS, MOST_REPEATED_PERCENT = 50, 50

_SYMBOLS = re.compile(r"[#*$%&|<>]")


def within_band(size: int, packed: int) -> bool:
    """Whether ``size`` bytes that shrink to ``packed`` are neither repetitive nor incompressible."""
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low * packed <= size <= high * packed


def repeated_words(words: list) -> int:
    """Words that stand in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def text_statistics(text: str | None, compressor) -> tuple:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio, bad_chunks, in_band`` of one text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")] if "\n" in text else []
    white = sum(map(text.count, " \t\n\x0b\f\r"))
    whole = len(compressor.compress(data)) if data else 0
    # The last chunk reaches back to full length, so every byte is judged in a chunk of the same size.
    starts = [min(at, len(data) - CHUNK_BYTES) for at in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    chunks = [data[at:at + CHUNK_BYTES] for at in starts]
    bad = sum(not within_band(len(chunk), len(compressor.compress(chunk))) for chunk in chunks)
    in_band = bool(data) and within_band(len(data), whole) and bad <= MOST_BAD_CHUNKS * len(chunks)
    return (len(words), len(text) - white, len(_SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated_words(words),
            len(data) / whole if whole else None, bad, in_band)


def _measure(batches):
    compressor = zstandard.ZstdCompressor(level=3)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "bad_chunks", "in_band"]
    kinds = [pa.int64()] * 5 + [pa.float64(), pa.int64(), pa.bool_()]
    for batch in batches:
        rows = [text_statistics(text.as_py(), compressor) for text in batch.column(1)]
        columns = zip(*rows) if rows else [[] for _ in kinds]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                         ["doc_id", *names])


def text_quality(docs: DataFrame) -> DataFrame:
    """Word and compression statistics and a verdict for each row of ``docs`` (``doc_id, text``).

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows.  ``kept``: not ``base_failed``, and all compression ratios
    within their bands.  Null and empty texts have zero words and fail.  Other
    columns are ignored; repeated rows are judged each for itself.
    """
    measured = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _measure, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                  "n_repeat_words bigint, ratio double, bad_chunks bigint, in_band boolean")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("in_band"))

"""Token sequences of one length, packed by minimum bin slack.

Documents are cut where a full sequence ends, which leaves one remainder each.
A task keeps a bounded pool of remainders.  For every sequence it takes the
longest one and then asks which multiset of the other lengths comes closest to
the free space: a subset-sum search in which one long integer holds all
reachable sums as bits.  The states before each length lead back to the counts.
If the best sum still leaves a gap, one more remainder is cut to fill it.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import defaultdict
from itertools import islice

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
POOL_DOCUMENTS = 1024
ROWS_AT_ONCE = 2000
CACHED_WORDS = 1_000_000
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary with its special signs, which are tokens of their own wherever a text holds them.
SPECIAL_SIGNS = "byte_bpe_50k.json"
#: Where the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WIDE_SPACE = re.compile(r" \s|[^\S ] ")


def byte_vocabulary(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a rank file; special signs inside texts are ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit numbers.

    Remembers the ids of words with the space before them.  That is exact,
    because a split never crosses a single space; texts in which a space stands
    beside other white space are encoded whole.
    """

    def __init__(self, folder: str):
        self.ids = byte_vocabulary(os.path.join(folder, VOCABULARY))
        with open(os.path.join(folder, SPECIAL_SIGNS), encoding="utf-8") as file:
            self.signs = {sign["content"]: sign["id"].to_bytes(4, "little") for sign in json.load(file)["added_tokens"]}
        self.sign = re.compile("(" + "|".join(map(re.escape, sorted(self.signs, key=len, reverse=True))) + ")")

    def whole(self, text: str) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in self.ids.encode_ordinary(text)])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = self.whole(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        if not self.sign.search(text):
            return self._plain(text)
        return b"".join([self.signs.get(part) or self._plain(part) for part in self.sign.split(text) if part])

    def _plain(self, text: str) -> bytes:
        if _WIDE_SPACE.search(text) or text.endswith(" "):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join([self[word] for word in words])


def closest_fill(counts: dict[int, int], free: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as close to ``free`` as it can be, never above."""
    sums, mask, steps = 1, (1 << free + 1) - 1, []
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], free // length)):
            steps.append((length, sums))
            sums |= sums << length & mask
            if sums >> free:
                break
        if sums >> free:
            break
    best, taken = sums.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> best & 1:
            taken[length] += 1
            best -= length
    return taken


class Packer:
    """Packs documents into sequences.  The pool holds the token ids of remainders only."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list] = defaultdict(list)
        self.waiting = 0

    def _put(self, doc_id, start: int, ids: bytes, doc_tokens: int) -> None:
        if ids:
            self.pool[len(ids) // 4].append((doc_id, start, ids, doc_tokens))
            self.waiting += 1

    def _take(self, length: int):
        found = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.waiting -= 1
        return found

    def _sequence(self, pieces):
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids) // 4, ids, doc_tokens, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1

    def _fill(self, capacity: int):
        """One sequence of exactly ``capacity`` tokens, or all that is left."""
        pieces, free = [], capacity
        longest = max(self.pool)
        if longest <= free:
            pieces.append(self._take(longest))
            free -= longest
            for length, count in closest_fill({k: len(v) for k, v in self.pool.items()}, free).items():
                pieces += [self._take(length) for _ in range(count)]
                free -= length * count
        if free and self.pool:
            doc_id, start, ids, doc_tokens = self._take(max(self.pool))
            pieces.append((doc_id, start, ids[:4 * free], doc_tokens))
            self._put(doc_id, start + free, ids[4 * free:], doc_tokens)
        return self._sequence(pieces)

    def add(self, doc_id, ids: bytes):
        """Take in a document and yield the pieces of all sequences that are full by then."""
        tokens = len(ids) // 4
        full = tokens - tokens % self.capacity
        for start in range(0, full, self.capacity):
            yield from self._sequence([(doc_id, start, ids[4 * start:4 * (start + self.capacity)], tokens)])
        self._put(doc_id, full, ids[4 * full:], tokens)
        if self.waiting >= POOL_DOCUMENTS:
            while self.waiting > POOL_DOCUMENTS // 2:
                yield from self._fill(self.capacity)

    def finish(self):
        """Pack the rest; the last tokens go to sequences whose lengths are powers of two, which need no padding."""
        left = sum(length * len(found) for length, found in self.pool.items())
        while left:
            size = self.capacity if left >= self.capacity else 1 << left.bit_length() - 1
            yield from self._fill(size)
            left -= size


def _pack(folder: str, capacity: int):
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def pieces(batches):
        encoder, packer = Encoder(folder), Packer(capacity, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                yield from packer.add(doc_id.as_py(), encoder.encode(text.as_py() or "") + END_OF_DOCUMENT.to_bytes(4, "little"))
        yield from packer.finish()

    def pack(batches):
        rows = pieces(batches)
        while some := list(islice(rows, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), kinds)], names)
    return pack


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents and their places in sequences of ``capacity`` tokens (a power of two).

    ``docs`` has ``doc_id, text``; other columns are ignored.  Each document is
    its token ids and an end sign, so a null or empty text is one token.  One row
    for each piece: ``doc_id``, ``start`` and ``length`` in the document, ``ids``
    (little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``.
    Sequences shorter than ``capacity`` are powers of two long.  Repeated rows and
    ids are packed each for itself.  ``tokenizer_dir`` holds the vocabulary files
    and must be readable on every executor; it defaults to ``TOKENIZER_DIR``.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _pack(tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity), "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                               "sequence_id bigint, offset bigint")

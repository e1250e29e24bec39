"""Alignment of two tokenizers' tokens by the places where tokens of both end.

Token sequences over one text form fragments: an open prefix, closed groups and an
open suffix.  A group closes where a token of either sequence ends at the same
byte.  Fragments of neighbouring byte ranges compose into the fragment of the whole
range, and composing is associative, so a very long document is cut into ranges,
each range becomes a fragment in a task of its own, and a tree of joins reduces them.

Both vocabularies keep a single space between two other characters as the start of
a token.  A text can therefore be cut there without changing any token, and the
groups of each word are worked out once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.packing import VOCABULARY, byte_vocabulary
from cartwheel.llm.tables import SMALL_BATCHES, stored

PIECES = "piece_bpe_32k.model"
#: Characters of a range; only texts longer than this are cut.
RANGE_CHARS = 1 << 16
#: Fragments that one step of the tree composes.
FAN_IN = 8
REMEMBERED_WORDS = 200_000
#: Text that is aligned before its fragments are handed on.
SLICE_BYTES = 1 << 20
#: Links that are counted, or looked up, at once.
SLICE_LINKS = 1 << 20
#: An id pair is one number: the byte vocabulary's id times this, plus the other id.
PAIR = 1 << 15

_CUT = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = re.compile(r" \s|[^\S ] ")
FRAGMENT = ("row_id bigint, doc_id bigint, part int, parts int, n_a bigint, n_b bigint, n_groups bigint, head_a binary, head_b binary, "
            "groups binary, tail_a binary, tail_b binary, links binary, valid boolean")
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<int>"


class Fragment(NamedTuple):
    """A range of both token sequences.  Ids are decimal text; groups are written ``a,a|b;a|b,b``.

    The head reaches up to the first place where both end, or holds everything if
    there is none (``n_groups`` 0).  ``links`` has one 32-bit pair for each such place.
    """
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    head_a: bytes = b""
    head_b: bytes = b""
    groups: bytes = b""
    tail_a: bytes = b""
    tail_b: bytes = b""
    links: bytes = b""
    valid: bool = True


def _joined(mark: bytes, *parts: bytes) -> bytes:
    return mark.join([part for part in parts if part])


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    head_a, head_b, groups, tail_a, tail_b = left[3:8]
    if not left.n_groups:
        head_a, head_b = _joined(b",", head_a, right.head_a), _joined(b",", head_b, right.head_b)
        groups, tail_a, tail_b = right.groups, right.tail_a, right.tail_b
    elif not right.n_groups:
        tail_a, tail_b = _joined(b",", tail_a, right.head_a), _joined(b",", tail_b, right.head_b)
    else:
        middle = _joined(b",", tail_a, right.head_a) + b"|" + _joined(b",", tail_b, right.head_b)
        groups, tail_a, tail_b = _joined(b";", groups, middle, right.groups), right.tail_a, right.tail_b
    return Fragment(left.n_a + right.n_a, left.n_b + right.n_b, left.n_groups + right.n_groups, head_a, head_b, groups, tail_a, tail_b,
                    left.links + right.links, left.valid and right.valid)


def fragment(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> Fragment:
    """The fragment of ``(id, end byte)`` tokens that end in one range."""
    shared = {end for _, end in a} & {end for _, end in b}
    sides = []
    for tokens in (a, b):
        runs = [[]]
        for token, end in tokens:
            runs[-1].append(b"%d" % token)
            if end in shared:
                runs.append([])
        sides.append([b",".join(run) for run in runs])
    of_a, of_b = sides
    last_a, last_b = ({end: token for token, end in tokens} for tokens in (a, b))
    links = np.array([last_a[end] * PAIR + last_b[end] for end in sorted(shared)], "<i4").tobytes()
    middle = b";".join(x + b"|" + y for x, y in zip(of_a[1:-1], of_b[1:-1]))
    tails = (of_a[-1], of_b[-1]) if shared else (b"", b"")
    return Fragment(len(a), len(b), len(shared), of_a[0], of_b[0], middle, *tails, links)


class Aligner(dict):
    """Complete groups of words with the space before them: ``(groups, links, n_a, n_b)``, or nothing if the pieces spell another text."""

    def __init__(self, tokenizer_dir: str):
        self.encode_a = byte_vocabulary(os.path.join(tokenizer_dir, VOCABULARY))
        self.encode_b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECES))
        pieces = [self.encode_b.id_to_piece(i) for i in range(self.encode_b.get_piece_size())]
        self.spelled = [bytes([int(name[3:5], 16)]) if self.encode_b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(pieces)]
        self.length_a = np.array([len(self.encode_a.decode_single_token_bytes(i)) for i in range(self.encode_a.n_vocab)])
        self.length_b = np.array([len(text) for text in self.spelled])
        self.decimal = np.array([str(i) for i in range(max(len(self.length_a), len(self.length_b)))], object)

    def learn(self, words: set[str]) -> None:
        """Remember words that are new."""
        if len(self) + len(words) > REMEMBERED_WORDS:
            self.clear()
        new = [word for word in words if word not in self]
        if new:
            self.update(zip(new, self.worked_out(new)))

    def worked_out(self, words: list[str]) -> list:
        """``(groups, links, n_a, n_b)`` of each word, all encoded as one text; nothing for words that are spelled differently."""
        text = " ".join(words)
        b = self.encode_b.encode(text)
        if b"".join([self.spelled[token] for token in b]) != (" " + text).encode():
            return [None] if len(words) == 1 else [found for word in words for found in self.worked_out([word])]
        a, b = np.array(self.encode_a.encode_ordinary(" " + text)), np.array(b)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        # Last tokens of each group in either sequence.
        other = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[other] == ends_a)
        last_b = other[last_a]
        # Group by group, a's tokens and then b's, each with the sign that follows it.
        written, signs = np.empty((len(a) + len(b), 2), object), np.full(len(a) + len(b), ",", object)
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        place_a = np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]
        place_b = np.arange(len(b)) + last_a[group_b] + 1
        signs[place_a[last_a]], signs[place_b[last_b]] = "|", ";"
        groups_to = np.searchsorted(ends_a[last_a], word_ends, "right")
        signs[place_b[last_b[groups_to - 1]]] = "\n"
        written[place_a, 0], written[place_b, 0], written[:, 1] = self.decimal[a], self.decimal[b], signs
        groups = "".join(written.ravel().tolist()).encode().split(b"\n")
        links = (a[last_a] * PAIR + b[last_b]).astype("<i4").tobytes()
        counts = [np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0).tolist() for ends in (ends_a, ends_b)]
        stops = (groups_to * 4).tolist()
        return list(zip(groups, [links[start:stop] for start, stop in zip([0, *stops], stops)], *counts))

    def range_of(self, text: str | None) -> Fragment:
        """The fragment of a text, or of a range of it that starts and ends at a cut."""
        if not text:
            return Fragment(valid=text is not None)
        if _WIDE_SPACE.search(text) or text[0] == " " or text[-1] == " ":
            words = self.worked_out([text])
        else:
            split = text.split(" ")
            self.learn(set(split))
            words = [self[word] for word in split]
        if None in words:
            return Fragment(valid=False)
        groups, links, n_a, n_b = zip(*words)
        links = b"".join(links)
        head, _, rest = b";".join(groups).partition(b";")
        return Fragment(sum(n_a), sum(n_b), len(links) // 4, *head.split(b"|"), rest, b"", b"", links)


def _cut_into_ranges(range_chars: int):
    def cut(batches):
        for batch in batches:
            for row_id, doc_id, text in zip(*[column.to_pylist() for column in batch.columns]):
                starts = [0]
                while (found := _CUT.search(text, starts[-1] + range_chars)):
                    starts.append(found.end())
                ranges = [text[start:stop - 1] for start, stop in zip(starts, starts[1:])] + [text[starts[-1]:]]
                for part, piece in enumerate(ranges):
                    yield pa.RecordBatch.from_pylist([{"row_id": row_id, "doc_id": doc_id, "part": part, "parts": len(ranges), "text": piece}],
                                                     pa.schema([("row_id", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()),
                                                                ("parts", pa.int32()), ("text", pa.string())]))
    return cut


_KINDS = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * 6, pa.bool_()]
_NAMES = [column.split()[0] for column in FRAGMENT.split(", ")]


def _in_slices(batches, column: str, length, most: int):
    """The same rows in batches whose ``column`` has a total ``length`` of at most ``most``, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _fragments(tokenizer_dir: str):
    def fragments(batches):
        aligner = Aligner(tokenizer_dir)
        # Fragments are several times as large as their texts.
        for batch in _in_slices(batches, "text", pc.binary_length, SLICE_BYTES):
            found = zip(*[aligner.range_of(text.as_py()) for text in batch.column(4)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *[pa.array(x, kind) for x, kind in zip(found, _KINDS[4:])]], _NAMES)
    return fragments


def _compose_group(group: pa.Table) -> pa.Table:
    rows = group.sort_by("part").to_pylist()
    whole = Fragment()
    for row in rows:
        whole = compose(whole, Fragment(*[row[name] for name in Fragment._fields]))
    first = [rows[0]["row_id"], rows[0]["doc_id"], rows[0]["part"] // FAN_IN, -(-rows[0]["parts"] // FAN_IN)]
    return pa.table([pa.array([x], kind) for x, kind in zip([*first, *whole], _KINDS)], _NAMES)


def _finished(batches):
    """Digest of a whole document's groups, and its links as numbers."""
    for batch in batches:
        rows = {name: batch.column(name) for name in _NAMES}
        digests, links, counts = [], [], []
        for at in range(batch.num_rows):
            x = Fragment(*[rows[name][at].as_py() for name in Fragment._fields])
            if x.valid and x.n_a:
                last = x.tail_a + b"|" + x.tail_b if x.tail_a or x.tail_b else b""
                digests.append(hashlib.sha256(_joined(b";", x.head_a + b"|" + x.head_b, x.groups, last)).hexdigest())
                links.append(np.frombuffer(x.links, "<i4"))
                counts.append((x.n_a, x.n_b, x.n_groups))
            else:
                digests.append(""), links.append(np.empty(0, np.int32)), counts.append((0, 0, 0))
        columns = zip(*counts) if counts else [[]] * 3
        yield pa.RecordBatch.from_arrays([rows["doc_id"], *[pa.array(x, pa.int64()) for x in columns], pa.array(digests, pa.string()),
                                          pa.array(links, pa.list_(pa.int32()))], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def aligned_documents(docs: DataFrame, tokenizer_dir: str | None = None, range_chars: int = RANGE_CHARS) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups_sha256, links`` for each row of ``docs`` (``doc_id, text``; others are ignored).

    ``a`` is the byte-level vocabulary and ``b`` the piece vocabulary, both read from
    ``tokenizer_dir`` (default ``TOKENIZER_DIR``).  ``links`` holds an id pair for each
    place where both end.  Null and empty texts, and texts whose tokens do not spell
    the text, have no tokens: zeros, no links and an empty digest.  Repeated rows stay.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > range_chars, F.lit(False))
    short = texts.where(~is_long).select("row_id", "doc_id", F.lit(0).alias("part"), F.lit(1).alias("parts"), "text")
    ranges = (texts.where(is_long).mapInArrow(_cut_into_ranges(range_chars), "row_id bigint, doc_id bigint, part int, parts int, text string")
              .repartition("row_id", "part"))
    level = stored(ranges.mapInArrow(_fragments(folder), FRAGMENT), SMALL_BATCHES)
    most = level.agg(F.max("parts")).first()[0] or 1
    while most > 1:
        level = level.groupBy("row_id", F.floor(F.col("part") / FAN_IN)).applyInArrow(_compose_group, FRAGMENT)
        most = -(-most // FAN_IN)
    whole = _fragments(folder)
    # Texts in one range are finished where they are aligned, so their groups never leave the task.
    return short.mapInArrow(lambda batches: _finished(whole(batches)), ALIGNED).union(level.mapInArrow(_finished, ALIGNED))


def _count_pairs(batches):
    pairs, counts = np.empty(0, np.int32), np.empty(0, np.int64)
    for batch in _in_slices(batches, "links", pc.list_value_length, SLICE_LINKS):
        some, times = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
        pairs, place = np.unique(np.concatenate([pairs, some]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(pairs)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int32()), pa.array(counts, pa.int64())], ["pair", "links"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, links``: how many links of the corpus hold each id pair.

    Of two tokens that end together, one's bytes end the other's.  So there are at
    most as many pairs as tokens of both vocabularies have endings, however large the corpus.
    """
    return aligned.select("links").mapInArrow(_count_pairs, "pair int, links bigint").groupBy("pair").agg(F.sum("links").alias("links"))


def _with_counts(known):
    def add(batches):
        pairs, counts, best = known.value
        # Places and running sums take many times the memory of the links themselves.
        for batch in _in_slices(batches, "links", pc.list_value_length, SLICE_LINKS):
            links = batch.column("links")
            place = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(np.diff(links.offsets.to_numpy()))])
            totals = [np.concatenate([[0], np.cumsum(x[place])])[ends] for x in (best.astype(np.int64), counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(np.diff(x), pa.int64()) for x in totals]],
                                             [*batch.schema.names[:-1], "n_best", "count_sum"])
    return add


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None, range_chars: int = RANGE_CHARS) -> DataFrame:
    """The aligned documents with ``n_best`` and ``count_sum`` in place of their links.

    ``count_sum`` adds up the corpus-wide counts of a document's links; ``n_best`` counts
    the links whose pair is the most frequent one of its ``b`` id, ties included.
    """
    aligned = stored(aligned_documents(docs, tokenizer_dir, range_chars), SMALL_BATCHES)
    # Bounded by the vocabularies, see pair_counts.
    found = stored(pair_counts(aligned), SMALL_BATCHES).toPandas().sort_values("pair")
    pairs, counts = found["pair"].to_numpy(np.int32), found["links"].to_numpy(np.int64)
    highest = np.zeros(PAIR, np.int64)
    np.maximum.at(highest, pairs % PAIR, counts)
    known = docs.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[pairs % PAIR]))
    return stored(aligned.mapInArrow(_with_counts(known), "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
                                                          "n_best bigint, count_sum bigint"), SMALL_BATCHES)

"""Licence texts inside documents, found with a generalised suffix automaton.

The automaton holds every token sequence of all licence templates.  A document
streams through it once, which gives its matching statistics: for each word, the
length of the longest template passage that ends there.  Long passages of one
template that follow each other are chained.  A chain counts if it covers most
of its template or enough words of it, from whatever part.  Where chains of
several templates lie over each other, the one that covers the most words wins,
so a variant of a licence is not taken for the licence it is made from.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Exact phrases and their labels, with the rarest word of each.
PHRASES = [("under the mit license", "mit", "mit"), ("apache license version 2", "apache-2", "apache"), ("cc by nc", "cc-by-nc", "nc")]

#: Openings of well-known licences and notices, by label.  Of templates that cover a passage equally well the first counts,
#: so variants stand after what they vary.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
            "persons to whom the software is furnished to do so subject to the following conditions"),
    ("mit", "released under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                 "with the license you may obtain a copy of the license at"),
    ("apache-2", "licensed under the apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met redistributions of source code must retain the above copyright notice this list of "
            "conditions and the following disclaimer"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation either version"),
    ("gpl", "licensed under the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("lgpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
             "public license as published by the free software foundation either version"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
             "public license as published by the free software foundation either version"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
             "public license as published by the free software foundation either version"),
    ("agpl", "licensed under the gnu affero general public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "this work is licensed under a creative commons attribution"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial"),
    ("cc-by-nc", "licensed under cc by nc"),
]
#: Whole licences: label and name of the file in ``licence_texts``.
WHOLE_TEXTS = [("mit", "mit"), ("isc", "isc"), ("bsd", "bsd-3"), ("apache-2", "apache-2"), ("mpl", "mpl-2"), ("gpl", "gpl-2"),
               ("gpl", "gpl-3"), ("lgpl", "lgpl-2.1"), ("lgpl", "lgpl-3"), ("agpl", "agpl-3"), ("unlicense", "unlicense"),
               ("cc-by", "cc-by-4"), ("cc-by-sa", "cc-by-sa-4"), ("cc-by-nc", "cc-by-nc-4")]
MIN_PASSAGE, MOST_GAP, MIN_COVERED = 4, 12, 0.6
#: Words that a chain must cover if they are a smaller share of the template.
LONG_CHAIN = 30
#: In templates of more words than this, short passages come again and again, so only those of ``MIN_LONG_PASSAGE`` words are chained.
LONG_TEMPLATE, MIN_LONG_PASSAGE = 100, 8

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class PassageAutomaton:
    """All passages of several token sequences in one automaton."""

    def __init__(self, templates: list[list[bytes]]):
        self.lengths = [len(t) for t in templates]
        self.next: list[dict] = [{}]
        self.link, self.longest = [-1], [0]
        for template in templates:
            last = 0
            for token in template:
                last = self._extend(last, token)
        # For every state and template, where the state's passages first end in the template.
        self.ends: list[dict[int, int]] = [{} for _ in self.next]
        for number, template in enumerate(templates):
            state = 0
            for at, token in enumerate(template):
                state = self.next[state][token]
                up = state
                while up > 0 and number not in self.ends[up]:
                    self.ends[up][number] = at + 1
                    up = self.link[up]

    def _new(self, longest: int, edges: dict, link: int) -> int:
        self.next.append(edges)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, token: bytes) -> int:
        """The state reached by ``token`` that ends right after the passages of ``state``."""
        target = self.next[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._new(self.longest[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: bytes) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new, state = self._new(self.longest[last] + 1, {}, 0), last
        while state >= 0 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, token)
        return new

    def passages(self, words: list[bytes], least: int = MIN_PASSAGE):
        """``(end, length, state)`` of every template passage in ``words`` that no neighbour word extends."""
        state = length = 0
        steps, link, longest = self.next, self.link, self.longest
        for at, word in enumerate(words):
            following = steps[state].get(word)
            if following is None:
                if length >= least:
                    yield at, length, state
                while state > 0 and word not in steps[state]:
                    state = link[state]
                    length = longest[state]
                following = steps[state].get(word, 0)
                if not following:
                    state = length = 0
                    continue
            state, length = following, length + 1
        if length >= least:
            yield len(words), length, state


def covered_spans(automaton: PassageAutomaton, words: list[bytes]) -> list[tuple[int, int, int, float]]:
    """``(template, first word, end word, share covered)`` for each chain of passages that covers enough of a template.

    A chain is left out if another one over at least half of it covers more words.
    """
    open_chains: dict[int, list] = {}
    found = []

    def close(number: int) -> None:
        start, end, _, covered = open_chains.pop(number)
        share = covered / automaton.lengths[number]
        if share >= MIN_COVERED or covered >= LONG_CHAIN:
            found.append((start, end, number, covered, min(share, 1.0)))

    for end, length, state in automaton.passages(words):
        for number, stop in automaton.ends[state].items():
            if length < MIN_LONG_PASSAGE and automaton.lengths[number] > LONG_TEMPLATE:
                continue
            chain = open_chains.get(number)
            if chain and (end - length - chain[1] > MOST_GAP or stop <= chain[2]):
                close(number)
                chain = None
            if chain:
                chain[3] += min(length, stop - chain[2])
                chain[1], chain[2] = end, stop
            else:
                open_chains[number] = [end - length, end, stop, length]
    for number in list(open_chains):
        close(number)
    found.sort()
    beaten = set()
    for at, (start, end, number, covered, _) in enumerate(found):
        for other in range(at + 1, len(found)):
            start_2, end_2, number_2, covered_2, _ = found[other]
            if start_2 >= end:
                break
            shared = min(end, end_2) - start_2
            if (covered, -number) < (covered_2, -number_2):
                if 2 * shared >= end - start:
                    beaten.add(at)
            elif 2 * shared >= end_2 - start_2:
                beaten.add(other)
    return [(number, start, end, share) for at, (start, end, number, _, share) in enumerate(found) if at not in beaten]


@lru_cache(1)
def _templates() -> tuple[list[str], PassageAutomaton]:
    """The label of every template, and the automaton of all."""
    folder = files("cartwheel.llm") / "licence_texts"
    texts = TEMPLATES + [(label, (folder / f"{name}.txt").read_text("utf-8")) for label, name in WHOLE_TEXTS]
    return [label for label, _ in texts], PassageAutomaton([_WORD.findall(text.encode().lower()) for _, text in texts])


def licence_spans(text: str | None) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score, spans`` of one text."""
    data = (text or "").encode().lower()
    words = _WORD.findall(data)
    places, base = [], set()
    for phrase, label, rare in PHRASES:
        phrase, rare = phrase.encode().split(), rare.encode()
        shift, at = phrase.index(rare), -1
        if rare in data:
            for _ in range(words.count(rare)):
                at = words.index(rare, at + 1)
                if at >= shift and words[at - shift:at - shift + len(phrase)] == phrase:
                    places.append(at - shift)
                    base.add(label)
    names, automaton = _templates()
    spans = covered_spans(automaton, words)
    labels = base | {names[number] for number, *_ in spans}
    score = 1.0 if base else max((share for *_, share in spans), default=0.0)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), score, [{"label": names[n], "start": s, "stop": e, "covered": c} for n, s, e, c in spans])


def _scan(batches):
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("covered", pa.float64())])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "licence_spans"]
    for batch in batches:
        rows = [licence_spans(text.as_py()) for text in batch.column(1)]
        columns = zip(*rows) if rows else [[] for _ in kinds]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                         ["doc_id", *names])


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence labels and places for each row of ``docs`` (``doc_id, text``; other columns are ignored).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are the exact
    phrases; ``labels``, ``score`` and ``licence_spans`` also have the templates.
    Words are counted from 0.  Null and empty texts have no words and no labels.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
               "labels string, score double, "
               "licence_spans array<struct<label: string, start: bigint, stop: bigint, covered: double>>")

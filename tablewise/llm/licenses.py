"""Find licence notices in documents.

All notices are indexed in one suffix automaton over words.  Reading a text
through it gives, at every word, the longest stretch that ends there and also
stands in some notice.  Long stretches of one notice that follow each other,
with small gaps where a name or year was filled in, form a span, and a span
that covers enough of its notice labels the document.  Fixed phrases that name
a licence are found on the same way.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from tablewise.llm.batches import letter_words, texts, with_batch_columns

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by which authors commonly put a text or program under a licence.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 "
              "International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation",
            "This work is licensed under the GNU General Public License, version 3"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", "Released under the MIT License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "reserved": ["All rights reserved"],
}
#: Words that a stretch needs to count, or the whole notice if that is shorter.
LEAST_WORDS = 3
#: Words between two stretches of one span.
MOST_GAP = 4
#: Share of a notice that a span must cover.
LEAST_COVERED = 0.8

ADDED = ("n_words bigint, phrases array<struct<start:int,label:string>>, "
         "notices array<struct<start:int,end:int,label:string,covered:double>>")


class NoticeIndex:
    """A suffix automaton of several word sequences.

    A state stands for stretches that end at the same places; ``length`` is its
    longest, and ``shorter`` leads to the state of the next shorter ending.
    ``ends`` lists every (notice, position) where its stretches end, and
    ``named`` the phrases that end its stretches.
    """

    def __init__(self, notices: dict[str, list[str]], phrases: dict[str, str]):
        texts_ = [(label, letter_words(t.encode())) for label, many in notices.items() for t in many]
        self.labels = [label for label, _ in texts_]
        self.sizes = [len(words) for _, words in texts_]
        self.phrases = [(letter_words(p.encode()), label) for p, label in phrases.items()]
        self.next: list[dict[bytes, int]] = [{}]
        self.length, self.shorter, self.ends = [0], [-1], [set()]
        whole = {}
        for i, words in enumerate([w for _, w in texts_] + [w for w, _ in self.phrases]):
            state = 0
            for at, word in enumerate(words, 1):
                state = self._extended(state, word)
                if i < len(texts_):
                    self.ends[state].add((i, at))
            whole[i - len(texts_)] = state
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            self.ends[self.shorter[state]] |= self.ends[state]
        self.named: list[list[int]] = [[] for _ in self.next]
        for state in by_length:
            self.named[state] = [i for i, s in whole.items() if i >= 0 and s == state] + self.named[self.shorter[state]]
        self.words = {w for step in self.next for w in step}

    def _state(self, length: int, step: dict[bytes, int]) -> int:
        self.next.append(step)
        self.length.append(length)
        self.shorter.append(0)
        self.ends.append(set())
        return len(self.next) - 1

    def _extended(self, last: int, word: bytes) -> int:
        """The state of everything read so far with ``word`` added."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = self._state(self.length[last] + 1, {}) if known is None else None
        at = last
        while new is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.shorter[at]
        if at < 0:
            return new
        found = self.next[at][word]
        if self.length[found] != self.length[at] + 1:
            # The longer endings of this state stop being equal to the shorter ones.
            part = self._state(self.length[at] + 1, dict(self.next[found]))
            self.shorter[part], self.shorter[found] = self.shorter[found], part
            while at >= 0 and self.next[at].get(word) == found:
                self.next[at][word] = part
                at = self.shorter[at]
            found = part
        if new is None:
            return found
        self.shorter[new] = found
        return new

    def stretches(self, words: list[bytes], start: int, end: int):
        """(position after the word, length, state) at every word of a run."""
        state = length = 0
        for i in range(start, end):
            while state and words[i] not in self.next[state]:
                state = self.shorter[state]
                length = self.length[state]
            if words[i] in self.next[state]:
                state, length = self.next[state][words[i]], length + 1
                yield i + 1, length, state

    def search(self, words: list[bytes]) -> tuple[list[dict], list[dict]]:
        """The phrases and the notice spans in a text."""
        phrases, spans = [], {}
        held = bytes(map(self.words.__contains__, words))
        for run in re.finditer(b"\x01{2,}", held):
            for at, length, state in self.stretches(words, *run.span()):
                for phrase, label in (self.phrases[i] for i in self.named[state]):
                    if len(phrase) <= length:
                        phrases.append({"start": at - len(phrase), "label": label})
                for text, end in self.ends[state] if length > 1 else ():
                    if length >= min(LEAST_WORDS, self.sizes[text]):
                        self._chain(spans.setdefault(text, []), at, min(length, end), end)
        found = [{"start": s[0], "end": s[1], "label": self.labels[text], "covered": s[3] / self.sizes[text]}
                 for text, chain in spans.items() for s in chain if s[3] >= LEAST_COVERED * self.sizes[text]]
        return sorted(phrases, key=lambda p: p["start"]), sorted(found, key=lambda s: (s["start"], s["label"]))

    @staticmethod
    def _chain(chain: list[list[int]], at: int, length: int, end: int) -> None:
        """Add a stretch that ends at ``at`` in the text and at ``end`` in the
        notice to the last span, or begin a new one.  A span is its start and
        end in the text, its end in the notice and the notice words covered."""
        last = chain[-1] if chain else None
        if last and end > last[2] and at - length - last[1] <= MOST_GAP:
            last[3] += min(length, end - last[2], at - last[1])
            last[1:3] = at, end
        elif not last or at > last[1]:
            chain.append([at - length, at, end, length])


def find_licenses(docs: DataFrame, text: str = "text", notices: dict[str, list[str]] | None = None,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` (each place of a fixed phrase and
    its label) and ``notices`` (spans of licence notices in word positions,
    with the share of the notice that they cover).  Words are letters, digits
    and non-ASCII characters with A-Z lower-cased; a null text has none."""
    notices, phrases = notices or NOTICES, phrases or PHRASES

    def start():
        index = NoticeIndex(notices, phrases)

        def run(batch: pa.RecordBatch):
            words = [letter_words(raw) for raw in texts(batch, text)]
            found = [index.search(w) for w in words]
            return [len(w) for w in words], [p for p, _ in found], [n for _, n in found]

        return run

    return with_batch_columns(docs, ADDED, start)

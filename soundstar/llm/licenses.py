"""Find license notices in text by an exact set-similarity join.

Every line of a document is a block of words, and so is every run of words over
line ends that is about as long as a template.  A block matches a template when
it holds at least ``threshold`` of the template's distinct words.  Words are
ordered by how many documents have them, rarest first.  A matching block must
hold a word of the template's short prefix in that order (prefix filter),
have enough distinct words (length filter), and have enough of them left after
the first shared word (position filter).  Blocks that pass are compared in full.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping, Sequence
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from soundstar.llm.decontaminate import FOLD, words_of

#: Phrases that name a license, and the labels they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Wording of common license notices by label.
TEMPLATES = {
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "apache": ["Licensed under the Apache License, Version 2.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it under the terms of the GNU General Public License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0"],
}


def document_frequency(docs: DataFrame, text: Column, words: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each of the given words; one row per word comes to the driver."""

    @pandas_udf("array<string>")
    def present(texts: pd.Series) -> pd.Series:
        return pd.Series([[w.decode() for w in words.intersection(words_of(t or b""))] for t in texts], dtype=object)

    counts = docs.select(F.explode(present(text.cast("binary"))).alias("word")).groupBy("word").count()
    return {row["word"].encode(): row["count"] for row in counts.collect()}


class TemplateIndex:
    """Templates as word lists in global order, with their prefixes and needed overlaps."""

    def __init__(self, templates: Mapping[str, Sequence[str]], frequency: Mapping[bytes, int], threshold: float):
        def order(word: bytes) -> tuple[int, bytes]:
            return frequency.get(word, 0), word

        self.order, self.by_prefix = order, {}
        self.entries, self.spans = [], []
        for label, texts in templates.items():
            for text in texts:
                words = sorted(set(words_of(text.encode())), key=order)
                need = ceil(threshold * len(words) - 1e-9)
                for word in words[:len(words) - need + 1]:
                    self.by_prefix.setdefault(word, []).append(len(self.entries))
                self.entries.append((label, words, need))
                # Room for other words among those of the notice, in the share that it may lack.
                self.spans.append(ceil(len(words_of(text.encode())) / threshold - 1e-9))
        self.vocabulary = {w for _, words, _ in self.entries for w in words}

    def match(self, block: set[bytes]) -> list[tuple[int, float]]:
        """(template, containment) of every template that the block's words meet."""
        hits = self.by_prefix.keys() & block
        if not hits:
            return []
        known = sorted(block & self.vocabulary, key=self.order)
        place = {w: k for k, w in enumerate(known)}
        found = []
        for k in {k for word in hits for k in self.by_prefix[word]}:
            _, words, need = self.entries[k]
            first = next(i for i, w in enumerate(words) if w in block)
            if len(known) < need or min(len(words) - first, len(known) - place[words[first]]) < need:
                continue
            if (shared := len(block.intersection(words))) >= need:
                found.append((k, shared / len(words)))
        return found

    def wrapped(self, k: int, lines: Sequence[Sequence[bytes]], alone: set[int]) -> list[tuple[int, float]]:
        """(line, containment) of template ``k`` in runs of words over line ends, outside the lines ``alone``.

        Of runs that overlap, the fullest counts; ``line`` is the one where it starts.
        """
        _, words, need = self.entries[k]
        known, inside, counts, found, at = set(words), deque(), Counter(), [], 0
        for line, own in enumerate(lines):
            if line in alone:
                inside.clear()
                counts.clear()
            for place, word in enumerate(own if line not in alone else (), at):
                if word not in known:
                    continue
                inside.append((place, line, word))
                counts[word] += 1
                while inside[0][0] <= place - self.spans[k] or counts[inside[0][2]] > 1:
                    counts[inside.popleft()[2]] -= 1
                if (shared := sum(n > 0 for n in counts.values())) < need:
                    continue
                run = (shared, inside[0][1], inside[0][0], place)
                if not found or run[2] > found[-1][3]:
                    found.append(run)
                elif shared > found[-1][0]:
                    found[-1] = run
            at += len(own)
        return [(line, shared / len(words)) for shared, line, _, _ in found]

    def blocks(self, lines: Sequence[Sequence[bytes]]) -> list[tuple[int, str, float]]:
        """(line, label, containment) of every line that meets a template, and of every notice wrapped over lines."""
        possible = self.match({word for own in lines for word in own})
        if not possible:
            return []
        found = [(line, k, c) for line, own in enumerate(lines) for k, c in self.match(set(own))]
        found += [(line, k, c) for k, _ in possible
                  for line, c in self.wrapped(k, lines, {line for line, other, _ in found if other == k})]
        return [(line, self.entries[k][0], c) for line, k, c in sorted(found)]


def license_notices(docs: DataFrame, out: str = "notices", text_col: str = "text",
                    templates: Mapping[str, Sequence[str]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
                    threshold: float = 0.8) -> DataFrame:
    """``docs`` with a struct column ``out``: n_words, places, base_labels, labels, blocks.

    ``places`` lists the word numbers, from 0, where a phrase starts, and
    ``base_labels`` the phrases' labels.  ``blocks`` lists (line, label,
    containment) for every line that meets a template and for every notice
    wrapped over lines, with its first line; ``labels`` adds their labels.  A null text has no words; repeated lines are reported each time.
    """
    text = F.col(text_col)
    vocabulary = {w for texts in templates.values() for t in texts for w in words_of(t.encode())}
    index_args = (dict(templates), document_frequency(docs, text, vocabulary), threshold)
    needles = {f" {phrase} ".encode(): label for phrase, label in phrases.items()}

    @pandas_udf("n_words bigint, places array<bigint>, base_labels array<string>, labels array<string>, "
                "blocks array<struct<line:bigint,label:string,containment:double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        index, rows = TemplateIndex(*index_args), []
        for raw in texts:
            lines = [content.translate(FOLD).split() for content in (raw or b"").split(b"\n")]
            words = [w for own in lines for w in own]
            blocks = [{"line": line, "label": label, "containment": c} for line, label, c in index.blocks(lines)]
            flat, places, base = b" " + b" ".join(words) + b" ", [], set()
            for needle, label in needles.items():
                at = flat.find(needle)
                while at >= 0:
                    places.append(flat.count(b" ", 0, at))
                    base.add(label)
                    at = flat.find(needle, at + 1)
            rows.append((len(words), sorted(places), sorted(base), sorted(base | {b["label"] for b in blocks}), blocks))
        return pd.DataFrame(rows, columns=["n_words", "places", "base_labels", "labels", "blocks"])

    return docs.withColumn(out, scan(text.cast("binary")))

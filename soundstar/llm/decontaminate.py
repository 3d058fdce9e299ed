"""Find benchmark passages in documents with one Aho-Corasick automaton.

Benchmark items are normalised to lower-case words and cut into windows of
consecutive words.  One automaton covers the windows of all items, so a document
is normalised the same way and scanned once, however many items there are.  Hits
are reported as word counts, item ids and character spans of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Letters that word codes are written with.
BASE = 64
HITS = "n_words bigint, n_hit bigint, item_ids array<bigint>, spans array<struct<start:bigint,end:bigint>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class Windows:
    """Windows of benchmark items and the automaton that finds them; every Python worker builds it once.

    Each benchmark word is written as a code of ``width`` letters, as the
    automaton is fast with few letters only.  It holds every item of fewer words than a
    window whole.  Of longer items it holds blocks of half a window, at such distances that
    every window contains one.  Only the windows around a found block are looked up.
    """

    def __init__(self, items: list[tuple[int, bytes]], window: int):
        words = sorted(set().union(*(words_of(text) for _, text in items)))
        self.window, self.block, self.width = window, (window + 1) // 2, 1
        while BASE ** self.width <= len(words):
            self.width += 1
        self.codes = {w: self.code(k) for k, w in enumerate(words, 1)}
        self.unknown = self.code(0)
        self.items: dict[str, list[int]] = {}
        self.keys: set[str] = set()
        self.automaton = None
        for item, text in sorted(items):
            line = [self.codes[w] for w in words_of(text)]
            if not line:
                continue
            for at in range(max(1, len(line) - window + 1)):
                key = "".join(line[at:at + window])
                if item not in (ids := self.items.setdefault(key, []))[-1:]:
                    ids.append(item)
            if len(line) < window:
                self.keys.add(key)
            else:
                self.keys.update("".join(line[at:at + self.block])
                                 for at in range(0, len(line) - self.block + 1, window - self.block + 1))

    def code(self, number: int) -> str:
        return "".join(chr(number // BASE ** k % BASE) for k in range(self.width))

    def found(self, line: str) -> dict[int, set[str]]:
        """The windows that occur in a coded text, by the number of their first word."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for key in self.keys:
                self.automaton.add_word(key, len(key))
            self.automaton.make_automaton()
        places, width = defaultdict(set), self.width
        for last, size in self.automaton.iter(line):
            first, shifted = divmod(last + 1 - size, width)
            if shifted:  # the end of one word's code and the start of the next
                continue
            if (key := line[first * width:last + 1]) in self.items:
                places[first].add(key)
            if size == self.block * width:
                for at in range(max(0, first + self.block - self.window), first + 1):
                    if (key := line[at * width:(at + self.window) * width]) in self.items:
                        places[at].add(key)
        return places

    def scan(self, text: bytes) -> tuple[int, list[list[int]], list[int]]:
        """Number of words, the hit words as sorted disjoint runs (first, stop), and the items found."""
        words = words_of(text)
        if not words or not self.items:
            return len(words), [], []
        places = self.found("".join(map(self.codes.get, words, repeat(self.unknown))))
        runs: list[list[int]] = []
        for first in sorted(places):
            stop = first + max(map(len, places[first])) // self.width
            if runs and first <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], stop)
            else:
                runs.append([first, stop])
        return len(words), runs, sorted({item for keys in places.values() for key in keys for item in self.items[key]})


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, out: str = "hits", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                            max_bytes: int = 16_000_000) -> DataFrame:
    """``docs`` with a struct column ``out``: n_words, n_hit, item_ids and spans.

    A hit word lies in any occurrence of a window of ``window`` consecutive
    item words; an item of fewer words is one window.  ``spans`` gives the
    runs of hit words as start and end characters of the original text.  Null
    texts have no words; items without id or text are left out, and an
    empty benchmark hits nothing.

    Every Python worker holds the windows, about 50 bytes for each byte of the
    benchmark's texts.  Texts of more than ``max_bytes`` therefore raise a ValueError
    before anything is scanned; raise the bound where workers have the memory.
    """
    items = (benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
             .dropna().distinct())
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > max_bytes:
        raise ValueError(f"The benchmark has {size} bytes of text, more than max_bytes={max_bytes}")
    shared = docs.sparkSession.sparkContext.broadcast(
        Windows([(row["item"], bytes(row["text"])) for row in items.collect()], window))

    @pandas_udf(HITS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for raw in texts:
            n, runs, found = shared.value.scan(raw or b"")
            spans = []
            if runs:  # map word positions to the original text
                at = [m.span() for m in WORD.finditer(raw.decode("utf-8", "replace"))]
                spans = [{"start": at[a][0], "end": at[b - 1][1]} for a, b in runs]
            rows.append((n, sum(b - a for a, b in runs), found, spans))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids", "spans"])

    return docs.withColumn(out, scan(F.col(text_col).cast("binary")))

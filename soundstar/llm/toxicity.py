"""Score texts for insults with a string-kernel support vector machine.

Words are compared by the gap-weighted subsequence kernel: two words are alike
when they share many short subsequences of letters, and gaps only lower the
weight.  An insult with inserted or dropped characters therefore stays close to
the plain one.  Landmark words, chosen from labelled texts, stand
for the whole kernel (Nystroem method): a text is described by its closest word
to each landmark, and a linear SVM over these values, scaled by a logistic
curve, gives the score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from soundstar.llm.storage import materialized

REJECT = 0.7
#: Weight of each letter that a subsequence spans, gaps included, and the most letters it may span.
DECAY, SPAN = 0.9, 7
LONGEST = 24
#: Kernel values up to FLOOR count as no likeness, those from FULL on as the landmark itself.
FLOOR, FULL = 0.55, 0.7
FOLD = bytes(range(256)).lower()
MARKS = string.punctuation.encode()
REMEMBERED = 300_000
#: Codes 1 to 26 for letters, 27 for digits, and four for all other bytes.
LETTERS = np.array([0] + [b - 96 if chr(b) in string.ascii_lowercase else 27 if chr(b) in string.digits else 28 + b % 4
                          for b in range(1, 256)], np.int32)


def words_of(text: bytes | None) -> set[bytes]:
    """The distinct words of a text, in lower case and without ASCII punctuation.

    Letters that stand alone are also joined to one word, so "i d i o t" is
    found.  Longer words than ``LONGEST`` bytes are cut into overlapping parts.
    """
    tokens = (text or b"").translate(FOLD, MARKS).split()
    words = set(tokens)
    if any(len(w) == 1 for w in words):
        words.update(b"".join(t if len(t) == 1 else b" " for t in tokens).split())
    for word in [w for w in words if len(w) > LONGEST]:
        words.discard(word)
        words.update(word[at:at + LONGEST] for at in range(0, len(word) - LONGEST // 2, LONGEST // 2))
    return words


def letter_codes(words: list[bytes]) -> np.ndarray:
    """Words as rows of five-bit letter codes, filled up with zeros."""
    width = max(SPAN, *map(len, words))
    return LETTERS[np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)].reshape(-1, width)


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every three letters within ``SPAN`` of each word, as codes (0 past its end), and their weights by column."""
    s, found, weights = letter_codes(words), [], []
    for last in range(2, SPAN):
        for middle in range(1, last):
            stop = s.shape[1] - last
            third = s[:, last:]
            found.append(np.where(third > 0, s[:, :stop] << 10 | s[:, middle:middle + stop] << 5 | third, 0))
            weights += [DECAY ** (last + 1)] * stop
    return np.concatenate(found, 1), np.array(weights, np.float32)


def norms(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Square root of each word's kernel with itself."""
    order = np.argsort(found, 1)
    found, weights = np.take_along_axis(found, order, 1), np.where(found > 0, weights, 0)
    sums = np.cumsum(np.take_along_axis(weights, order, 1), 1)
    ends = np.c_[found[:, 1:] != found[:, :-1], np.ones(len(found), bool)]
    before = np.maximum.accumulate(np.c_[np.zeros(len(found)), np.where(ends, sums, 0)[:, :-1]], 1)
    return np.sqrt((np.where(ends, sums - before, 0) ** 2).sum(1))


def landmark_table(landmarks: list[bytes]) -> np.ndarray:
    """Normalised weight of every subsequence (rows) in each landmark (columns)."""
    found, weights = subsequences(landmarks)
    table = np.zeros((1 << 15, len(landmarks)), np.float32)
    np.add.at(table, (found, np.arange(len(landmarks))[:, None]), weights)
    table[0] = 0
    table /= np.maximum(norms(found, weights), 1e-9)
    return table


def likeness(words: list[bytes], table: np.ndarray, block: int = 2048) -> np.ndarray:
    """Normalised kernel, 0 to 1, of words (rows) with the landmarks of a table (columns)."""
    out = np.zeros((len(words), table.shape[1]), np.float32)
    by_length = sorted(range(len(words)), key=lambda k: len(words[k]))
    highest = table.max(1, initial=0)
    for at in range(0, len(words), block):
        rows = np.array(by_length[at:at + block])
        found, weights = subsequences([words[k] for k in rows])
        # Repeated subsequences only add to a norm, and no landmark has more than the
        # highest weight of each subsequence: these two bounds settle most words.
        least = np.sqrt((found > 0) @ weights ** 2)
        near = np.flatnonzero(highest[found] @ weights > FLOOR * least)
        rows, found, least = rows[near], found[near], least[near]
        raw = np.zeros((len(rows), table.shape[1]), np.float32)
        for column, weight in zip(found.T, weights):
            raw += weight * table[column]
        close = np.flatnonzero(raw.max(1, initial=0) > FLOOR * least)
        if len(close):
            out[rows[close]] = raw[close] / norms(found[close], weights)[:, None]
    return out


class WordTable:
    """What a task knows about the words it met: those like a landmark, and those like none."""

    def __init__(self, landmarks: list[bytes]):
        self.table, self.like, self.unlike = landmark_table(landmarks), {}, set()

    def features(self, texts: pd.Series) -> np.ndarray:
        """Likeness of a text's closest word to each landmark, and to any: 0 at ``FLOOR``, 1 from ``FULL`` on."""
        out = np.full((len(texts), self.table.shape[1]), FLOOR, np.float32)
        for at in range(0, len(texts), 200):
            if len(self.like) + len(self.unlike) > REMEMBERED:
                self.like, self.unlike = {}, set()
            rows = [words_of(t) - self.unlike for t in texts.iloc[at:at + 200]]
            if new := sorted(set().union(*rows) - self.like.keys()):
                values = likeness(new, self.table)
                close = (values > FLOOR).any(1)
                self.like.update((w, v) for w, v, c in zip(new, values, close) if c)
                self.unlike.update(w for w, c in zip(new, close) if not c)
            for k, row in enumerate(rows, at):
                if found := [self.like[w] for w in row if w in self.like]:
                    out[k] = np.maximum(out[k], np.max(found, 0))
        near = np.minimum((out - FLOOR) / (FULL - FLOOR), 1)
        return np.c_[near, near.max(1)]


@dataclass
class ToxicityModel:
    """Landmarks, the weights of their likeness values, and the logistic scale."""

    landmarks: list[bytes]
    weights: np.ndarray
    bias: float
    base: float

    def score(self, text: Column) -> Column:
        """Score from 0 to 1; a null or empty text has no insults and gets the score of such texts."""
        landmarks, weights, bias, base = self.landmarks, self.weights, self.bias, self.base

        @pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = WordTable(landmarks) if landmarks else None
            for texts in batches:
                if known is None:
                    yield pd.Series([base] * len(texts), dtype="float64")
                else:
                    yield pd.Series(1 / (1 + np.exp(-known.features(texts).astype(np.float64) @ weights - bias)))

        return toxicity(text.cast("binary"))


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 1e-3, rounds: int = 10_000) -> tuple[np.ndarray, float]:
    """Linear SVM by sub-gradient descent on the mean hinge loss; classes weigh the same."""
    w, b, mean_w, mean_b = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1]), 0.0
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    for k in range(rounds):
        active = weight * y * (y * (x @ w + b) < 1)
        step = 2 / np.sqrt(k + 1)
        w, b = w - step * (cost * w - active @ x), b + step * active.sum()
        if k >= rounds // 2:
            mean_w, mean_b = mean_w + w, mean_b + b
    return mean_w / (rounds - rounds // 2), mean_b / (rounds - rounds // 2)


def fit_scale(margin: np.ndarray, y: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities."""
    x, theta = np.c_[margin, np.ones(len(margin))], np.zeros(2)
    target = np.where(y > 0, 1 - 1 / ((y > 0).sum() + 2), 1 / ((y < 0).sum() + 2))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hess = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta -= np.linalg.solve(hess, x.T @ (p - target) + 1e-3 * theta)
    return theta[0], theta[1]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_texts: int = 20_000, min_texts: int = 5,
          by_chance: float = 0.01) -> ToxicityModel:
    """Train on the texts of at most ``max_texts`` labels (1 toxic, 0 not), chosen by a hash of the id.

    Landmarks are all words that toxic texts have over four times as often as others,
    each in ``min_texts`` toxic texts or more, and in more of them than chance gives
    to any of the words, so a rare insult counts once enough texts hold it.  Most
    texts with a word like it, a share of ``REJECT`` at least, must be toxic too.  Rows with a null id or label are left out.  With labels of
    one class only, or no such words, every text gets the toxic share as its score.
    """
    @pandas_udf("array<binary>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([[w for w in words_of(t) if len(w) > 2] for t in texts], dtype=object)

    chosen_ids = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
                  .select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
                  .orderBy(F.xxhash64("id"), "id", "toxic").limit(max_texts))
    # At most max_texts ids: the texts stay where they are.
    sample = materialized(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
        .join(F.broadcast(chosen_ids), "id").select("text", "toxic"), "labelled-texts")
    n_toxic, n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if n_toxic in (0, n):
        return ToxicityModel([], np.zeros(0), 0.0, n_toxic / max(1, n))
    share = F.sum("toxic") / n_toxic - 4 * F.sum(1 - F.col("toxic")) / (n - n_toxic)
    words = materialized(
        sample.select("toxic", F.explode(distinct_words("text")).alias("word")).groupBy("word")
        .agg(share.alias("share"), F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= min_texts), "labelled-words")
    # Chernoff bound: the chance of so many toxic texts is at most exp(-surprise) for a word unrelated to the labels.
    both = F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") * F.log(F.col("toxic") / both / F.lit(n_toxic / n))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / both / F.lit(1 - n_toxic / n))).otherwise(0))
    telling = (F.col("toxic") >= min_texts) & (F.col("share") > 0) & (surprise > float(np.log(max(1, words.count()) / by_chance)))
    candidates = [bytes(row["word"]) for row in words.where(telling).orderBy(F.desc("share"), "word").collect()]

    @pandas_udf("array<int>")
    def resembled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordTable(candidates)
        for texts in batches:
            yield pd.Series([np.flatnonzero(x) for x in known.features(texts)[:, :-1] > 0.5], dtype=object)

    # A landmark stands for all words like it, so texts that hold any of these must be toxic often enough to be rejected.
    sure = (sample.select("toxic", F.explode(resembled("text")).alias("k")).groupBy("k").agg(F.avg("toxic").alias("share"))
            .where(F.col("share") >= REJECT).orderBy("k").collect()) if candidates else []
    chosen = [candidates[row["k"]] for row in sure]
    if not chosen:
        return ToxicityModel([], np.zeros(0), 0.0, n_toxic / n)

    @pandas_udf("array<float>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordTable(chosen)
        for texts in batches:
            yield pd.Series(list(known.features(texts)), dtype=object)

    rows = sample.select("toxic", features("text").alias("x")).toPandas()
    raw, y = np.stack(rows["x"]).astype(np.float64), np.where(rows["toxic"] > 0, 1, -1)
    values, vectors = np.linalg.eigh(likeness(chosen, landmark_table(chosen)).astype(np.float64))
    whiten = np.eye(len(chosen) + 1)
    whiten[:-1, :-1] = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
    w, b = fit_svm(raw @ whiten, y)
    slope, offset = fit_scale(raw @ whiten @ w + b, y)
    return ToxicityModel(chosen, slope * whiten @ w, float(slope * b + offset), n_toxic / n)

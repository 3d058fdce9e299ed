"""Byte-level BPE encoding and decoding with a local rank file.

The vocabulary is a text file of base64 tokens and ranks, read by the
tiktoken library's encoder.  Long texts are cut where the split pattern
always ends one match and starts the next, so memory stays bounded and the
ids equal those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf

#: How the rank files split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Places where no match of the split pattern can span: before a single space
#: between printable characters, and between a letter and a digit.
SAFE_CUT = re.compile(r"(?<=[!-~])(?= [!-~])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
PIECE = 1 << 16
MAX_RANK_BYTES = 64 << 20


def pieces(text: str, size: int = PIECE) -> list[str]:
    """``text`` cut at the first safe place after every ``size`` characters."""
    out, at = [], 0
    while len(text) - at > size and (cut := SAFE_CUT.search(text, at + size)):
        out.append(text[at:cut.start()])
        at = cut.start()
    return [*out, text[at:]]


class RankFile:
    """A rank file's bytes; every Python worker builds the encoder once."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        if os.path.getsize(path) > MAX_RANK_BYTES:
            raise ValueError(f"{path}: a rank file has at most {MAX_RANK_BYTES} bytes")
        with open(path, "rb") as file:
            self.data, self.pattern = file.read(), pattern

    @cached_property
    def encoder(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.data.splitlines())}
        return tiktoken.Encoding("rank_file", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        parts = [np.array(self.encoder.encode_ordinary(part), np.int32) for part in pieces(text)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.encoder.decode_bytes(ids[at:at + PIECE].tolist()) for at in range(0, len(ids), PIECE))


class BytePairCodec:
    """Column functions that encode texts to token ids and decode ids to bytes."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        self.shared = spark.sparkContext.broadcast(RankFile(path, pattern))

    def encode(self, text: Column) -> Column:
        """Token ids of whole texts, without special tokens; none for a null or empty text."""
        shared = self.shared

        @pandas_udf("array<int>")
        def bpe_encode(texts: pd.Series) -> pd.Series:
            return pd.Series([shared.value.encode(t or "") for t in texts], dtype=object)

        return bpe_encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; bytes of cut characters stay as they are.  Null gives no bytes."""
        shared = self.shared

        @pandas_udf("binary")
        def bpe_decode(rows: pd.Series) -> pd.Series:
            return pd.Series([b"" if r is None else shared.value.decode(r) for r in rows], dtype=object)

        return bpe_decode(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` as ``encode`` gives them and the bytes ``decoded`` from them, by one worker.

        The ids don't return to Python to be decoded, so no second worker is held for a text.
        """
        shared = self.shared

        @pandas_udf("ids array<int>, decoded binary")
        def bpe_round_trip(texts: pd.Series) -> pd.DataFrame:
            ids = [shared.value.encode(t or "") for t in texts]
            return pd.DataFrame({"ids": ids, "decoded": map(shared.value.decode, ids)})

        return bpe_round_trip(text)

"""Prepare the documents for training: filter, de-duplicate, clean and tokenise them.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages but
the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundstar.llm import queries
from soundstar.llm.storage import materialized
from soundstar.sources.tables import read_table

STAGES = [
    ("toxicity", queries.drop_toxic),
    ("near_duplicates", queries.drop_near_duplicates),
    ("decontamination", queries.drop_benchmark_leaks),
    ("secrets", queries.mask_secrets),
    ("tokens", queries.encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), name)
    return docs

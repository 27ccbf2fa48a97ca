"""Prepares a folder's documents for language-model training, stage by stage.

Run it on a cluster with ``spark.checkpoint.dir`` set to a shared folder::

    from corpus_pipeline import run
    run(spark, "hdfs:///corpus/tables").write.parquet("hdfs:///corpus/tokens")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airstats.llm import jobs
from airstats.llm.shared import load
from airstats.sources.workspace import fresh_folder

#: Name and function of each stage, called with (spark, documents, tables_dir).
STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("recurring lines", jobs.drop_recurring_lines),
    ("near duplicates", jobs.drop_near_duplicates),
    ("benchmark leaks", jobs.drop_benchmark_leaks),
    ("encoding", jobs.encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of the documents that pass every stage.

    Each stage's result is written to the session's checkpoint folder and read
    again, so a lost executor never costs more than a stage.
    """
    documents = load(spark, tables_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(i))
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents

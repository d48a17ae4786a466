"""Prepares a training corpus: five stages from raw documents to token ids.

Each stage is a function (spark, docs, folder of tables) -> DataFrame.  ``run`` writes what a
stage keeps and reads it back as the next one's input, so a lost executor never costs more
than the stage at hand.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.bpe import encode_documents
from quarry.llm.decontamination import cut_benchmark_text
from quarry.llm.near_duplicates import keep_one_of_each_group
from quarry.llm.quality_rules import keep_good_documents
from quarry.llm.secrets import redact_secrets
from quarry.session import stored
from quarry.sources.tables import read_table

STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_text),
    ("secret redaction", redact_secrets),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

"""Prepare the ``documents`` table for training, stage by stage.

Junk goes first, then all but one of each group of near duplicates, then documents
that contain benchmark items; personal data is redacted in what remains, and the
texts are packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import decontamination, neardup, packing, personal_data, quality
from logweave.llm.common import corpus_session, stored
from logweave.session import table_path

STAGES = [
    ("quality", quality.quality_stage),
    ("near-duplicates", neardup.near_duplicate_stage),
    ("decontamination", decontamination.decontamination_stage),
    ("redaction", personal_data.redaction_stage),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to what the stage before it kept."""
    corpus_session(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

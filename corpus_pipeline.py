"""From raw documents to packed training sequences.

Toxic documents go, lines that many sites share are cut, one document of
each near-duplicate group stays, documents that hold benchmark items go,
and what is left is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibble.llm import queries
from kibble.llm.tables import stored
from kibble.sources.storage import read_input

#: (name, function of (spark, docs, data_dir)) in order; each works on what the one before returned.
STAGES = [
    ("toxicity", queries.keep_clean),
    ("line_dedup", queries.cut_shared_lines),
    ("near_duplicates", queries.keep_one_of_each),
    ("decontamination", queries.keep_unleaked),
    ("packing", queries.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is stored before the next reads it."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

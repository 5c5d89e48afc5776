"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents that its predecessor kept and the
folder of tables.  :func:`run` writes what each stage returns as Parquet under the shared
checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcut.llm.jaccard_join import drop_near_duplicates
from starcut.llm.language_id import drop_unknown_languages
from starcut.llm.packing import pack_corpus
from starcut.llm.personal_data import mask_documents
from starcut.llm.quality import drop_low_quality
from starcut.session import materialize

STAGES = [
    ("languages", drop_unknown_languages),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_documents),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs

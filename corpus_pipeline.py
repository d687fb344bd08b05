"""Pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from carequorum.llm import stages
from carequorum.llm.tables import read_corpus_table
from carequorum.sources.storage import materialize, release

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("pii", stages.mask_personal_data),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in a data directory and return the packed chunks.

    Each stage's output is materialized as Parquet in the checkpoint directory, so executor loss
    does not recompute earlier stages. At most two copies of the corpus exist there at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs

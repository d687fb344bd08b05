"""Pipeline stages. Each takes the previous stage's output and the data directory.

All stages except ``pack`` preserve the input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, length, max_by, struct

from carequorum.llm import decontamination, jobs, packing, pii, simhash
from carequorum.llm.tables import read_corpus_table
from carequorum.operators.joins import lookup_join
from carequorum.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows flagged by the toxicity model trained on ``data_dir``. Only ``text`` is scored."""
    return docs.filter(
        jobs.train_toxicity_model(spark, data_dir).score("text") < jobs.THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest ``doc_id``.

    Null, empty and blank texts form one group. Rows with a null id are dropped because downstream
    stages cannot reference them. Rows that share an id are treated as one document, and the row
    whose text sorts last is kept.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicates = materialize(
        simhash.find_near_duplicate_groups(docs)
        .groupBy("doc_id")
        .agg(bool_or(col("doc_id") == col("component_id")).alias("stays"), count("*"))
        .toDF("doc_id", "stays", "rows")
        .filter(~col("stays") | (col("rows") > 1))
    )
    unique_docs = lookup_join(docs, duplicates.select("doc_id"), ["doc_id"], "anti").to(
        docs.schema
    )
    ids_to_deduplicate = duplicates.filter("stays").select("doc_id")
    if ids_to_deduplicate.isEmpty():
        return unique_docs
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    deduplicated = (
        lookup_join(docs, ids_to_deduplicate, ["doc_id"], "semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows whose id is null or belongs to a document that overlaps the benchmark table."""
    docs = docs.filter(col("doc_id").isNotNull())
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contaminated = decontamination.find_contaminated_documents(docs, benchmark).select(
        "doc_id"
    )
    return lookup_join(docs, contaminated, ["doc_id"], "anti").to(docs.schema)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII in ``text`` and recompute ``n_chars`` if present. Null text stays null."""
    masked = docs.withColumn("text", pii.masked("text"))
    n_chars = coalesce(length("text").cast("long"), "n_chars")
    return (
        masked.withColumn("n_chars", n_chars) if "n_chars" in docs.columns else masked
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the pieces with their token ``ids``.

    Null text is treated as empty. Use ``packing.assemble_sequences`` to build padded sequences.
    """
    packed_pieces = packing.pack_pieces(jobs.tokenize_with_checksums(docs))
    return packed_pieces.select(*packed_pieces.drop("ids").columns, "ids")

"""Job entry points that run each corpus operator on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from carequorum.llm import decontamination, extraction, packing, pii, sharding, simhash
from carequorum.llm.batches import sanitize_text
from carequorum.llm.neighbours import build_index
from carequorum.llm.quality import fit_quality_model
from carequorum.llm.tables import read_corpus_table, resolve_tokenizer_path
from carequorum.llm.token_counts import UnigramVocabulary, count_tokens
from carequorum.llm.toxicity import ToxicityModel, fit_toxicity_model
from carequorum.llm.training import in_fold

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
THRESHOLD = 0.5


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the k nearest embeddings by cosine similarity for ids divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), k
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = in_fold("doc_id", 3, 1)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _verdicts(docs, is_holdout, model.score("text"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Count the unigram tokens of every document."""
    vocabulary = UnigramVocabulary.load(
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's PII spans, with counts and a SHA-256 digest of the unobfuscated ones."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(
            F.filter(unobfuscated_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])
    return pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        sha2(serialize_spans(unobfuscated_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    return decontamination.flag_contaminated(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    pieces = tokenize_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(pieces.drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _verdicts(
        docs,
        _is_toxicity_holdout(),
        train_toxicity_model(spark, data_dir).score("text"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign all documents to shards whose row counts differ by at most one."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, shards).select(
        "doc_id",
        (octet_length(sanitize_text("text")).cast("long") + 1).alias("size"),
        crc32(sanitize_text("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Split ``docs`` into pieces with the production tokenizer and checksum each piece's token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(docs, tokenizer_path, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _is_toxicity_holdout() -> Column:
    return in_fold("doc_id", 5, 0)


def _verdicts(docs: DataFrame, is_holdout: Column, score: Column) -> DataFrame:
    scored_docs = docs.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

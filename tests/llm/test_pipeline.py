"""The toxic text, addresses and benchmark items in these tests are synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from carequorum.llm import jobs
from carequorum.llm.tables import resolve_tokenizer_path
from carequorum.sources.storage import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import before_each_write, create_df, find_unscalable_operators

BENCHMARK_TEXT = generate_text("item", 30)
CLEAN_DOCS = [(n, generate_text(n, 80)) for n in range(100)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 80)} you zorkface idiot") for n in range(100, 130)
]
ORIGINAL_DOC = (200, generate_text("original", 3000))
DUPLICATE_DOCS = [(201, ORIGINAL_DOC[1]), (202, f"{ORIGINAL_DOC[1]} more")]
CONTAMINATED_DOC = (300, f"{generate_text(300, 50)} {BENCHMARK_TEXT}")
PII_DOC = (400, "Write to jo [at] example [dot] org or call +1 555 010 0199.")
MASKED_TEXT = "Write to [EMAIL] or call [PHONE]."
INPUT_DOCS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    ORIGINAL_DOC,
    *DUPLICATE_DOCS,
    CONTAMINATED_DOC,
    PII_DOC,
    *EDGE_CASE_DOCUMENTS,
]


def write_input_dir(spark, data_dir, rows):
    null_string = lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("long"),
    }
    labels = [(n, 1, int(n >= 100)) for n, _ in rows[:120]]
    tables = {
        "documents": create_documents_df(spark, rows).withColumns(metadata_columns),
        "labels": create_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, BENCHMARK_TEXT)] if rows else []
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_input_dir(spark, tmp_path, INPUT_DOCS)
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids, unscalable_ops = [], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        with before_each_write(
            lambda df: unscalable_ops.extend(find_unscalable_operators(df))
        ):
            previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes and not unscalable_ops
        dropped_ids.append(
            {r.doc_id for r in previous_df.collect()}
            - {r.doc_id for r in docs_df.collect()}
        )
    assert dropped_ids == [
        set(range(100, 130)),
        {201, 202, -1, -2, 2**63 - 1, None},
        {300},
        set(),
    ]
    rows = docs_df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    assert all(
        row.text == {**dict(INPUT_DOCS), 400: MASKED_TEXT}[row.doc_id] for row in rows
    )
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[2:])
def test_downstream_stages_handle_edge_case_rows(spark, tmp_path, name, stage):
    data_dir = write_input_dir(spark, tmp_path, INPUT_DOCS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "nvl(doc_id, -1) < 0"
    )
    assert {row.doc_id for row in stage(spark, docs_df, data_dir).collect()} >= set(
        range(-8, 0)
    )


def test_pipeline_packs_cleaned_texts_end_to_end(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        ORIGINAL_DOC,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        PII_DOC,
    ]
    pieces_df = corpus_pipeline.run(spark, write_input_dir(spark, tmp_path, rows))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    expected_docs = [*CLEAN_DOCS, ORIGINAL_DOC, (400, MASKED_TEXT)]
    token_ids_by_doc = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {
        n: tokenizer.decode(tokens[:-1]) for n, tokens in token_ids_by_doc.items()
    } == dict(expected_docs)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_dir(spark, tmp_path, [])).collect() == []
    )

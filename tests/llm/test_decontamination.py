import random
from importlib import resources
from itertools import combinations

import duckdb
import pytest

from carequorum.llm import jobs
from carequorum.llm.decontamination import (
    MAX_SEED_OCCURRENCES,
    OverlapRule,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    before_each_write,
    create_df,
    get_physical_plan,
    properties,
    to_sorted_rows,
    find_unscalable_operators,
)

BENCHMARK_WORDS = [f"w{n}" for n in range(30)]


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


def run_reference_sql(docs_df, benchmark_df):
    sql_path = resources.files("carequorum.llm") / "sql" / "benchmark_contamination.sql"
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        connection.register(
            "benchmark", benchmark_df.select("item_id", "text").toArrow()
        )
        return connection.sql(sql_path.read_text("utf-8")).to_arrow_table()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(masks=("11111",))


def test_tolerates_three_substitutions_but_not_four(spark, either_plan):
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    passages = (
        [("x" if i in c else word) for i, word in enumerate(BENCHMARK_WORDS[5:18])]
        for c in substitutions
    )
    docs_df = create_documents_df(
        spark, [(n, f"So: {', '.join(p).upper()}!") for n, p in enumerate(passages)]
    )
    overlaps_df = find_overlaps(
        docs_df, create_benchmark_df(spark, [(7, " ".join(BENCHMARK_WORDS))])
    )
    assert to_sorted_rows(overlaps_df) == [
        (n, 7, -4, 10, 30) for n, c in enumerate(substitutions) if len(c) == 3
    ]


@pytest.mark.parametrize("places", [0, MAX_SEED_OCCURRENCES.default])
def test_handles_edge_case_documents_and_benchmark_items(spark, either_plan, places):
    full_text = " ".join(BENCHMARK_WORDS)
    short_text = "a b c d e f g"
    items = [
        (2, full_text),
        (1, full_text),
        (1, full_text),
        (3, short_text),
        (4, "a b c"),
        (5, None),
        (6, ""),
    ]
    test_docs = [
        *[(1, f"{generate_text(1, 20_000)} {full_text} {short_text} {full_text}")] * 2,
        (2, " ".join(BENCHMARK_WORDS[20:])),
        (3, " ".join(BENCHMARK_WORDS[21:]) + " a b c d e f x"),
        (4, "v " * 15),
        (None, full_text),
    ]
    benchmark_df = create_benchmark_df(spark, [*items, (None, "v " * 12)])
    with properties(spark, {MAX_SEED_OCCURRENCES.key: places}):
        flags = to_sorted_rows(
            flag_contaminated(
                create_documents_df(spark, test_docs + EDGE_CASE_DOCUMENTS),
                benchmark_df,
            )
        )
    assert len(flags) == len(test_docs + EDGE_CASE_DOCUMENTS)
    assert [row for row in flags if row[1:] != (False, None, 0)] == [
        *[(1, True, 1, 30 + 7 + 30)] * 2,
        (2, True, 1, 10),
        (4, True, None, 15),
    ]


@pytest.mark.parametrize("places", [0, 3, 1000])
def test_finds_all_overlaps_when_items_share_templates(spark, places):
    rng = random.Random(0)
    items = [
        [
            *generate_text(n, n % 7).split(),
            *BENCHMARK_WORDS[: rng.choice([6, 8, 9, 16])],
            *generate_text(-n, n % 5).split(),
        ]
        for n in range(40)
    ]

    def add_noise(words):
        return " ".join("x" if rng.random() < 0.2 else word for word in words)

    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, n % 3)} {add_noise(items[n % 40])}")
            for n in range(400)
        ],
    )
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    unscalable_ops = []
    with properties(spark, {MAX_SEED_OCCURRENCES.key: places}):
        with before_each_write(
            lambda df: unscalable_ops.extend(find_unscalable_operators(df))
        ):
            flags_df = flag_contaminated(docs_df, benchmark_df)
    expected = run_reference_sql(docs_df, benchmark_df)
    assert 100 < sum(expected["contaminated"].to_pylist()) < 350 and not unscalable_ops
    assert_same_table(flags_df, expected)


def test_empty_inputs_produce_no_overlaps(spark):
    rows = [(1, " ".join(BENCHMARK_WORDS))]
    assert (
        flag_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    flags_df = flag_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark, [])
    )
    assert to_sorted_rows(flags_df) == [(1, False, None, 0)]


def test_job_matches_reference_sql_without_python_udfs(spark, small_data):
    plans = []
    with before_each_write(lambda df: plans.append(get_physical_plan(df))):
        flags_df = jobs.benchmark_contamination(spark, small_data)
    tables = (
        spark.read.parquet(f"{small_data}/{t}.parquet")
        for t in ("documents", "benchmark")
    )
    expected = run_reference_sql(*tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(flags_df, expected)
    for plan in [*plans, get_physical_plan(flags_df)]:
        assert not any(
            keyword in plan for keyword in ("Python", "Pandas", "Arrow", "RDD")
        )

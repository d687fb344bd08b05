"""Synthetic documents for testing the corpus operators."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "ticket",
    "fingerprint",
    "component_id",
    "words",
    "seed",
    "at",
    "row",
    "rows",
    "group",
    "place",
    "start",
    "length",
    "spans",
    "shard",
    "slot",
    "host",
    "code",
    "_salt0",
)


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = []
    while len(words) < num_words:
        sentence = [
            _make_word(rng.randrange(vocab_size)) for _ in range(rng.randint(4, 12))
        ]
        words += [sentence[0].title(), *sentence[1:-1], f"{sentence[-1]}."]
    return " ".join(words[:num_words])


def _make_word(word_id: int) -> str:
    return "q" + "".join(
        string.ascii_lowercase[word_id // 26**power % 26] for power in range(3)
    )


# Nulls, blanks, unusual whitespace, a very long text, a duplicate row and a duplicate text.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "x"),
    (-5, "İß  \xa0 a  b\n\n\n c's 漢字\u3000 \U0001f600\x00 <s> <|endoftext|> end  "),
    (-6, generate_text("long", 70_000)),
    (-7, "y" * 5000),
    (-8, "The very same row."),
    (-8, "The very same row."),
    (2**63 - 1, "The very same row."),
    (None, "A row without an id."),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("unrelated") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).coalesce(2)
    )

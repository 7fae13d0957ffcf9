"""Builders for small test corpora. All texts in these tests are synthetic, including personal data."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.sources.tables import table_path
from tests.building import make_arrow_table, make_df
from tests.llm.brute_force import Texts

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    *[None, "", " \t\n\x0b\x0c\r", "one", "two words", "!!! ???"],
    *["a\xa0b\N{LINE SEPARATOR}c\x1cd\x00e", "İß 地震 🌍", "\n\nx\n"],
]

SYLLABLES = {
    "north": "kra tor vek sku br",
    "south": "la mi ñe lu a",
    "east": "地 震 山 川 水",
}

# Output and intermediate column names used by the operators.
_CLASHING_NAMES = (
    "row_key row carried site lines hashes removed n_lines n_removed curve_index shard slot weight range value digest"
    " licence licences lang_pred score segments seed spans owner contaminated size prefix key place group count"
    " component_id n_shingles words n_words exposed term risky ids tree block rank query_id _salt _shards"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' own, to check that name collisions are handled."""
    return df.withColumns({name: F.lit("clash") for name in _CLASHING_NAMES})


def make_documents_df(spark: SparkSession, rows: Texts | Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with clashing columns. Omitted trailing fields are null."""
    return with_clashing_columns(
        make_df(spark, _pad_rows(rows), DOCUMENT_SCHEMA).repartition(3)
    )


def write_corpus_folder(
    folder: Path, rows: Texts | Iterable[tuple], items: Iterable[tuple] = ()
) -> str:
    """Write the ``documents`` and ``benchmark`` tables to ``folder`` and return its path."""
    pq.write_table(
        make_arrow_table(_pad_rows(rows), DOCUMENT_SCHEMA),
        table_path(str(folder), "documents"),
    )
    pq.write_table(
        make_arrow_table(items, "item_id BIGINT, text STRING"),
        table_path(str(folder), "benchmark"),
    )
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    """Read all rows of a table without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table)).to_pylist()
    ]


def read_table_texts(data_dir: str, table: str = "documents") -> Texts:
    """Read a table's texts, keyed by ID."""
    return {row[0]: row[1] for row in read_table_rows(data_dir, table)}


def generate_words(seed: object, length: int, vocab_size: int = 100_000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def generate_language_text(language: str, length: int, seed: object) -> str:
    """Generate text in a synthetic language. Every fifth word is shared by all languages."""
    rng = random.Random(f"{language}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 4)))
        for _ in range(length)
    ]
    return " ".join(
        "ok" if index % 5 == 2 else word for index, word in enumerate(words)
    )


def replace_words(
    words: list[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    """Return a copy of ``words`` with new words substituted at the given positions."""
    position_set = set(positions)
    return [
        f"new{tag}x{index}" if index in position_set else word
        for index, word in enumerate(words)
    ]


def _pad_rows(rows: Texts | Iterable[tuple]) -> list[tuple]:
    return [
        (*row, None, None, None)[:5]
        for row in (rows.items() if isinstance(rows, dict) else rows)
    ]

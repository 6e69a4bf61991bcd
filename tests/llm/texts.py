"""Synthetic documents and helpers for testing the text operators."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\v\f",
    "word",
    "the same row",
    "the same row",
    "  Leading, trailing   and   inner spaces  ",
    "I'm sure they'll've said it's 'really' ''s rock'n'roll 'R 'RE",
    "Cafe\u0301 a\u0323\u0307 a\u0307\u0323 İstanbul ΟΔΟΣ \u1112\u1161\u11ab",
    "漢字かな \U0001f600\U0001f3f3\ufe0f\u200d\U0001f308 \x00\x1f\x85\xa0\u2028x",
    "before<|endoftext|>after!<|startoftext|><|endoftext <s></s><0x41>",
    "3.14159 1,000,000 x2+y2=z2 a_b-c/d #$%&*|<>",
    " " * 70 + "a" * 41,
]
LONG_TEXTS = ["ab" * 20_000, " ".join(f"w{n % 977}x{n % 13}" for n in range(30_000))]


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame with sequential IDs starting at 0."""
    texts = pa.array(list(texts), pa.string())
    table = pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    return spark.createDataFrame(table).repartition(partitions)


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[sort_key])


def read_table_column(data_dir: str, table_name: str, column: str) -> list:
    """Return a column's values from a Parquet table, sorted by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column].to_pylist()


def make_random_texts(
    fragments: Sequence[str], num_texts: int, max_fragments: int, separator: str = ""
) -> list[str]:
    """Generate random texts from `fragments`, using a fixed seed for reproducibility."""
    rng = random.Random(7)
    return [
        separator.join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(num_texts)
    ]


def make_tokenizer_edge_cases(num_texts: int) -> list[str]:
    """Generate random texts from characters and substrings that tokenizers treat specially."""
    fragments = [*"aabelrstvhAE  '''\n\t.,!<|>12=éßİ漢\U0001f600\xa0"]
    fragments += [*"\u0301\u0323\u0338\u1112\u1161\u11ab", "ing", " the", "...", "--"]
    return make_random_texts([*fragments, "<|endoftext|>"], num_texts, 30)

"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

Documents = Sequence[tuple[int | None, str | None]]

# Column names the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "key",
    "row",
    "text_hash",
    "name",
    "symbol",
    "position",
    "copies",
    "count",
    "kept",
    "score",
    "label",
    "ids",
    "start",
    "fingerprint",
    "origin",
    "batch",
    "repeats",
    "is_target",
    "odd.name",
)


def documents(spark: SparkSession, rows: Documents, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame that also includes every column in ``CLASHING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *extra_columns)
    )


def generate_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> Documents:
    """Return nulls, blanks, duplicate rows and IDs, extreme IDs, unusual Unicode and long texts."""
    duplicate_text = generate_random_text(900, 70)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, duplicate_text),
        (903, duplicate_text),
        (904, generate_random_text(904, 60)),
        (904, generate_random_text(905, 60)),
        (None, generate_random_text(906, 60)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest ID"),
        (
            907,
            "ÉCOLE e\u0301cole İstanbul ΟΔΟΣ 漢字\u3000😀 a\u00a0 b\u2003\nc \x00 \x1c it's\n\n\nX",
        ),
        (908, "x" * 20_000),
        (909, generate_random_text(909, 70_000)),
    ]


def load_sample_documents(
    source_dir: str, table_name: str = "documents", id_column: str = "doc_id"
) -> Documents:
    """Load the ``(id, text)`` pairs from a sample table."""
    columns = pq.read_table(
        Path(source_dir, f"{table_name}.parquet"), columns=[id_column, "text"]
    ).to_pydict()
    return list(zip(*columns.values()))


@cache
def tokenizer(tokenizer_name: str) -> Tokenizer:
    """Load a public tokenizer from ``TOKENIZER_DIR``."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name)))


def get_reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the full text directly with the tokenizers library."""
    return tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0

"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id check row spans kept size copies target fingerprint group repeat_no key_hash report scan scores score hits "
    "seed toxic item_id host path rule verdict outcome source_name is_unnamed n_tokens "
    "vector permutation segment block rank query_id code coded error phrase count words language_key place"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "Ünï çö\u00a0dé 日本語 İ 🙂",
    "nul\x00 \x00 nul\x00\x00",
]

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_invalid_vectors(length: int) -> list[list | None]:
    """Return one vector per invalid case: null, empty, wrong length, or a null or non-finite component."""
    non_finite_vectors = [
        [invalid_value] + [1.0] * (length - 1)
        for invalid_value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    return [None, [], [1.0] * (length + 1), [1.0] * (2 * length), *non_finite_vectors]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 50_000
) -> list[str]:
    """Generate random words. Duplicates are rare unless the vocabulary is small."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate one line of random words ending with a period."""
    return " ".join(generate_words(rng, n_words)) + "."


def make_documents_df(
    spark: SparkSession, rows: Sequence, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame from tuples or texts (IDs from 0), with extra columns to expose name collisions."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(arrow_schema)))
    ).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )

"""Synthetic documents for tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "component_id count copies document draw found host ids kept key length measures n_words"
    " origin row scan score size sketch start toxic weight"
).split() + ["a.b c"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic random text with negligible n-gram overlap between seeds."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vel", "no", "pi", "dor"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> dict:
    """Build a ``documents`` row."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: Iterable[str | None], **overrides: str | None) -> list[dict]:
    """Build one ``documents`` row per text, with sequential ids starting at 0."""
    return [
        make_document(doc_id, text, **overrides) for doc_id, text in enumerate(texts)
    ]


def make_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the ``documents`` schema."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two\nTHREE four",
    "12 + 34 = 46",
    "\ufeffnul\x00 and \x01 \x1f inside, no\xa0break line\x85next",
    "🔥 naïve İstanbul ΟΔΟΣ Straße ÉTÉ, e\u0301 J\u030c. \u0301alone 日本語のテキスト",
    "it's <|endoftext|> dogs' don't... 'quoted' (x) a=\u0338",
    "same line\nsame line\n\n \nsame line\r\n \n",
    "again and " * 40,
    "x" * 30_000,
    generate_text(99, 60_000),
]

EDGE_CASE_ROWS = [
    *make_documents(EDGE_CASE_TEXTS),
    make_document(100, generate_text(100, 40), lang=None, source=None),
    make_document(101, generate_text(101, 40)),
    make_document(101, generate_text(101, 40)),
    make_document(None, generate_text(102, 40)),
    make_document(None, None, lang=None, source=None),
    make_document(2**63 - 1, generate_text(103, 40), source=""),
    make_document(-(2**63) + 1, generate_text(104, 40), source="Ünï"),
]

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from emberline.llm.language import fit_language_model, filter_by_language_score
from emberline.llm.mixing import resample
from emberline.llm.near_duplicates import drop_near_duplicates
from emberline.llm.packing import pack_documents
from emberline.llm.personal_data import mask_pii
from emberline.llm.queries import (
    SOURCE_WEIGHTS,
    documents,
    with_checksum,
    load_word_vocabulary,
)
from emberline.workspace import stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled rows and drop texts that match no known language.

    Null and empty texts are dropped. Rows without ``lang`` are scored like any other row.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Rows without words or an id are kept."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null texts stay null."""
    return mask_pii(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to match each source's target share of words.

    Copies keep their ``doc_id``. Null counts as its own source. Texts without words are dropped.
    """
    return resample(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates; return one row of token ids per segment."""
    return with_checksum(pack_documents(docs, load_word_vocabulary()))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("pii", hide_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result in the shared folder."""
    docs = documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs

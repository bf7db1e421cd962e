"""Predefined ``(spark, data_dir)`` queries over the ``documents`` and ``labels`` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from emberline.llm.language import fit_language_model, predict_language
from emberline.llm.licenses import scan_licenses
from emberline.llm.mixing import mix_sources
from emberline.llm.near_duplicates import find_near_duplicates
from emberline.llm.packing import pack_documents
from emberline.llm.personal_data import RECOGNIZERS, find_pii_spans
from emberline.llm.quality import evaluate_documents
from emberline.llm.token_records import read_records, write_records
from emberline.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from emberline.llm.toxicity import fit_toxicity_model, predict_toxicity
from emberline.workspace import new_folder

SOURCE_WEIGHTS = (5, 2, 1)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_word_vocabulary() -> Vocabulary:
    """Load the word-level BPE vocabulary from the ``TOKENIZER_DIR`` directory."""
    return Vocabulary.from_file(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but a 25% holdout set."""
    docs = documents(spark, data_dir)
    is_held_out = _is_in_fold(2, of=4)
    model = fit_language_model(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), predict_language(model).alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.lang_pred", "found.score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four primary types."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    primary_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.primary
    ]
    spans_df = documents(spark, data_dir).select(
        "doc_id", find_pii_spans().alias("found")
    )
    return spans_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in primary_kinds
        ),
        sha2(format_spans(filter_by_kind(*primary_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return each piece's placement."""
    pieces = pack_documents(documents(spark, data_dir), load_word_vocabulary())
    return with_checksum(pieces).drop("ids")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and its source's failure rate."""
    return evaluate_documents(documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_rate",
        "host_blocked",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on all but a 20% holdout set.

    Negative labels (0) are used only to estimate the class prior.
    """
    docs = documents(spark, data_dir)
    is_held_out = _is_in_fold(0, of=5)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out)
    prior = labels.select(avg("toxic")).first()[0] or 0.0
    model = fit_toxicity_model(
        docs.filter(~is_held_out), labels.filter("toxic = 1"), prior
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), predict_toxicity(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def words_taken_by_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources, cycling through weights 5, 2, 1, and count the words sampled per document."""
    mix = mix_sources(documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(documents(spark, data_dir))


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, and describe each from what the files hold."""
    folder = new_folder(spark, "tokens")
    write_records(documents(spark, data_dir), load_word_vocabulary(), folder)
    return read_records(spark, folder).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "crc32(ids) ids_crc32",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with licenses found by exact phrase match or fuzzy notice match."""

    def format_labels_sql(labels_expr: str) -> str:
        return f"array_join(sort_array(array_distinct({labels_expr})), ',')"

    return scan_licenses(documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        f"{format_labels_sql('phrases.label')} AS base_labels",
        f"{format_labels_sql('concat(phrases.label, notices.label)')} AS labels",
        "if(size(phrases) > 0, 1D, coalesce(array_max(notices.containment), 0D)) AS score",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

"""Corpus pipeline: language filtering, boilerplate removal, near-deduplication, decontamination and tokenisation.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the `documents` schema; extra columns are dropped. Every stage returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tallygrove.llm.bpe import encode_texts
from tallygrove.llm.decontamination import drop_contaminated
from tallygrove.llm.jaccard import drop_near_duplicates
from tallygrove.llm.jobs import load_tokenizer
from tallygrove.llm.language import fit_language_model, identify_language
from tallygrove.llm.line_templates import drop_template_lines
from tallygrove.llm.tables import ensure_parallelism, read_corpus_table
from tallygrove.sources.storage import new_work_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language, and drop texts that are null, have no letters or score too low.

    The model is trained on the rows labelled with a `lang`; if there are none, the result is empty.
    """
    docs = _select_documents(docs)
    identified_df = identify_language(docs, fit_language_model(docs)).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their first document, and drop texts that are left blank or null."""
    cleaned_df = drop_template_lines(_select_documents(docs), keep_first=True).filter(
        col("text").rlike(r"\S")
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null ids are dropped and repeated ids are deduplicated."""
    return drop_near_duplicates(_select_documents(docs))


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that overlap a passage in the `benchmark` table; keep all others, including nulls and duplicates."""
    return drop_contaminated(
        _select_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null or empty text produces no tokens."""
    encoded_df = encode_texts(_select_documents(docs), load_tokenizer())
    return encoded_df.drop("text").withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("byte_bpe", tokenise),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, writing each result to a new Parquet table named after the stage."""
    base_dir = output_dir or new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return ensure_parallelism(docs.select(*DOCUMENT_COLUMNS))

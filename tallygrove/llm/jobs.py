"""Job entry points for the corpus operators. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from tallygrove.llm.bpe import ByteBPE, encode_and_decode
from tallygrove.llm.decontamination import mark_contamination
from tallygrove.llm.embeddings import embedding_components
from tallygrove.llm.jaccard import jaccard_components
from tallygrove.llm.language import fit_language_model, identify_language
from tallygrove.llm.line_templates import drop_template_lines
from tallygrove.llm.quality import score_quality
from tallygrove.llm.quotes import format_chats, link_replies
from tallygrove.llm.tables import ensure_parallelism, read_corpus_table
from tallygrove.llm.urls import UrlRule, classify_urls
from tallygrove.llm.warc import read_warc, resolve_revisits, write_warc
from tallygrove.sources.storage import new_work_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
HOLDOUT_PREDICATE = "nvl(crc32(STRING(doc_id)) % 4 = 2, false)"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Extracts a page's document id from the first URL path segment that starts with a number.
URL_DOC_ID_PATTERN = r"://[^?#]*?/([0-9]+)"


def load_tokenizer(ranks_path: str | None = None) -> ByteBPE:
    """Load a BPE tokenizer from a rank file, defaulting to the multilingual vocabulary in TOKENIZER_DIR."""
    if ranks_path is None and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Give the path of a rank file, or set TOKENIZER_DIR to the folder of {RANKS_FILE}"
        )
    return ByteBPE.from_file(
        ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark contamination in each document, allowing for some word substitutions."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return mark_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return encode_and_decode(
        _read_documents(spark, data_dir), load_tokenizer(ranks_path)
    ).selectExpr(
        "doc_id",
        "BIGINT(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, identified by templates that recur across documents."""
    return drop_template_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_components(_read_documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label using a cosine similarity threshold of 0.98."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for chat training, in reply order and with quoted text removed."""
    return format_chats(
        link_replies(read_corpus_table(spark, data_dir, "conversations"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training to measure accuracy."""
    docs = _read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", f"{HOLDOUT_PREDICATE} AS held_out"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, then read them back and return a record index."""
    archive_dir = output_dir or new_work_folder(spark, "archives")
    write_warc(
        ensure_parallelism(read_corpus_table(spark, data_dir, "pages")), archive_dir
    )
    return resolve_revisits(read_warc(spark, archive_dir, payloads=False)).drop(
        "url", "segments"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using URL_RULES, falling back to its path template.

    Pages whose path references a labelled document are training examples, marked bad if it is low quality or toxic.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    url_doc_ids = pages.select(
        "url",
        regexp_extract("url", URL_DOC_ID_PATTERN, 1).try_cast("long").alias("doc_id"),
    )
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS bad"
    )
    return classify_urls(pages, url_doc_ids.join(labels, "doc_id"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document by perplexity, using those labelled good and not flagged toxic as the reference."""
    reference_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return score_quality(_read_documents(spark, data_dir), reference_labels)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))

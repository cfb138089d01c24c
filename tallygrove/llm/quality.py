"""Judging documents by how surprising they are to a language model of trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, nvl

from tallygrove.llm.kneser_ney import perplexities, train_trigram_model
from tallygrove.llm.packets import PACKET_SETTINGS
from tallygrove.llm.tables import one_row_per_id, scratch_tables
from tallygrove.operators.distributions import MAX_SKETCHES
from tallygrove.operators.joins import lookup_join
from tallygrove.session import unless_set
from tallygrove.sources.storage import materialize

QUANTILE_ACCURACY = 10_000


def judge_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.98,
    hold_out_one_in: int = 5,
    pooled_weight: int = 20,
) -> DataFrame:
    """Score `docs` (doc_id, text, lang) with a trigram model of those whose id is in `trusted_ids`.

    A model flatters the texts it has counted, so one trusted text in `hold_out_one_in`, chosen by a
    hash of the text, is kept from it. Only these held-out documents set thresholds, so no amount of
    junk can raise one. A language's `threshold` is the geometric mean of the `quantile` of their
    perplexities in that language, weighted by their number, and of the same quantile over all
    languages, weighted by `pooled_weight`. Quantiles are right to within one rank in 10,000.
    Returns `doc_id`, `lang`, `n_words`, `perplexity`, `threshold` and `kept`.

    A document at the threshold is kept. A null or blank text has no perplexity and is not kept, and
    null is a language of its own. Without any held-out text there is no threshold, and every text
    that has a word is kept. Rows without an id are left out, rows that share one count once, with
    the greatest text, and other columns are ignored.
    """
    if pooled_weight <= 0:
        raise ValueError("pooled_weight must be positive")
    with unless_set(docs.sparkSession, PACKET_SETTINGS), scratch_tables(
        docs.sparkSession, "quality"
    ) as keep:
        docs = docs.selectExpr(
            "BIGINT(doc_id) AS doc_id", "STRING(text) AS text", "lang"
        )
        docs = one_row_per_id(docs, "doc_id", "text")
        trusted_ids = trusted_ids.selectExpr(
            "BIGINT(doc_id) AS doc_id", "true AS trusted"
        ).distinct()
        drawn = docs.withColumn(
            "drawn", expr(f"pmod(xxhash64(text), {hold_out_one_in}) = 0")
        )
        marked = lookup_join(drawn, trusted_ids, ["doc_id"], "doc_id")
        marked = marked.withColumn("held_out", expr("nvl(trusted AND drawn, false)"))
        model = train_trigram_model(
            marked.filter("trusted AND NOT held_out").select("doc_id", "text"), keep
        )
        scores = perplexities(docs.select("doc_id", "text"), model, keep)
        described = marked.selectExpr("doc_id", "struct(lang) AS language", "held_out")
        scored = keep(described.join(scores, "doc_id", "left"))

        sketch = f"percentile_approx(perplexity, {quantile}D, {QUANTILE_ACCURACY})"
        samples = scored.coalesce(MAX_SKETCHES).selectExpr(
            "language", "if(held_out, perplexity, NULL) AS perplexity"
        )
        pooled = lit(samples.selectExpr(sketch).first()[0]).cast("double")
        own_share = count("perplexity") / (count("perplexity") + pooled_weight)
        threshold = pooled * F.pow(nvl(expr(sketch), pooled) / pooled, own_share)
        thresholds = samples.groupBy("language").agg(threshold.alias("threshold"))
        return materialize(
            lookup_join(scored, thresholds, ["language"], "doc_id").selectExpr(
                "doc_id",
                "language.lang",
                "nvl(n_words, 0) AS n_words",
                "perplexity",
                "threshold",
                "nvl(perplexity <= threshold, perplexity IS NOT NULL) AS kept",
            )
        )

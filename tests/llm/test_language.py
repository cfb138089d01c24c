import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallygrove.llm import jobs
from tallygrove.llm.language import fit_language_model, identify_language
from tests.llm.corpus import RandomTextGenerator, documents
from tests.support import assert_same_rows, make_df, get_executed_plan, read_rows

# Synthetic languages that reuse real language codes. Languages in a family share all but one syllable.
SYLLABLES = {
    "da": "sk or en de øj",
    "no": "sk or en de øy",
    "sv": "sk or en de äck",
    "es": "la ci os ra ñe",
    "pt": "la ci os ra ão",
    "xx": "ка ло ми ту ры",
}


def make_language_samples(seed, samples_per_language):
    text_gen = RandomTextGenerator(seed)
    return [
        (
            " ".join(
                "".join(text_gen.choices(syllables.split(), k=3)) for _ in range(15)
            ),
            language,
        )
        for language, syllables in SYLLABLES.items()
        for _ in range(samples_per_language)
    ]


def labelled(spark, rows):
    return make_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        labelled(spark, make_language_samples(1, 40)), sample_size=25
    )


def test_classifies_by_family_then_pairwise_within_family(spark, model):
    assert model.families == {
        "germanic": ("da", "no", "sv"),
        "romance": ("es", "pt"),
        "xx": ("xx",),
    }
    language_pairs = {
        first + second for first, second in model.machines if len(second) == 1
    }
    assert language_pairs == {("da", "no"), ("da", "sv"), ("no", "sv"), ("es", "pt")}
    predictions = identify_language(
        labelled(spark, make_language_samples(2, 30)), model
    )
    assert predictions.filter(
        "lang_pred = lang AND score > 0.6"
    ).count() >= 0.98 * 30 * len(SYLLABLES)
    assert (
        get_executed_plan(predictions.filter("score > 0.6")).count("ArrowEvalPython")
        == 1
    )


def test_training_ignores_partitioning_duplicates_and_invalid_rows(spark, model):
    rows = make_language_samples(1, 40)[::-1] * 2 + [
        (None, "da"),
        ("123", "fr"),
        ("unlabelled", None),
    ]
    retrained = fit_language_model(labelled(spark, rows).repartition(5), sample_size=25)
    assert retrained.families == model.families
    assert all(
        np.array_equal(retrained.machines[classes], weights)
        for classes, weights in model.machines.items()
    )


def test_edge_case_rows(spark, model):
    misleading_prefix_text = "sk or en de " * 50 + "lación lañe rañe osñe " * 150_000
    rows = [
        (None, None),
        (1, ""),
        (1, "12 € ?!"),
        (2, "你好世界"),
        (3, misleading_prefix_text),
        (4, "КАЛОМИ"),
        (4, "КАЛОМИ"),
    ]
    actual = (
        identify_language(documents(spark, rows).withColumn("score", lit("x")), model)
        .drop("text")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in actual[:3]] == [("und", 0.0)] * 3
    assert actual[3].lang_pred in SYLLABLES and actual[3].score < 0.6
    assert [row.lang_pred for row in actual[4:]] == ["es", "xx", "xx"]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("only one", "en")], ("en", 1.0))]
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    fitted = fit_language_model(labelled(spark, rows))
    assert_same_rows(
        identify_language(documents(spark, ["word"]), fitted).select(
            "lang_pred", "score"
        ),
        [expected],
    )
    assert identify_language(documents(spark, []), fitted).collect() == []


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(medium_dir, "documents")}
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    masked_docs = docs.withColumn(
        "lang", when(col("doc_id").isin(held_out_ids), "zz").otherwise(col("lang"))
    )
    masked_docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows if row.held_out) == sorted(
        held_out_ids
    ) and len(rows) == len(labels)
    assert all(0 <= row.score <= 1 and row.lang_pred != "zz" for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )

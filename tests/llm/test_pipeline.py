import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallygrove.llm.jobs import load_tokenizer
from tests.llm.corpus import RandomTextGenerator
from tests.llm.test_language import make_language_samples
from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, rows, benchmark):
    docs = make_df(spark, SCHEMA, [(*row, None, None) for row in rows])
    docs.withColumns({"score": lit("x"), "key": lit("x")}).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(
        spark, "item_id long, text string", list(enumerate(benchmark))
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean, (leaked_text, leaked_lang), boilerplate = (
        make_language_samples(1, 12),
        make_language_samples(2, 1)[0],
        RandomTextGenerator(1).text(1),
    )
    rows = [
        (i, f"{text}\n{boilerplate}" if i % 4 == 0 else text, lang)
        for i, (text, lang) in enumerate(clean)
    ]
    rows[5] = (5, clean[5][0], None)
    rows += [
        (100, None, "da"),
        (101, "", None),
        (102, "1234 !?", "es"),
        (103, f"{clean[1][0]} sk", "da"),
    ]
    rows += [
        (104, *clean[2]),
        (105, leaked_text, leaked_lang),
        rows[3],
        (None, *make_language_samples(3, 1)[0]),
    ]
    result = corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, rows, [leaked_text]), f"{tmp_path}/out"
    )

    remaining_ids = {row[0] for row in rows}
    dropped_ids_by_stage = ({100, 101, 102}, set(), {103, 104, None}, {105})
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        stage_output, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/out/{name}"),
            remaining_ids - dropped_ids,
        )
        assert stage_output.dtypes == make_df(spark, SCHEMA, []).dtypes
        assert {row.doc_id for row in stage_output.collect()} == remaining_ids
    final_rows = result.orderBy("doc_id").collect()
    texts = (
        load_tokenizer()
        .decode(pa.array([row.token_ids for row in final_rows]))
        .cast(pa.string())
        .to_pylist()
    )
    assert texts == [rows[0][1], *(text for text, _ in clean[1:])]
    assert [row.lang for row in final_rows] == [lang for _, lang in clean]
    assert [row.n_chars for row in final_rows] == list(map(len, texts))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_table(spark, tmp_path, stage):
    data_dir = write_corpus(spark, tmp_path, [], [])
    assert (
        stage(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        ).collect()
        == []
    )

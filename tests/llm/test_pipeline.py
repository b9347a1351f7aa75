"""End-to-end pipeline tests. All toxic text, benchmark leaks and credentials are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firmfold.functions.rows import create_local_dataframe
from tests.llm.support import (
    documents,
    replace_random_words,
    random_text,
    with_extra_columns,
)
from tests.support.results import collect_tuples

BENCHMARK_ITEM = random_text("item", 25)
TEXTS = {
    **{n: random_text(n, 100) for n in range(20)},
    20: f"{random_text(1, 100)} you stup1d worthless idiot",
    21: random_text(2, 100),
    22: replace_random_words(random_text(3, 100), 1, 1),
    23: f"{random_text(23, 50)} {replace_random_words(BENCHMARK_ITEM, 1, 2)} {random_text(-23, 50)}",
    24: f"{random_text(24, 99)} password=hunter2hunter2",
    25: None,
    26: "",
}


def write_tables(spark, data_dir, rows) -> list[str]:
    docs_df = with_extra_columns(
        documents(spark, rows), "toxicity", "leaks", "digest", "size"
    ).withColumns(
        {
            "source": F.expr("if(doc_id % 2 = 0, 'web', NULL)"),
            "n_chars": F.length("text"),
        }
    )
    tables = {
        "documents": docs_df,
        "labels": create_local_dataframe(spark, [(1, 0)], "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return docs_df.columns


@pytest.fixture
def inputs(monkeypatch) -> dict[str, tuple]:
    """Record each stage's input columns and sorted (doc_id, text) rows, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def run(spark, docs, data_dir):
            assert docs.inputFiles()
            stage_inputs[name] = docs.columns, sorted(
                collect_tuples(docs.select("doc_id", "text"))
            )
            return stage(spark, docs, data_dir)

        return name, run

    stages = [wrap_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, inputs):
    columns = write_tables(spark, tmp_path, [*TEXTS.items(), (4, TEXTS[4])])
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))

    assert all(input_columns == columns for input_columns, _ in inputs.values())
    ids = {name: [doc_id for doc_id, _ in rows] for name, (_, rows) in inputs.items()}
    assert set(ids["toxicity"]) - set(ids["near_duplicates"]) == {20}
    assert ids["decontamination"] == [*range(20), 23, 24, 25]
    assert ids["secrets"] == ids["mixing"] == [*range(20), 24, 25]
    cleaned_texts = {n: TEXTS[n] for n in ids["mixing"]} | {
        24: f"{random_text(24, 99)} password=[SECRET]"
    }
    assert dict(inputs["mixing"][1]) == cleaned_texts

    assert mixed_df.columns == [*columns, "epoch", "shard", "position"]
    words_by_source = {"web": 0, None: 0}
    for doc_id, text, source in collect_tuples(
        mixed_df.select("doc_id", "text", "source")
    ):
        assert text == cleaned_texts[doc_id]
        words_by_source[source] += len((text or "").split())
    assert words_by_source == {"web": 2_200, None: pytest.approx(950, abs=50)}


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""End-to-end pipeline tests with synthetic low-quality text, duplicates, contamination and PII."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallyhaul.operators import joins
from tallyhaul.sources.tables import get_table_path
from tests.llm.corpus import documents, generate_text
from tests.support import (
    frame,
    make_store_spy,
    find_scans_below_shuffles,
    collect_tuples,
)

CLEAN_DOCS = [(n, generate_text(n, 150 + 10 * n)) for n in range(40)]
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(100 + n, 80).replace(" ", "### ")) for n in range(20)
]
BLANK_DOCS = [(200, None), (201, "")]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[1][1]),
    (301, CLEAN_DOCS[39][1].replace(" ", "  ") + " Ba."),
    CLEAN_DOCS[2],
]
BENCHMARK_ITEM = generate_text(999, 30)
CONTAMINATED_DOCS = [
    (400, f"{generate_text(400, 90)} {BENCHMARK_ITEM} {generate_text(401, 90)}")
]
PII_DOCS = [
    (500, f"{generate_text(500, 200)} Ask someone@mail.example."),
    (None, generate_text(501, 200)),
]


def write_corpus_folder(spark, data_dir, rows) -> str:
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": frame(
            spark,
            "doc_id LONG, quality INT",
            [
                (doc_id, int(doc_id < 100))
                for doc_id, _ in CLEAN_DOCS[:30] + LOW_QUALITY_DOCS[:10]
            ],
        ),
        "benchmark": frame(spark, "item_id LONG, text STRING", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(get_table_path(str(data_dir), name))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus_folder(
        spark,
        tmp_path,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + BLANK_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + PII_DOCS,
    )
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    redacted_rows = [
        (n, text.replace("someone@mail.example", "<EMAIL>")) for n, text in PII_DOCS
    ]
    extra_rows_by_stage = [
        DUPLICATE_DOCS + CONTAMINATED_DOCS + PII_DOCS,
        CONTAMINATED_DOCS + PII_DOCS,
        PII_DOCS,
        redacted_rows,
    ]
    columns = spark.read.parquet(get_table_path(data_dir, "documents")).columns
    for (name, _), extra_rows in zip(corpus_pipeline.STAGES, extra_rows_by_stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.columns == columns
        assert stage_df.filter("n_chars <> length(text)").isEmpty()
        assert collect_tuples(stage_df, "doc_id", "text") == collect_tuples(
            documents(spark, CLEAN_DOCS + extra_rows), "doc_id", "text"
        )
    assert {row.doc_id for row in packed_df.collect()} == {
        n for n, _ in CLEAN_DOCS + PII_DOCS
    }


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus_folder(spark, tmp_path, CLEAN_DOCS)
    output_dir = str(tmp_path / "out")
    failing_condition = "raise_error('stopped on purpose') IS NULL"

    def run_pipeline(*conditions: str, resume: bool):
        stages = [
            (
                f"stage{index}",
                lambda spark, docs, data_dir, condition=condition: docs.filter(
                    condition
                ),
            )
            for index, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, data_dir, output_dir, resume)

    with pytest.raises(Exception, match="stopped on purpose"):
        run_pipeline("doc_id < 5", failing_condition, resume=False)
    with pytest.raises(FileExistsError):
        run_pipeline("doc_id < 5", "doc_id > 2", resume=False)
    assert collect_tuples(
        run_pipeline(failing_condition, "doc_id > 2", resume=True), "doc_id"
    ) == [(3,), (4,)]
    assert (
        collect_tuples(
            run_pipeline(
                failing_condition, failing_condition, "false", "true", resume=True
            ),
            "doc_id",
        )
        == []
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, tmp_path, name):
    data_dir = write_corpus_folder(spark, tmp_path, [])
    docs = spark.read.parquet(get_table_path(data_dir, "documents"))
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).collect() == []


def test_only_candidate_documents_are_shuffled_when_broadcast_is_disabled(
    as_if_large, tmp_path, monkeypatch
):
    extra_rows = [
        (600 + n, f"{generate_text(600 + n, 90)} Login as user{n}@mail.example")
        for n in range(9)
    ]
    extra_rows += [
        (700, f"{generate_text(700, 90)} Login as mara77"),
        (701, generate_text(701, 30_000)),
    ]
    data_dir = write_corpus_folder(
        as_if_large,
        tmp_path,
        CLEAN_DOCS + BLANK_DOCS + DUPLICATE_DOCS[:2] + CONTAMINATED_DOCS + extra_rows,
    )
    docs = as_if_large.read.parquet(get_table_path(data_dir, "documents"))
    candidate_dfs = []
    monkeypatch.setattr(
        joins, "scratch_table", make_store_spy(joins.scratch_table, candidate_dfs)
    )

    # Emails are redacted without a join, so only the row with a learned identifier is a candidate.
    expected = [([201, 300, 301], 3), ([400], 1), ([*range(600, 609), 700], 1)]
    for (_, stage), (changed_ids, candidate_count) in zip(
        corpus_pipeline.STAGES[1:], expected
    ):
        result_df = stage(as_if_large, docs, data_dir)
        assert collect_tuples(docs.subtract(result_df), "doc_id") == list(
            zip(changed_ids)
        )
        assert candidate_dfs.pop().count() == candidate_count
        shuffled_scans = " ".join(find_scans_below_shuffles(result_df))
        assert (
            "suspects" in shuffled_scans and "documents.parquet" not in shuffled_scans
        )

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, length, struct, when
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import (
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_text,
    count_column_values,
)
from tillbook.llm.vocabulary import resolve_tokenizer_path

SHARED_PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = [(n, generate_text(n, 120)) for n in range(20)]
DEFECTIVE_DOCS = [
    (20, CLEAN_DOCS[0][1]),
    (21, replace_random_words(CLEAN_DOCS[1][1], 1, 1)),
    (22, generate_text(22, 120).upper()),
    (23, f"{generate_text(23, 50)} <{SHARED_PASSAGE}> {generate_text(-123, 50)}"),
    (24, f"{generate_text(24, 50)} [{SHARED_PASSAGE}]"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a data directory with a labels table that marks the clean documents as high quality."""
    path = tmp_path_factory.mktemp("corpus")
    labels = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id, _ in CLEAN_DOCS],
        "doc_id long, quality int, toxic int",
    )
    labels.write.parquet(str(path / "labels.parquet"))
    return str(path)


def table(spark, rows):
    has_metadata = col("doc_id") < 900
    metadata_columns = {
        "lang": when(has_metadata, "en"),
        "source": when(has_metadata, "web"),
        "n_chars": length("text").cast("long"),
    }
    return create_documents_df(spark, rows).withColumns(metadata_columns)


def with_first_attempt_failures(docs):
    """Return the same rows, injecting a failure into the first attempt of every task that reads partition 0."""

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == task_context.attemptNumber() == 0:
            raise OSError("This loss of a task is made up for the test.")

    return (
        docs.select(struct("*").alias("row"))
        .transform(lambda df: df.mapInArrow(fail_first_attempt, df.schema))
        .select("row.*")
    )


def run_stages(spark, docs, data_dir, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, with_first_attempt_failures(docs), data_dir).write.parquet(
            str(output_dir / name)
        )
        docs = results[name] = spark.read.parquet(str(output_dir / name))
    return results


def test_each_stage_processes_previous_output_despite_task_failures(
    spark, folder, tmp_path
):
    docs = table(spark, CLEAN_DOCS + DEFECTIVE_DOCS + edge_case_documents())
    results = run_stages(spark, docs, folder, tmp_path)
    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])

    valid_edge_cases = [
        row
        for row in edge_case_documents()
        if row[0] in (None, 903, 904, 911) and row[1]
    ]
    expected = Counter(
        [
            *CLEAN_DOCS,
            *valid_edge_cases,
            *(row for row in DEFECTIVE_DOCS if row[0] != 22),
        ]
    )
    assert count_column_values(results["quality_rules"], "doc_id", "text") == expected
    assert count_column_values(results["near_duplicates"], "doc_id", "text") == Counter(
        {*CLEAN_DOCS, *valid_edge_cases, *DEFECTIVE_DOCS[3:]}
    )
    expected = Counter(
        {
            *CLEAN_DOCS,
            *valid_edge_cases,
            *(
                (doc_id, text.replace(SHARED_PASSAGE, ""))
                for doc_id, text in DEFECTIVE_DOCS[3:]
            ),
        }
    )
    assert (
        count_column_values(results["repeated_passages"], "doc_id", "text") == expected
    )
    assert results["repeated_passages"].filter("n_chars != length(text)").isEmpty()
    assert count_column_values(results["domain_mixing"], "doc_id", "text") == expected

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    encoded = Counter(
        (row.doc_id, *row.ids) for row in results["bpe_encoding"].collect()
    )
    assert encoded == Counter(
        (doc_id, *tokenizer.encode(text).ids) for doc_id, text in expected
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = edge_case_documents()
    assert not stage(spark, table(spark, []), folder).collect()
    output_ids = {
        row.doc_id for row in stage(spark, table(spark, rows), folder).collect()
    }
    assert {None, 904, 911} <= output_ids <= {doc_id for doc_id, _ in rows}


def test_full_pipeline_drops_some_documents_and_upsamples_others(
    spark, corpus_dir, sample_documents
):
    doc_counts = count_column_values(
        corpus_pipeline.run(spark, corpus_dir).filter("n_tokens > 0"), "doc_id"
    )
    assert len(sample_documents) / 2 < len(doc_counts) < len(sample_documents)
    assert max(doc_counts.values()) > 1

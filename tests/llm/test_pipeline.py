"""End-to-end tests for the corpus pipeline. All documents, including the low-quality ones, are synthetic."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    random_prose,
    with_colliding_columns,
)
from tests.support import rows


def run_stages(spark, docs_df, labels: list, data_dir: Path) -> list:
    """Run the pipeline and return the persisted output of each stage."""
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    stages_dir = Path(
        urlparse(corpus_pipeline.run(spark, str(data_dir)).inputFiles()[0]).path
    ).parents[1]
    return [
        spark.read.parquet(str(stages_dir / name)) for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts, passage = {
        doc_id: random_prose(rng, 120) for doc_id in range(40)
    }, random_prose(rng, 55)
    texts |= {
        doc_id: random_prose(rng, 60).upper().replace(" ", "?? ")
        for doc_id in range(40, 60)
    }
    texts |= {60: texts[0], 61: texts[1] + " tail"}
    texts |= {
        62: f"{random_prose(rng, 90)}<{passage}",
        63: f"{passage}>{random_prose(rng, 90)}",
    }
    texts |= {
        64: None,
        65: "",
        66: random_prose(rng, 30_000),
        None: random_prose(rng, 50),
    }
    ids = [*texts, 2]
    docs_df = with_colliding_columns(
        make_documents(
            spark, map(texts.get, ids), ids, rng.choices(["a", "b", None], k=len(ids))
        )
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(10, 55)] + [
        (64, 1),
        (65, 1),
        (None, None),
    ]
    filtered_df, deduped_df, span_deduped_df, mixed_df, encoded_df = run_stages(
        spark, docs_df, labels, tmp_path
    )

    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        ids
    ) - Counter(range(40, 60))
    expected_deduped = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in range(40, 62)
    }
    assert Counter(rows(deduped_df, "doc_id", "text")) == Counter(
        expected_deduped.items()
    )
    expected_span_deduped = {
        doc_id: text and text.replace(passage, "")
        for doc_id, text in expected_deduped.items()
    }
    assert (
        dict(rows(span_deduped_df, "doc_id", "text")) == expected_span_deduped
        and span_deduped_df.filter("n_chars != length(text)").isEmpty()
    )
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert set(copies) <= set(expected_deduped) and max(copies.values()) == 2
    assert (
        Counter(row.doc_id for row in encoded_df.filter("round_trip").collect())
        == copies
    )
    for stage_df in (filtered_df, deduped_df, span_deduped_df, mixed_df):
        assert stage_df.dtypes == docs_df.dtypes
        assert_colliding_columns_preserved(stage_df)


def test_empty_corpus_produces_empty_stage_outputs(spark, tmp_path):
    assert [
        stage_df.count()
        for stage_df in run_stages(spark, make_documents(spark, []), [], tmp_path)
    ] == [0] * 5

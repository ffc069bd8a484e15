from collections import Counter

import pytest

import corpus_pipeline
from routepulse.workspace import scratch_table
from tests.helpers import rows, collect_sorted_tuples
from tests.llm.corpus import make_documents, prose, add_conflicting_columns, words

FOOTER = "All rights reserved by nobody."


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, f"{prose(n, 40 + n)}\n{FOOTER}", "abcdef"[n % 6]) for n in range(120)
    ]
    low_quality_rows = [(200, "buy now " * 50, "a"), (201, None, "a"), (202, "", None)]
    duplicate_rows = [(300, prose(7, 47).upper(), "f"), clean_rows[8]]
    docs = make_documents(spark, clean_rows + low_quality_rows + duplicate_rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    stage_outputs, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage_outputs[name] = rows(
            docs := scratch_table(stage(spark, docs, str(tmp_path)))
        )
    id_counts = {
        name: Counter(row["doc_id"] for row in output)
        for name, output in stage_outputs.items()
    }

    assert (
        id_counts["quality_rules"]
        == id_counts["line_dedup"]
        == Counter([*range(120), 8, 300])
    )
    for doc in stage_outputs["line_dedup"]:
        assert FOOTER not in doc["text"] and doc["n_chars"] == len(doc["text"])
    assert id_counts["near_dedup"] == Counter(range(120))
    word_counts = Counter(
        d["source"] for d in stage_outputs["source_mixing"] for _ in words(d["text"])
    )
    shares = [16 * word_counts[source] / sum(range(40, 160)) for source in "abcdef"]
    assert shares == pytest.approx([5, 2, 1] * 2, abs=0.03)
    assert id_counts["packing"] == id_counts["source_mixing"]
    assert (
        sum(segment["length"] for segment in stage_outputs["packing"])
        == word_counts.total()
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_tuples(docs)


def test_deduplicates_syndicated_articles_and_removes_footer(spark):
    texts = {n: prose(n, 40) for n in range(6)}
    texts |= {
        article_id: f"{prose(article_id, 90)}\n{prose(article_id + 1, 70)}"
        for article_id in (100, 200)
    }
    doc_article_ids = [(n, n) for n in range(6)]
    doc_article_ids += [
        (article_id + n, article_id)
        for article_id, site_count in ((100, 5), (200, 50))
        for n in range(site_count)
    ]
    docs = make_documents(
        spark,
        [
            (n, f"{texts[article_id]}\n{FOOTER}", f"site {n}")
            for n, article_id in doc_article_ids
        ],
    )
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = scratch_table(stage(spark, docs, "unused"))
    assert collect_sorted_tuples(docs, "doc_id", "text") == sorted(texts.items())


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_rules", [1, 1, None]),
        ("line_dedup", [1, 1, 2, 3, None]),
        ("near_dedup", [1, 2, None]),
        ("source_mixing", [1, 1, None]),
        ("packing", [1, 1, 2, 3, *[None] * 8]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, staying):
    edge_cases = [
        (1, prose(1, 20)),
        (1, prose(1, 20)),
        (2, None),
        (3, ""),
        (None, prose(2, 30_000)),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, edge_cases),
        "kept",
        "n_removed",
        "fingerprint",
        "size",
        "copies",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    output_rows = rows(result_df)
    assert Counter(row["doc_id"] for row in output_rows) == Counter(staying)
    if name != "packing":
        input_rows = rows(docs)
        assert result_df.columns == docs.columns and all(
            row in input_rows for row in output_rows
        )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

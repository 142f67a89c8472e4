from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from recension.llm.pii_patterns import find_pattern_spans
from recension.llm.queries import read_table
from recension.llm.tokenizing import get_tokenizer_path
from recension.plans.scratch import stored
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows, words


def run_stages_separately(spark, docs, data_dir):
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            stored(stage(spark, stage_dfs[-1] if stage_dfs else docs, data_dir))
        )
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return stage_dfs


def test_each_stage_produces_expected_output(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    *stage_dfs, encoded_df = run_stages_separately(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    filtered, deduped, redacted, mixed = (
        collect_sorted_rows(df, "doc_id", "text", "n_chars") for df in stage_dfs
    )

    passed_ids = {doc_id for doc_id, *_ in filtered}
    labels = read_sample_rows(data_root, "labels", "sf0.01")
    assert (
        np.mean([(row["doc_id"] in passed_ids) == row["quality"] for row in labels])
        > 0.98
    )
    assert set(deduped) < set(filtered) and len(
        {text for _, text, _ in deduped}
    ) == len(deduped) > 0.8 * len(filtered)
    assert [row[0] for row in redacted] == [row[0] for row in deduped]
    assert 0.8 * len(deduped) < len(set(redacted) & set(deduped)) < len(deduped)
    assert all(
        not find_pattern_spans(text) and len(text) == n_chars
        for _, text, n_chars in redacted
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    mixed_word_count, redacted_word_count = (
        sum(len(words(text)) for _, text, _ in rows) for rows in (mixed, redacted)
    )
    assert mixed_word_count == pytest.approx(1.5 * redacted_word_count, rel=0.02)

    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    decoded = [
        (doc_id, tokenizer.decode(np.frombuffer(ids, "<u4").tolist()))
        for doc_id, _, ids in collect_sorted_rows(encoded_df)
    ]
    assert sort_rows(decoded) == [(doc_id, text) for doc_id, text, _ in mixed]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(encoded_df)


def test_interrupted_run_resumes_after_last_published_stage(
    warehouse, data_root, monkeypatch, capsys
):
    def raise_interrupted(*_):
        raise InterruptedError

    data_dir = str(data_root / "sf0.001")
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, raise_interrupted) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(warehouse, data_dir)
    assert list(warehouse.latest()) == [name for name, _ in stages[:2]]

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    with pytest.raises(ValueError, match="holds the corpus of"):
        corpus_pipeline.publish(warehouse, str(data_root / "sf0.01"))
    corpus_pipeline.main(["--tables", data_dir, "--warehouse", str(warehouse.root)])
    n_filtered, n_deduped, n_redacted, n_mixed, n_encoded = (
        int(line.split("\t")[1]) for line in capsys.readouterr().out.splitlines()
    )
    assert n_filtered > n_deduped == n_redacted < n_mixed == n_encoded


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    n_filtered, n_deduped, n_redacted, n_mixed, n_encoded = (
        df.count()
        for df in run_stages_separately(spark, documents(spark, rows), str(tmp_path))
    )
    # Deduplication drops two of the three blank texts, the duplicate row, and the copy with a different ID.
    assert (
        n_filtered == len(rows)
        and n_deduped == n_redacted == max(len(rows) - 4, 0)
        and n_mixed == n_encoded >= n_deduped
    )

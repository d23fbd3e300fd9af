"""End-to-end pipeline tests on a synthetic corpus with low-quality text, boilerplate and duplicates."""

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from linernotes.llm.plans import BYTE_TOKENIZER
from linernotes.sources.commits import list_commits
from linernotes.sources.tables import table_path
from tests.llm.made_up import reference_token_ids, pack_token_ids, generate_text, table
from tests.support import SimulatedCrash, assert_rows_equal, stop_at_commit

N_CLEAN = 240
BOILERPLATE_LINE = "All rights reserved."


def _run_pipeline(spark, base_dir, docs, labels):
    """Run the pipeline and return each stage's output rows by name, plus the final windows."""
    for name, rows in (("documents", docs), ("labels", labels)):
        table(spark, name, rows).write.parquet(table_path(str(base_dir), name))
    work_dir = str(base_dir / "work")
    output_dir = str(base_dir / "windows")
    corpus_pipeline.main([str(base_dir), output_dir, "--work-folder", work_dir])
    paths = {commit.kind: commit.path for commit in list_commits(spark, work_dir)} | {
        "windows": output_dir
    }
    return {name: spark.read.parquet(path).collect() for name, path in paths.items()}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rng = random.Random(0)
    clean = [
        generate_text(rng, 400) + f"\n{BOILERPLATE_LINE}" * (n % 3 == 0)
        for n in range(N_CLEAN)
    ]
    duplicates = [clean[1], clean[2] + " more", clean[3].removesuffix(BOILERPLATE_LINE)]
    low_quality = [
        generate_text(rng, 400).upper().replace(" ", "!! ") for _ in range(40)
    ] + [None, ""]
    sources = ["hot"] * 7 + ["a", "b", None]
    texts = enumerate(clean + duplicates + low_quality)
    docs = [(n, text, None, sources[n % 10], len(text or "")) for n, text in texts]
    labels = [(n, int(n < N_CLEAN + len(duplicates))) for n in range(0, len(docs), 3)]
    edge_case_rows = [docs[5], (None, *docs[6][1:])]
    return _run_pipeline(
        spark, tmp_path_factory.mktemp("corpus"), docs + edge_case_rows, labels
    )


def test_intermediate_stages_output_document_columns(written):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(written[name][0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS


def test_quality_filter_drops_only_low_quality_documents(written):
    doc_id_counts = Counter(row.doc_id for row in written["quality"])
    assert doc_id_counts == Counter([*range(N_CLEAN + 3), 5, None])


def test_line_dedup_removes_only_boilerplate(written):
    input_texts = {row.doc_id: row.text for row in written["quality"]}
    assert len(written["line_dedup"]) == N_CLEAN + 4
    for row in written["line_dedup"]:
        assert row.text == input_texts[row.doc_id].removesuffix(f"\n{BOILERPLATE_LINE}")
        assert row.n_chars == len(row.text)


def test_near_dedup_keeps_one_document_per_cluster(written):
    assert sorted(row.doc_id for row in written["near_dedup"]) == list(range(N_CLEAN))


def test_mixing_downsamples_only_the_dominant_source(written):
    source_counts = Counter(row.source for row in written["mixing"])
    assert source_counts.pop("hot") == pytest.approx((168 * 60) ** 0.5, abs=12)
    assert source_counts == {"a": 24, "b": 24, None: 24}


def test_packing_output_matches_mixed_documents(written):
    contents = defaultdict(bytes)
    for piece in sorted(written["packing"]):
        contents[piece.doc_id] += piece.ids
    mixed_rows = written["mixing"]
    assert contents == {
        r.doc_id: pack_token_ids([*reference_token_ids(BYTE_TOKENIZER, r.text), 0])
        for r in mixed_rows
    }


def test_windows_contain_all_packed_tokens(written):
    n_tokens = sum(piece.length for piece in written["packing"])
    assert sum(sum(window.piece_lengths) for window in written["windows"]) == n_tokens
    assert len(written["windows"]) == -(-n_tokens // 1024)


def test_interrupted_run_resumes_and_rejects_different_corpus(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_append_stage(name):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            return docs.selectExpr(f"text || '{name}' AS text")

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_append_stage(name) for name in "abc"]
    )
    corpus_dir = str(tmp_path)
    work_dir = str(tmp_path / "work")
    docs_df = table(spark, "documents", [(1, ">", None, None, 1)])
    docs_df.write.parquet(table_path(corpus_dir, "documents"))
    with pytest.raises(SimulatedCrash), stop_at_commit(nth=2):
        corpus_pipeline.run(spark, corpus_dir, work_dir)
    for _ in range(2):
        assert_rows_equal(corpus_pipeline.run(spark, corpus_dir, work_dir), [(">abc",)])
    assert calls == list("abbc")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, f"{corpus_dir}/other", work_dir)


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    assert not any(_run_pipeline(spark, tmp_path, [], []).values())

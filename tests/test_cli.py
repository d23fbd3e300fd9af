"""End-to-end CLI tests, from input files to printed and saved reports."""

import pytest

from linernotes.cli import main
from linernotes.sources.tables import table_path
from tests.support import assert_rows_equal
from tests.test_curation import REVIEWS


@pytest.fixture
def raw(spark, tmp_path):
    rows = [
        ("customer_id", "review_id", "product_id", "star_rating", "review_body"),
        *REVIEWS,
    ]
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    content = "".join(
        "\t".join(str(field or "") for field in row) + "\n" for row in rows
    )
    (raw_dir / "export.tsv").write_text(content, encoding="utf-8")
    return str(raw_dir)


@pytest.fixture
def report(spark, tmp_path_factory):
    """Return a function that runs a CLI command and loads its saved report as a DataFrame."""

    def run_command(*argv):
        output_dir = str(tmp_path_factory.mktemp("report") / "saved")
        assert main([*map(str, argv), "--save", output_dir]) == 0
        return spark.read.parquet(output_dir)

    return run_command


@pytest.mark.parametrize(
    "argv",
    [
        [],
        ["profile"],
        ["profile", "in", "surplus"],
        ["curate", "in"],
        ["curate", "in", "out", "--min-product-reviews", "many"],
        ["similarity", "in"],
        ["word2vec", "in"],
        ["study", "in"],
        ["run", "in", "no_such_plan"],
        ["run", "in", "curation_funnel", "--keep-in", "out"],
        ["run", "in", "reviews_per_product", "--abbreviations", "dr."],
        ["seed-spread", "in", "P", "--seeds", "many"],
    ],
)
def test_invalid_arguments_print_usage(argv, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(argv)
    assert capsys.readouterr().err.startswith("usage: linernotes")


def test_profile_prints_all_nine_metrics(raw, capsys):
    assert main(["profile", raw]) == 0
    output_lines = capsys.readouterr().out.splitlines()
    rows = [line.split("|")[1].strip() for line in output_lines if "|" in line]
    assert len(set(rows[1:])) == 9


def test_downstream_stages_read_curated_output(
    raw, report, awkward_dir, tmp_path, capsys
):
    curated_dir = tmp_path / "curated"
    options = ["--min-customer-reviews", 3, "--min-product-reviews", 4, "--single-file"]
    longest_df = report("curate", raw, curated_dir, *options).filter("place = 1")
    assert_rows_equal(longest_df, [("customer", 1, "1", 3.0), ("product", 1, "B", 7.0)])
    assert main(["curate", raw, str(curated_dir)]) == 1
    assert "already exists" in capsys.readouterr().err
    assert_rows_equal(
        report("audit", curated_dir).drop("file_name"), [(6, 0, 0, 0, 0, 0, 0)]
    )

    word_vectors_path = table_path(awkward_dir, "encoder_words")
    similarity_df = report(
        "similarity", curated_dir, "A", "--word-vectors", word_vectors_path
    ).filter("place = 0")
    centers_df = similarity_df.select("n_sentences", "sentence")
    assert_rows_equal(centers_df, [(5, "Great album."), (4, "Poor mix.")])
    assert_rows_equal(
        report("word2vec", curated_dir, "B").select("sentiment", "n_words"),
        [("negative", 7)],
    )


def test_study_summarizes_selected_product(raw, report, tmp_path):
    summary_df = report("study", raw, tmp_path / "work", "B")
    assert_rows_equal(
        summary_df.select(summary_df.columns[:6]), [("B", "negative", 3.0, 4.0, 6, 7)]
    )


def test_configured_splitter_applies_to_all_stages(raw, report, tmp_path):
    summary_df = report(
        "study", raw, tmp_path / "work", "A", "--abbreviations", "album.,mix."
    )
    counts_df = summary_df.select(
        "sentiment", "n_curated", "n_sentences", "n_tokenized"
    )
    assert_rows_equal(counts_df, [("positive", 4, 2, 2), ("negative", 4, 2, 1)])
    assert_rows_equal(
        summary_df.select("center_sentence"), [("Great album. Love it.",), ("Awful!",)]
    )


def test_curate_accepts_trained_splitter(raw, report, tmp_path):
    report("train-splitter", raw, tmp_path / "model")
    assert report(
        "curate", raw, tmp_path / "out", "--boundary-model", tmp_path / "model"
    ).count()


def test_load_ingest_and_sql_commands(raw, report, tmp_path):
    assert_rows_equal(
        report("load", raw, tmp_path / "tables"), [("customer_id", 1), ("loaded", 10)]
    )
    assert_rows_equal(report("ingest", raw, tmp_path / "stream"), [("export.tsv", 11)])
    assert_rows_equal(
        report("sql", raw, "SELECT max(p_count) AS most FROM {products}"), [(6,)]
    )


def test_runs_plan_by_name(report, empty_dir):
    assert report("run", empty_dir, "curation_funnel").count() == 7


def test_plan_resumes_from_state_directory(report, awkward_dir, tmp_path):
    argv = ("run", awkward_dir, "refresh_curated_reviews", "--keep-in", tmp_path)
    deltas = report(*argv).collect()
    assert deltas
    assert_rows_equal(report(*argv), deltas)


def test_word2vec_commands_accept_seed_and_vector_size(raw, report, tmp_path):
    curated_dir = tmp_path / "curated"
    report("curate", raw, curated_dir)
    (row,) = report(
        "seed-spread", curated_dir, "A", "--seeds", 7, "--vector-size", 3
    ).collect()
    single_run_df = report(
        "word2vec", curated_dir, "A", "--seed", 7, "--vector-size", 3
    )
    expected = [
        ("positive", row.positive_distance),
        ("negative", row.negative_distance),
    ]
    assert_rows_equal(single_run_df.select("sentiment", "avg_distance"), expected)


def test_quote_parsing_is_opt_in_and_auditable(report, tmp_path):
    raw_path = tmp_path / "quoted.tsv"
    raw_path.write_text('review_id\treview_body\nR1\t"A\tB"\nR2\tPlain\n')
    assert_rows_equal(
        report("audit-quoting", raw_path).select("line_no", "status"),
        [(2, "well_formed")],
    )
    query = "SELECT min(review_body) AS body FROM {reviews}"
    assert_rows_equal(report("sql", raw_path, query), [('"A',)])
    assert_rows_equal(report("sql", raw_path, query, "--quoted"), [("A\tB",)])

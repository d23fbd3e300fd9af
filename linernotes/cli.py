"""Profile, curate and compare product reviews. Paths may be local or on the cluster."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.splitters import (
    STANDARD_SPLITTER,
    AbbreviationSplitter,
    Splitter,
)
from linernotes.jobs import stages
from linernotes.jobs.loading import load_with_quarantine
from linernotes.jobs.study import Study
from linernotes.kernels.skip_gram import SkipGramConfig
from linernotes.models.boundaries import BoundaryModel
from linernotes.models.neural import load_onnx_encoder
from linernotes.operators.activity import ActivityThresholds
from linernotes.operators.audits import (
    STATUS_LOADED,
    audit_curated_lines,
    audit_quoting,
)
from linernotes.operators.encoders import (
    HashedEncoder,
    SentenceEncoder,
    WordTableEncoder,
)
from linernotes.operators.profile import query_reviews
from linernotes.plans.catalog import PLANS, accepts_parameter
from linernotes.session import build_session
from linernotes.sources.curated_tsv import parse_curated_lines
from linernotes.sources.lines import read_lines_with_headers, read_lines, stream_lines
from linernotes.sources.raw_tsv import read_raw_reviews
from linernotes.streaming.reviews import FileIngestionJob

Arguments = argparse.Namespace

_RAW_INPUT = "raw review files: tab-separated, with a header"
_LANDING_INPUT = "the folder in which raw review files land"
_CURATED_INPUT = "curated review files: tab-separated, without a header"


def _run_profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage 1: report totals, median activity, and the top customers and products."""
    return stages.profile_files(spark, args.input, args.quoted).orderBy(
        "metric", "place"
    )


def _run_curate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage 2: write curated reviews, and rank customers and products by review length."""
    thresholds = ActivityThresholds(args.min_customer_reviews, args.min_product_reviews)
    options = args.single_file, _build_splitter(spark, args), args.quoted
    report = stages.curate_files(spark, args.input, args.output, thresholds, *options)
    return report.orderBy("entity", "place")


def _run_similarity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage 3: report a product's average sentence distances, central sentences and neighbours."""
    encoder = _build_encoder(spark, args)
    splitter = _build_splitter(spark, args)
    report = stages.run_encoder_similarity(
        spark, args.input, encoder, args.product_id, splitter
    )
    return report.orderBy("sentiment", "place")


def _run_word2vec(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage 4: train Word2Vec on a product's reviews and report average sentence distances."""
    splitter = _build_splitter(spark, args)
    config = SkipGramConfig(args.vector_size, seed=args.seed)
    report = stages.run_word2vec_similarity(
        spark, args.input, args.product_id, splitter, config
    )
    return report.orderBy("sentiment")


def _run_seed_spread(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run stage 4 with several seeds to distinguish class differences from training noise."""
    options = args.seeds, _build_splitter(spark, args), SkipGramConfig(args.vector_size)
    return stages.run_word2vec_seed_spread(
        spark, args.input, args.product_id, *options
    ).orderBy("seed")


def _run_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run all four stages. Rerun with the same work folder to resume."""
    encoder = _build_encoder(spark, args)
    splitter = _build_splitter(spark, args)
    options = splitter, SkipGramConfig(args.vector_size, seed=args.seed), args.quoted
    study = Study(
        spark, args.input, args.work_folder, encoder, args.product_id, *options
    )
    return study.run().orderBy("sentiment")


def _run_train_splitter(spark: SparkSession, args: Arguments) -> DataFrame:
    """Learn a sentence splitter for --boundary-model, and list the abbreviations it found."""
    model = BoundaryModel.fit(read_raw_reviews(spark, args.input, args.quoted))
    model.save(args.output)
    return model.words.filter("is_abbreviation").select(
        F.col("word").alias("abbreviation")
    )


def _run_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load raw files into a typed table and a quarantine table, and count the lines by status."""
    loaded, quarantine = load_with_quarantine(
        spark, args.input, args.folder, args.quoted
    )
    statuses = quarantine.select("status").union(loaded.select(F.lit(STATUS_LOADED)))
    return statuses.groupBy("status").count().orderBy("status")


def _run_ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append the raw files that landed since the last run to a typed table."""
    job = FileIngestionJob(spark, args.folder, args.quoted)
    job.start(stream_lines(spark, args.input), args.every).awaitTermination()
    return job.read().groupBy("file_name").count().orderBy("file_name")


def _run_audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the data quality issues in each curated file."""
    lines = parse_curated_lines(read_lines(spark, args.input))
    return audit_curated_lines(lines).orderBy("file_name")


def _run_audit_quoting(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the raw lines that --quoted would parse differently, and whether it can parse them."""
    lines = read_lines_with_headers(spark, args.input, numbered=True)
    return audit_quoting(lines).orderBy("file_name", "line_no")


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement that references {reviews}, {customers} or {products}."""
    if args.typed:
        return query_reviews(spark.read.parquet(args.input), args.statement)
    return query_reviews(
        read_raw_reviews(spark, args.input, args.quoted), args.statement
    )


def _run_analysis(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the built-in analyses on a folder of Parquet tables."""
    options = {"folder": args.keep_in} if args.keep_in else {}
    if _has_splitter_options(args):
        options["splitter"] = _build_splitter(spark, args)
    return PLANS[args.plan](spark, args.input, **options)


def _build_encoder(spark: SparkSession, args: Arguments) -> SentenceEncoder:
    if args.word_vectors:
        return WordTableEncoder(spark.read.parquet(args.word_vectors), args.dimensions)
    encoder_kwargs = {"dimensions": args.dimensions} if args.dimensions else {}
    if args.onnx_model:
        return load_onnx_encoder(spark, args.onnx_model, **encoder_kwargs)
    return HashedEncoder(**encoder_kwargs)


def _has_splitter_options(args: Arguments) -> bool:
    return bool(args.boundary_model or args.abbreviations)


def _build_splitter(spark: SparkSession, args: Arguments) -> Splitter:
    if args.boundary_model:
        return BoundaryModel.load(spark, args.boundary_model)
    return (
        AbbreviationSplitter(args.abbreviations.split(","))
        if args.abbreviations
        else STANDARD_SPLITTER
    )


def _add_splitter_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "sentence splitter (default: cut after . ! and ?)"
    )
    exclusive = group.add_mutually_exclusive_group()
    exclusive.add_argument(
        "--abbreviations", metavar="LIST", help='no cut after these: "dr.,vol."'
    )
    exclusive.add_argument(
        "--boundary-model", metavar="FOLDER", help="made by train-splitter"
    )


def _add_encoder_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("sentence encoder (default: hashed word counts)")
    exclusive = group.add_mutually_exclusive_group()
    exclusive.add_argument(
        "--word-vectors", metavar="TABLE", help="Parquet table of word and vector"
    )
    exclusive.add_argument(
        "--onnx-model", metavar="FOLDER", help="model.onnx and tokenizer.json"
    )
    group.add_argument("--dimensions", type=int, help="the length of its vectors")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``command``."""
    parser = argparse.ArgumentParser(prog="linernotes", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=100, help="else print N rows"
        )
        if input_help in (_RAW_INPUT, _LANDING_INPUT):
            subparser.add_argument(
                "--quoted", action="store_true", help="fields may be in double quotes"
            )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("profile", _run_profile, _RAW_INPUT)

    curate = add_command("curate", _run_curate, _RAW_INPUT)
    curate.add_argument("output", help="a folder that does not exist yet")
    curate.add_argument(
        "--min-customer-reviews", type=float, default=ActivityThresholds.customer
    )
    curate.add_argument(
        "--min-product-reviews", type=float, default=ActivityThresholds.product
    )
    curate.add_argument(
        "--single-file", action="store_true", help="for small outputs only"
    )

    similarity = add_command("similarity", _run_similarity, _CURATED_INPUT)
    similarity.add_argument("product_id")
    _add_encoder_options(similarity)

    word2vec = add_command("word2vec", _run_word2vec, _CURATED_INPUT)
    word2vec.add_argument("product_id")

    seed_spread = add_command("seed-spread", _run_seed_spread, _CURATED_INPUT)
    seed_spread.add_argument("product_id")
    seed_spread.add_argument("--seeds", type=int, nargs="+", default=stages.SEEDS)

    study = add_command("study", _run_study, _RAW_INPUT)
    study.add_argument("work_folder", help="where each stage keeps its output")
    study.add_argument(
        "product_id", nargs="?", help="default: the most reviewed product"
    )
    _add_encoder_options(study)

    for training_parser in (word2vec, seed_spread, study):
        training_parser.add_argument(
            "--vector-size", type=int, default=SkipGramConfig.dimensions
        )
    for single_seed_parser in (word2vec, study):
        single_seed_parser.add_argument("--seed", type=int, default=SkipGramConfig.seed)

    train_splitter = add_command("train-splitter", _run_train_splitter, _RAW_INPUT)
    train_splitter.add_argument("output", help="a folder that does not exist yet")

    add_command("load", _run_load, _RAW_INPUT).add_argument(
        "folder", help="where both tables are kept"
    )

    ingest = add_command("ingest", _run_ingest, _LANDING_INPUT)
    ingest.add_argument(
        "folder", help="where the table and the stream's checkpoint are kept"
    )
    ingest.add_argument(
        "--every", metavar="INTERVAL", help='keep running, such as "1 minute"'
    )

    add_command("audit", _run_audit, _CURATED_INPUT)
    add_command("audit-quoting", _run_audit_quoting, "the raw review files to check")

    sql = add_command("sql", _run_sql, _RAW_INPUT)
    sql.add_argument("statement")
    sql.add_argument(
        "--typed", action="store_true", help="the input is a Parquet review table"
    )

    run = add_command("run", _run_analysis, "a folder of Parquet tables")
    run.add_argument("plan", choices=PLANS, metavar="plan", help="one of: %(choices)s")
    run.add_argument(
        "--keep-in", metavar="FOLDER", help="where the plan keeps what it stores"
    )

    for command_parser in (curate, similarity, word2vec, seed_spread, study, run):
        _add_splitter_options(command_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Invalid arguments exit with a usage message before Spark is started."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        args.command is _run_analysis
        and args.keep_in
        and not accepts_parameter(args.plan, "folder")
    ):
        parser.error(f"{args.plan} stores nothing, so it takes no --keep-in")
    if (
        args.command is _run_analysis
        and _has_splitter_options(args)
        and not accepts_parameter(args.plan, "splitter")
    ):
        parser.error(f"{args.plan} takes no splitter")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linernotes").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session("linernotes")
    try:
        result = args.command(spark, args)
    except FileExistsError as error:
        print(f"linernotes: error: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0

"""End-to-end study pipeline over raw files. Each stage persists its output for the next."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes import folders
from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.jobs import stages
from linernotes.kernels.skip_gram import SkipGramConfig
from linernotes.operators.activity import ActivityThresholds
from linernotes.operators.classes import get_most_reviewed_product, get_product_classes
from linernotes.operators.encoders import SentenceEncoder
from linernotes.operators.sentences import compute_sentence_totals
from linernotes.schema import CLASS_KEYS
from linernotes.sources.commits import commit, list_commits
from linernotes.sources.curated_tsv import read_curated_reviews

logger = logging.getLogger(__name__)


@dataclass
class Study:
    """Profile, curate by the profile's medians, then run both similarity analyses on one product.

    Every stage commits its output under ``work_folder``. A restarted run skips the committed
    stages and ignores any partial output from an interrupted one.
    """

    spark: SparkSession
    input_path: str
    work_folder: str
    encoder: SentenceEncoder
    product_id: str | None = None
    splitter: Splitter = STANDARD_SPLITTER
    how: SkipGramConfig = SkipGramConfig()
    quoted: bool = False

    def run(self) -> DataFrame:
        """Run any remaining stages and return one summary row for each class of the product."""
        self._claim_work_folder()
        return self._report("summary", self._summarize)

    def _claim_work_folder(self) -> None:
        """Record a hash of the arguments, or raise if the work folder has a different one."""
        encoder_config = type(self.encoder).__name__, self.encoder.dimensions
        settings = encoder_config, self.splitter.fingerprint, self.how, self.quoted
        args_repr = repr((self.input_path, self.product_id, settings))
        args_hash = hashlib.sha256(args_repr.encode()).hexdigest()
        stored_hashes = folders.list_dir(self.spark, f"{self.work_folder}/_study")
        if not stored_hashes:
            folders.create_file(self.spark, f"{self.work_folder}/_study/{args_hash}")
        elif stored_hashes != [args_hash]:
            raise FileExistsError(
                f"{self.work_folder} holds a study with other arguments."
            )

    def _stage(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Return the path of a stage's committed output, running the stage first if needed."""
        stage_dir = f"{self.work_folder}/{name}"
        if commits := list_commits(self.spark, stage_dir):
            logger.info("Stage %s is already finished", name)
            return commits[0].path
        return commit(self.spark, stage_dir, 0, "output", write_fn).path

    def _report(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        return self.spark.read.parquet(
            self._stage(name, lambda path: build_fn().write.parquet(path))
        )

    @cached_property
    def _thresholds(self) -> ActivityThresholds:
        profile_df = self._report(
            "profile",
            lambda: stages.profile_files(self.spark, self.input_path, self.quoted),
        )
        metrics = {row.metric: row.metric_value or 0.0 for row in profile_df.collect()}
        return ActivityThresholds(
            metrics["median_per_customer"], metrics["median_per_product"]
        )

    @cached_property
    def _curated_path(self) -> str:
        def write_curation_output(path: str) -> None:
            paths = self.input_path, f"{path}/lines"
            length_ranking_df = stages.curate_files(
                self.spark,
                *paths,
                self._thresholds,
                splitter=self.splitter,
                quoted=self.quoted,
            )
            length_ranking_df.write.parquet(f"{path}/longest")

        return f"{self._stage('curation', write_curation_output)}/lines"

    def _summarize(self) -> DataFrame:
        spark = self.spark
        path = self._curated_path
        splitter = self.splitter
        curated_df = read_curated_reviews(spark, path)
        product_id = (
            get_most_reviewed_product(curated_df)
            if self.product_id is None
            else self.product_id
        )
        encoder_df = self._report(
            "similarity",
            lambda: stages.run_encoder_similarity(
                spark, path, self.encoder, product_id, splitter
            ),
        )
        word2vec_df = self._report(
            "word2vec",
            lambda: stages.run_word2vec_similarity(
                spark, path, product_id, splitter, self.how
            ),
        )
        centers_df = encoder_df.filter(F.col("place") == 0).select(
            *CLASS_KEYS, "avg_distance", "sentence"
        )
        # A class whose words are all out of vocabulary has no centre, and all its distances are 0.
        default_distance = F.when(F.col("n_sentences") > 1, 0.0)
        classes_df = get_product_classes(
            read_curated_reviews(spark, path, product_id), product_id
        )
        return (
            compute_sentence_totals(classes_df, CLASS_KEYS, splitter)
            .join(centers_df, list(CLASS_KEYS), "left")
            .join(
                word2vec_df.select(*CLASS_KEYS, "avg_distance"),
                list(CLASS_KEYS),
                "left",
            )
            .select(
                *CLASS_KEYS,
                F.lit(self._thresholds.customer).alias("customer_threshold"),
                F.lit(self._thresholds.product).alias("product_threshold"),
                F.lit(curated_df.count()).cast("bigint").alias("n_curated"),
                "n_sentences",
                F.coalesce(centers_df["avg_distance"], default_distance).alias(
                    "encoder_avg_distance"
                ),
                F.col("sentence").alias("center_sentence"),
                "n_tokenized",
                word2vec_df["avg_distance"].alias("word2vec_avg_distance"),
            )
        )

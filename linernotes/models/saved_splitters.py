"""Save and load splitters by fingerprint, so a stored table can reference the splitter it used."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linernotes.functions.splitters import (
    STANDARD_SPLITTER,
    AbbreviationSplitter,
    Splitter,
)
from linernotes.models.boundaries import BoundaryModel
from linernotes.sources.commits import commit, list_commits

_LISTED, _TRAINED = "listed", "trained"


def save_splitter(spark: SparkSession, splitter: Splitter, folder: str) -> None:
    """Save a splitter under ``folder``, unless it is the standard splitter or is already saved."""
    splitter_path = f"{folder}/{splitter.fingerprint}"
    if splitter == STANDARD_SPLITTER or list_commits(spark, splitter_path):
        return
    if isinstance(splitter, BoundaryModel):
        commit(spark, splitter_path, 0, _TRAINED, splitter.save)
    elif isinstance(splitter, AbbreviationSplitter):
        word_col = F.explode(
            F.lit(list(splitter.abbreviations)).cast("array<string>")
        ).alias("word")
        commit(
            spark,
            splitter_path,
            0,
            _LISTED,
            spark.range(0, 1, 1, 1).select(word_col).write.parquet,
        )
    else:
        raise TypeError(f"A {type(splitter).__name__} cannot be saved.")


def load_splitter(spark: SparkSession, fingerprint: str, folder: str) -> Splitter:
    """Load the splitter with the given fingerprint."""
    if fingerprint == STANDARD_SPLITTER.fingerprint:
        return STANDARD_SPLITTER
    splitter_commit = list_commits(spark, f"{folder}/{fingerprint}")[0]
    if splitter_commit.kind == _TRAINED:
        return BoundaryModel.load(spark, splitter_commit.path)
    return AbbreviationSplitter(
        [row.word for row in spark.read.parquet(splitter_commit.path).collect()]
    )

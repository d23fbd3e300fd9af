"""Select products and assign their reviews to a positive or negative sentiment class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.ratings import sentiment
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import Lookup


def assign_sentiment_classes(df: DataFrame) -> DataFrame:
    """Add ``sentiment``, keeping only rows with a product id and a positive or negative rating."""
    labeled_df = df.withColumn("sentiment", sentiment(F.col("star_rating")))
    return labeled_df.filter(
        F.col("product_id").isNotNull() & F.col("sentiment").isNotNull()
    )


def get_largest_products(sizes: DataFrame, k: int) -> list[str]:
    """Return the top ``k`` non-null ids by size from a ``(product_id, size)`` table.

    Ties are broken by ascending product id.
    """
    valid_df = sizes.toDF("product_id", "size").filter(F.col("product_id").isNotNull())
    return [
        row.product_id for row in valid_df.orderBy(F.desc("size"), "product_id").take(k)
    ]


def get_most_reviewed_product(reviews: DataFrame) -> str | None:
    """Return the id of the product with the most rows, or None if no row has a product id."""
    return next(
        iter(get_largest_products(reviews.groupBy("product_id").count(), 1)), None
    )


def get_product_classes(reviews: DataFrame, product_id: str | None = None) -> DataFrame:
    """Return the positive and negative reviews of one product, by default the most reviewed.

    The result is rebalanced and checkpointed so that downstream steps avoid a full scan.
    """
    if product_id is None:
        product_id = get_most_reviewed_product(reviews)
    labeled_df = assign_sentiment_classes(
        reviews.filter(F.col("product_id") == product_id)
    )
    return checkpoint(labeled_df.hint("rebalance"))


def filter_requested_products(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep rows whose ``product_id`` appears in ``requests``, ignoring duplicate requests."""
    requested_ids = Lookup.of(requests.select("product_id").distinct())
    return requested_ids.join_onto(df, ["product_id"], "semi").select(*df.columns)

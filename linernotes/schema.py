"""Column names and types shared by the whole library."""

REVIEW_TYPES = {
    "customer_id": "bigint",
    "review_id": "string",
    "product_id": "string",
    "star_rating": "int",
    "review_body": "string",
}
REVIEW_COLUMNS = tuple(REVIEW_TYPES)
REVIEW_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REVIEW_TYPES.items()
)

# A class is the set of one product's reviews with the same sentiment (positive or negative).
CLASS_KEYS = ("product_id", "sentiment")

# The columns that identify a sentence, in tie-breaking order.
SENTENCE_IDS = ("review_id", "sentence_pos", "sentence")

# The key column of each entity type used in activity counts.
ENTITY_KEYS = {"customer": "customer_id", "product": "product_id"}

STAR_RATINGS = (1, 2, 3, 4, 5)

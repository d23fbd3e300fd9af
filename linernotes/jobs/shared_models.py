"""Train one Word2Vec model per sentiment across all products, so their classes are comparable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.kernels.skip_gram import SkipGramConfig
from linernotes.models.word2vec import WordModels, checkpoint_training_sentences
from linernotes.schema import CLASS_KEYS
from linernotes.sources.stored import StoredTable

WORD_VECTOR_SCHEMA = (
    "sentiment string, word string, n_uses bigint, vector array<double>"
)


def build_shared_model_report(
    sentences: DataFrame, path: str, how: SkipGramConfig = SkipGramConfig()
) -> DataFrame:
    """Train both models, save their word vectors to ``path``, and use those to score each class.

    Returns ``n_sentences``, ``model_words`` (vocabulary size) and ``avg_distance`` per class.
    """
    sentences = checkpoint_training_sentences(sentences, CLASS_KEYS)
    table = StoredTable(sentences.sparkSession, path, WORD_VECTOR_SCHEMA)
    table.replace(WordModels.fit(sentences, ["sentiment"], how).vectors)
    saved_models = WordModels(table.read(), ("sentiment",), how.dimensions)
    vocab_sizes = saved_models.sizes().withColumnRenamed("n_words", "model_words")
    distances = saved_models.average_distances(sentences, CLASS_KEYS)
    # Safe to broadcast: one row per sentiment, so two rows at most.
    distances = distances.join(F.broadcast(vocab_sizes), "sentiment")
    return distances.select(*CLASS_KEYS, "n_sentences", "model_words", "avg_distance")

"""Skip-gram with hierarchical softmax (Mikolov et al., 2013), trained within a single task."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linernotes.kernels.arrow import tokenize_texts, to_lists, to_matrix
from linernotes.kernels.huffman import HuffmanTree

# As in MLlib, the learning rate decays at a fixed word interval, down to a minimum fraction of its
# initial value.
_WORDS_PER_RATE_UPDATE = 10_000
_MIN_LEARNING_RATE_FRACTION = 0.0001

_MAX_PAIRS_PER_STEP = 1024

# Generating pairs takes several times more memory than storing them, so it is done in chunks.
_TOKENS_PER_PIECE = 16_384

# An overshoot in one training step is corrected by the next. A shard merge has no such follow-up,
# and all words and nodes correct the same errors at once, so merges need stronger damping.
_MERGE_DAMPING_FACTOR = 16


@dataclass(frozen=True)
class SkipGramConfig:
    """Hyperparameters. All words are kept, and the learning rate decays linearly over one epoch."""

    dimensions: int = 10
    window: int = 5
    rate: float = 0.025
    seed: int = 0


@dataclass(frozen=True)
class EpochSpan:
    """The fractional range ``begin`` to ``end`` of an epoch over a model's ``n_tokens`` tokens."""

    n_tokens: int
    begin: float = 0.0
    end: float = 1.0

    def rate_share(self, progress: float) -> float:
        """Return the learning rate multiplier at ``progress`` (0 to 1) through this span."""
        n_seen = self.n_tokens * (self.begin + progress * (self.end - self.begin))
        return max(
            1
            - n_seen // _WORDS_PER_RATE_UPDATE * _WORDS_PER_RATE_UPDATE / self.n_tokens,
            _MIN_LEARNING_RATE_FRACTION,
        )


def compute_damping(stiffness: np.ndarray) -> np.ndarray:
    """Return the factor that scales a sum of batched updates to approximate sequential updates.

    A vector's ``stiffness`` is the sum of learning rate times curvature over its updates. At 0 the
    updates are independent. As it grows, earlier updates leave less error for later ones to fix.
    """
    stiffness = np.maximum(stiffness, 1e-12)
    return -np.expm1(-stiffness) / stiffness


def init_word_vectors(words: Sequence[str], how: SkipGramConfig) -> np.ndarray:
    """Initialize vectors with small pseudorandom values that depend only on the word and seed."""
    hashes = (hashlib.shake_128(f"{how.seed} {word}".encode()) for word in words)
    random_bytes = b"".join(
        word_hash.digest(4 * how.dimensions) for word_hash in hashes
    )
    uniform = np.frombuffer(random_bytes, "<u4").reshape(-1, how.dimensions) / 2**32
    return (uniform - 0.5) / how.dimensions


def train_model(sentences: pa.Table, how: SkipGramConfig) -> pa.Table:
    """Count words, build the Huffman tree and train a model on all of its ``normalized`` texts."""
    how = replace(how, seed=sentences["model_seed"][0].as_py())
    rng = np.random.default_rng(how.seed % 2**32)
    words, token_ids, sentence_ids = _shuffle_and_tokenize(sentences, rng)
    counts = np.bincount(token_ids)
    tree = HuffmanTree.of(*np.unique(counts, return_counts=True))
    paths = tree.paths(np.lexsort((pc.rank(pa.array(words)), counts)).argsort())
    vectors = np.zeros((2 * len(words), how.dimensions), np.float32)
    word_vectors, node_vectors = np.split(vectors, 2)
    word_vectors[:] = init_word_vectors(words, how)
    pairs = generate_context_pairs(sentence_ids, how.window, rng, token_ids)
    train(
        word_vectors, node_vectors, paths, *pairs, how.rate, EpochSpan(len(token_ids))
    )
    return pa.table(
        {
            "word": words,
            "n_uses": counts,
            "vector": to_lists(word_vectors.astype(float)),
        }
    )


def train_shard(sentences: pa.Table, items: pa.Table, how: SkipGramConfig) -> pa.Table:
    """Train one shard of a round, starting from the current ``vector`` of its words and nodes.

    Returns each item's ``stiffness`` and ``pull`` (its undamped update). Damping the total pull of
    all shards by their total stiffness approximates the update from one sequential run over them.
    """
    (metadata,) = sentences.drop_columns("normalized")[:1].to_pylist()
    rng = np.random.default_rng(
        [metadata["model_seed"] % 2**32, metadata["round"], metadata["shard"]]
    )
    words, token_ids, sentence_ids = _shuffle_and_tokenize(sentences, rng)
    items = items.sort_by(
        [("is_node", "ascending"), ("item", "ascending")]
    ).combine_chunks()
    token_ids = pc.index_in(words, items["word"].chunk(0)).to_numpy()[token_ids]
    paths = items["path"].chunk(0)[: len(words)]
    nodes, branches = np.divmod(paths.flatten().to_numpy(), 2)
    local_steps = (
        2 * items["item"].to_numpy()[len(words) :].searchsorted(nodes) + branches
    )

    initial_vectors = to_matrix(items["vector"], how.dimensions).astype(np.float32)
    vectors = initial_vectors.copy()
    stiffness = _MERGE_DAMPING_FACTOR * train(
        *np.split(vectors, [len(words)]),
        pa.ListArray.from_arrays(paths.offsets, local_steps),
        *generate_context_pairs(sentence_ids, how.window, rng, token_ids),
        how.rate,
        EpochSpan(metadata["n_tokens"], metadata["begin"], metadata["end"]),
    )
    updates = to_lists(
        (vectors - initial_vectors) / compute_damping(stiffness)[:, None]
    )
    item_keys = items.select(["model", "is_node", "item"])
    return item_keys.append_column("stiffness", pa.array(stiffness)).append_column(
        "pull", updates
    )


def train(
    word_vectors: np.ndarray,
    node_vectors: np.ndarray,
    paths: pa.ListArray,
    contexts: np.ndarray,
    targets: np.ndarray,
    learning_rate: float,
    epoch_span: EpochSpan,
) -> np.ndarray:
    """Update the vectors in place with one pass over the (context, target) pairs.

    Updates are summed per mini-batch and damped to prevent overshooting. Returns the stiffness of
    each word, followed by that of each node.
    """
    path_ends = paths.offsets.to_numpy()[1:]
    path_lengths = paths.value_lengths().to_numpy()
    path_nodes, branches = np.divmod(paths.values.to_numpy(), 2)
    labels = (2 * branches - 1).astype(np.float32)
    stiffness = np.zeros(len(word_vectors) + len(node_vectors))

    batch_size = min(_MAX_PAIRS_PER_STEP, 2 * math.isqrt(epoch_span.n_tokens) - 1)
    for start in range(0, len(targets), batch_size):
        context = contexts[start : start + batch_size]
        target = targets[start : start + batch_size]
        # Each context word predicts every branch on its target's Huffman path.
        lengths = path_lengths[target]
        path_idx = np.repeat(path_ends[target] - lengths.cumsum(), lengths)
        path_idx += np.arange(len(path_idx))
        words, word_idx = _factorize(context)
        nodes, node_idx = _factorize(path_nodes[path_idx])
        word_idx = np.repeat(word_idx, lengths)
        inputs = word_vectors.take(words, axis=0)
        outputs = node_vectors.take(nodes, axis=0)

        # Express the sigmoid in terms of tanh to avoid overflow.
        flat_idx = word_idx * len(nodes) + node_idx
        predictions = np.tanh((inputs / 2 @ outputs.T).take(flat_idx))
        batch_rate = learning_rate * epoch_span.rate_share(start / len(targets))
        gradient = np.zeros((len(words), len(nodes)), np.float32)
        np.add.at(
            gradient.ravel(),
            flat_idx,
            (labels[path_idx] - predictions) * (batch_rate / 2),
        )

        # Correcting a wrong prediction crosses the sigmoid's steepest point, so use that slope.
        # The curvature is spread over several directions, and about half lies along the update.
        slopes = (1 - np.maximum(predictions * labels[path_idx], 0) ** 2) * (
            batch_rate / 8
        )
        word_stiffness = np.bincount(
            word_idx, slopes * (outputs**2).sum(axis=1)[node_idx], len(words)
        )
        node_stiffness = np.bincount(
            node_idx, slopes * (inputs**2).sum(axis=1)[word_idx]
        )
        word_vectors[words] = (
            inputs + gradient @ outputs * compute_damping(word_stiffness)[:, None]
        )
        node_vectors[nodes] = (
            outputs + gradient.T @ inputs * compute_damping(node_stiffness)[:, None]
        )
        stiffness[words] += word_stiffness
        stiffness[len(word_vectors) + nodes] += node_stiffness
    return stiffness


def generate_context_pairs(
    sentence_ids: np.ndarray,
    window: int,
    rng: np.random.Generator,
    token_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Generate (context, target) pairs within each sentence, using a random window size per target.

    Returns two parallel arrays of ids from ``token_ids``, or of token positions if it is omitted.
    """
    token_ids = np.arange(len(sentence_ids)) if token_ids is None else token_ids
    offsets = np.arange(-window, window + 1)
    window_sizes = rng.integers(1, window + 1, (len(sentence_ids), 1))
    padded = np.pad(sentence_ids, window, constant_values=-1)
    neighbor_sentence_ids = np.lib.stride_tricks.sliding_window_view(
        padded, len(offsets)
    )

    def build_pair_mask(start: int) -> np.ndarray:
        chunk = slice(start, start + _TOKENS_PER_PIECE)
        in_window = (abs(offsets) <= window_sizes[chunk]) & (offsets != 0)
        return in_window & (neighbor_sentence_ids[chunk] == sentence_ids[chunk, None])

    chunk_starts = range(0, len(token_ids), _TOKENS_PER_PIECE)
    bounds = np.cumsum(
        [0, *(np.count_nonzero(build_pair_mask(start)) for start in chunk_starts)]
    )
    contexts, targets = np.empty((2, bounds[-1]), token_ids.dtype)
    for start, pair_start, pair_end in zip(chunk_starts, bounds, bounds[1:]):
        positions, offset_idx = np.nonzero(build_pair_mask(start))
        contexts[pair_start:pair_end] = token_ids[
            start + positions + offsets[offset_idx]
        ]
        targets[pair_start:pair_end] = token_ids[start + positions]
    return contexts, targets


def _shuffle_and_tokenize(
    sentences: pa.Table, rng: np.random.Generator
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Shuffle the texts, independently of the input row order, and apply ``tokenize_texts``."""
    texts = sentences["normalized"].combine_chunks().sort()
    return tokenize_texts(texts.take(rng.permutation(len(texts))))


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices, like ``np.unique`` but without sorting."""
    index = np.zeros(values.max(initial=0) + 1, np.intp)
    index[values] = 1
    distinct = np.flatnonzero(index > 0)
    index[distinct] = np.arange(len(distinct))
    return distinct, index[values]

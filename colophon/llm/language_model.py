"""Score whole documents with a recurrent language model trained on the corpus.

Tokens are ASCII-lowercased words, plus one end token per document. The most frequent words get
their own network symbols. Other words are predicted in two steps: the network predicts the suffix
class, and corpus counts give the word's probability within that class. This keeps the network size
fixed while the vocabulary table grows with the corpus.

Training runs for one epoch, split into a few stages. In each stage, every task starts from the same
weights and trains on its own partition, then the weights are averaged (iterative parameter mixing;
McDonald, Hall and Mann 2010).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.batches import to_list_array
from colophon.lineage import materialize
from colophon.llm.hashing import TokenizedTexts, rebatch_by_text_size
from colophon.llm.recurrent import END, Trainer, Network, NetworkShape
from colophon.llm.staging import low_footprint_execution, staging
from colophon.operators.skew import skew_join
from colophon.sources.folders import workspace
from colophon.sources.tables import write_parquet

NUM_ENDINGS = 256
"""Number of suffix classes. A token is a word hash with its low byte replaced by a suffix hash."""
END_TOKEN = 0

_BLOCK_TOKENS = 2**21


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Documents are split into ``stages`` that double in size. Backpropagation is truncated to
    ``window_steps`` tokens, over up to ``max_lanes`` parallel sequences. Counts for at most
    ``held_words`` frequent words are broadcast and the rest are joined; this limit only affects
    scores if it leaves too few words to fill the network's symbols.
    """

    shape: NetworkShape = NetworkShape()
    stages: int = 4
    window_steps: int = 16
    max_lanes: int = 256
    rate: float = 0.01
    held_words: int = 2**19
    seed: int = 0


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield blocks of documents as (non-text columns, flattened tokens, tokens per document)."""

    def concat_chunks(chunks: list) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        rows, tokens, lengths = zip(*chunks)
        return pa.concat_batches(rows), np.concatenate(tokens), np.concatenate(lengths)

    buffer = []
    num_tokens = 0
    suffix_mask = np.uint64(NUM_ENDINGS - 1)
    for chunk in rebatch_by_text_size(batches):
        words = TokenizedTexts(chunk["text"])
        tokens = (
            words.hashes & ~suffix_mask | words.ending_hashes(3) & suffix_mask
        ).view(np.int64)
        tokens = np.insert(tokens, words.bounds[1:], END_TOKEN)
        buffer.append((chunk.drop_columns(["text"]), tokens, np.diff(words.bounds) + 1))
        num_tokens += len(tokens)
        if num_tokens >= _BLOCK_TOKENS:
            yield concat_chunks(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield concat_chunks(buffer)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens, _ in _iter_token_blocks(batches):
        yield pa.record_batch(
            dict(zip(("token", "count"), np.unique(tokens, return_counts=True)))
        )


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast subset of token counts: the end token, then words by descending count.

    The first ``num_listed`` tokens have their own symbols. The remaining symbols represent suffix
    classes, and ``ending_mass`` is the total smoothed count of the other words in each class.
    """

    tokens: np.ndarray
    counts: np.ndarray
    num_listed: int
    ending_mass: np.ndarray
    num_tokens: int
    num_distinct: int

    @classmethod
    def of(cls, counts: DataFrame, config: TrainingConfig) -> "Vocabulary":
        """Build a vocabulary from a ``(token, count)`` DataFrame."""
        # A corpus of n tokens has at most sqrt(2n) distinct counts.
        histogram = (
            counts.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .to_pandas()
        )
        histogram = histogram.sort_values("count", ascending=False)
        excluded_counts = histogram["count"][
            histogram["words"].cumsum() > config.held_words
        ]
        is_frequent = F.col("count") > int(excluded_counts.to_numpy().max(initial=0))
        top_tokens = counts.where(is_frequent | (F.col("token") == END_TOKEN)).toArrow()
        top_tokens = top_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        tokens = top_tokens["token"].to_numpy()
        token_counts = top_tokens["count"].to_numpy()
        is_end = tokens == END_TOKEN
        tokens = np.insert(tokens[~is_end], END, END_TOKEN)
        token_counts = np.insert(token_counts[~is_end], END, token_counts[is_end].sum())

        num_listed = config.shape.symbols - NUM_ENDINGS
        mass = np.ones(NUM_ENDINGS, np.int64)
        words = counts.where(F.col("token") != END_TOKEN)
        suffix_counts = words.groupBy(F.pmod("token", NUM_ENDINGS)).agg(
            F.sum(F.col("count") + 1)
        )
        for suffix, smoothed_count in suffix_counts.collect():
            mass[suffix] += smoothed_count
        np.subtract.at(
            mass, tokens[1:num_listed] % NUM_ENDINGS, token_counts[1:num_listed] + 1
        )
        num_tokens = histogram["count"] @ histogram["words"]
        num_distinct = histogram["words"].sum()
        return cls(
            tokens, token_counts, num_listed, mass, int(num_tokens), int(num_distinct)
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its rank in this vocabulary (-1 if absent)."""
        ranks = self._index.get_indexer(tokens)
        is_listed = (ranks >= 0) & (ranks < self.num_listed)
        return (
            np.where(is_listed, ranks, self.num_listed + (tokens & NUM_ENDINGS - 1)),
            ranks,
        )

    def symbol_frequencies(self) -> np.ndarray:
        """Return each symbol's smoothed count, or zero if a small corpus leaves it unused."""
        smoothed = self.counts[: self.num_listed] + 1
        return np.concatenate(
            [smoothed, np.zeros(self.num_listed - len(smoothed)), self.ending_mass]
        )


def _train_stage(
    texts: DataFrame,
    broadcast_vocab: Broadcast,
    weights: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Train each partition from ``weights`` and average the results, weighted by token count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(config.shape, weights.copy())
        trainer = Trainer(network, config.rate, config.window_steps, config.max_lanes)
        vocabulary = Vocabulary(**broadcast_vocab.value)
        num_tokens = 0
        for _, tokens, _ in _iter_token_blocks(batches):
            trainer.learn(vocabulary.look_up(tokens)[0])
            num_tokens += len(tokens)
        if num_tokens:
            weighted = np.append(network.weights.astype(np.float64), 1) * num_tokens
            yield pa.record_batch({"weighted": [weighted.tobytes()]})

    with low_footprint_execution(texts.sparkSession):
        results = texts.mapInArrow(train_partition, "weighted binary").rdd
        vectors = results.map(lambda row: np.frombuffer(row.weighted))
        totals = vectors.treeAggregate(np.zeros(1), add, add, depth=3)
    return (totals[:-1] / totals[-1]).astype(np.float32) if totals[-1] else weights


def _score_block(
    tokens: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary, network: Network
) -> dict[str, np.ndarray | pa.Array]:
    """Compute partial scores per document, omitting counts of non-broadcast (``rare``) tokens."""
    symbols, ranks = vocabulary.look_up(tokens)
    starts = np.cumsum(lengths) - lengths
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)[ranks]
    log_mass = np.append(
        np.zeros(vocabulary.num_listed), np.log10(vocabulary.ending_mass)
    )
    in_class_log_probs = np.where(
        symbols < vocabulary.num_listed, 0, log_counts - log_mass[symbols]
    )
    log_total = math.log10(vocabulary.num_tokens + vocabulary.num_distinct + 1)
    network_log_probs = network.log_likelihoods(symbols, lengths) / math.log(10)
    return {
        "n_tokens": lengths,
        "n_known": np.add.reduceat(log_counts > 0, starts, dtype=np.int64),
        "base_score": np.add.reduceat(log_counts, starts) - lengths * log_total,
        "score": np.add.reduceat(in_class_log_probs, starts) + network_log_probs,
        "rare": to_list_array(
            tokens[ranks < 0], np.add.reduceat(ranks < 0, starts, dtype=np.int64)
        ),
    }


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the full token count table, broadcast vocabulary and network weights."""

    counts: DataFrame
    vocabulary: Broadcast
    shape: NetworkShape
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on every token in a ``(doc_id, text)`` DataFrame.

        Null text is treated as empty, and duplicate rows each count. Empty input leaves the model
        at its initial weights. The weights depend on the seed and the input partitioning.
        """
        spark = docs.sparkSession
        partial_counts = docs.select("text").mapInArrow(
            _count_tokens, "token long, count long"
        )
        with low_footprint_execution(spark):
            counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
            counts = write_parquet(counts, workspace(spark, "counts"))
        vocabulary = Vocabulary.of(counts, config)
        # Broadcast a dict, since the object itself would require this package on the executors.
        broadcast_vocab = spark.sparkContext.broadcast(asdict(vocabulary))
        frequencies = vocabulary.symbol_frequencies()
        weights = Network.initial(config.shape, frequencies, config.seed).weights
        bucket = (
            F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), 2**config.stages - 1) + 1
        )
        for stage in range(config.stages):
            texts = docs.where(F.shiftright(bucket, stage) == 1).select("text")
            weights = _train_stage(texts, broadcast_vocab, weights, config)
        return cls(counts, broadcast_vocab, config.shape, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for each row.

        ``score`` is the log10 probability of the full text, including the end token. ``base_score``
        is the same under an add-one smoothed unigram model. ``n_known`` counts the document's
        tokens that were seen in training, and ``train_tokens`` is the training corpus size. Unseen
        words in the same suffix class count as a single outcome.

        Null or blank text contains only the end token. Rows are scored independently, regardless
        of ID. Other columns are ignored.
        """
        broadcast_vocab = self.vocabulary
        shape = self.shape
        weights = self.weights

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = Vocabulary(**broadcast_vocab.value)
            network = Network(shape, weights)
            for rows, tokens, lengths in _iter_token_blocks(batches):
                partial_scores = _score_block(tokens, lengths, vocabulary, network)
                yield pa.record_batch({"doc_id": rows["doc_id"], **partial_scores})

        score_ddl = "n_tokens long, n_known long, base_score double, score double, rare array<long>"
        schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {score_ddl}"
        with staging(docs.sparkSession) as stage:
            scored = docs.select("doc_id", "text").mapInArrow(score_partition, schema)
            scored = stage(scored.withColumn("row", F.monotonically_increasing_id()))
            rare_tokens = scored.select("row", F.explode("rare").alias("token"))
            rare_stats = (
                skew_join(rare_tokens, self.counts, ["token"])
                .groupBy("row")
                .agg(
                    F.count("*").alias("known"),
                    F.sum(F.log10(F.col("count") + 1)).alias("logs"),
                )
            )
            return materialize(
                scored.join(rare_stats, "row", "left").select(
                    "doc_id",
                    "n_tokens",
                    (F.col("n_known") + F.zeroifnull("known")).alias("n_known"),
                    F.lit(broadcast_vocab.value["num_tokens"])
                    .cast("long")
                    .alias("train_tokens"),
                    (F.col("base_score") + F.zeroifnull("logs")).alias("base_score"),
                    (F.col("score") + F.zeroifnull("logs")).alias("score"),
                )
            )

"""Tests for the GRU against its equations, and for scores on unigram counts and held-out text."""

import math
import pickle
import zlib
from collections import Counter

import numpy as np
import pytest

from colophon.llm import queries
from colophon.llm.language_model import LanguageModel, TrainingConfig
from colophon.llm.recurrent import END, Trainer, Network, NetworkShape, ForwardPass
from tests.helpers import read_stored_rows
from tests.llm.corpora import TextGenerator, ascii_lower, make_documents_df, split_words

TINY_SHAPE = NetworkShape(classes=3, class_size=4, embedding=2, hidden=3)


def random_network():
    n_weights = sum(map(math.prod, TINY_SHAPE.parts))
    return Network(TINY_SHAPE, np.random.default_rng(0).normal(0, 0.7, n_weights))


def stepwise_log_likelihood(network, symbols):
    state = np.zeros(TINY_SHAPE.hidden)
    previous = END
    log_likelihood = 0
    for symbol in symbols:
        input_proj = (
            network.from_input @ network.embed[previous] + network.bias[:, 0]
        ).reshape(3, -1)
        hidden_proj = (network.from_state @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, TINY_SHAPE.class_size)
        for layer, target in (network.to_class, class_id), (
            network.to_member[class_id],
            member_id,
        ):
            exp_logits = np.exp(layer @ np.append(state, 1))
            log_likelihood += math.log(exp_logits[target] / exp_logits.sum())
        previous = symbol
    return log_likelihood


def check_counts(scores, rows, training_texts):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    smoothed_total = total + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
            sum(
                math.log10((counts[token] + 1) / smoothed_total)
                for token in tokenize(text)
            ),
        )
        for doc_id, text in rows
    ]
    actual = [
        (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scores
    ]
    assert sorted(actual, key=repr) == [
        (*exact_fields, pytest.approx(base_score, 1e-9))
        for *exact_fields, base_score in sorted(expected, key=repr)
    ]
    assert all(-math.inf < row.score < 0 for row in scores)


def test_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(0, TINY_SHAPE.symbols, (2, 6, 5))
    state = rng.normal(size=(TINY_SHAPE.hidden, 5))
    loss_mask = rng.random((6, 5)) < 0.8

    def loss(weights):
        forward_pass = ForwardPass(Network(TINY_SHAPE, weights), state, inputs, targets)
        return -forward_pass.log_probabilities[loss_mask].sum()

    steps = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (loss(network.weights + step) - loss(network.weights - step)) / 2e-6
        for step in steps
    ]

    assert END in inputs[1:]
    assert ForwardPass(network, state, inputs, targets).gradient(
        loss_mask
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_hidden_state_resets_only_at_document_boundaries():
    network = random_network()
    rng = np.random.default_rng(2)
    lengths = np.array([1, 9000, 3, 700, 1, 700, *rng.integers(1, 30, 50)])
    docs = [
        np.append(rng.integers(1, TINY_SHAPE.symbols, length - 1), END)
        for length in lengths
    ]

    scores = network.log_likelihoods(np.concatenate(docs), lengths)

    assert scores == pytest.approx(
        [stepwise_log_likelihood(network, doc) for doc in docs], 1e-10
    )


def test_network_learns_multi_step_dependencies():
    rng = np.random.default_rng(3)
    symbols = np.concatenate(
        [[first, 3, 3, 3, first + 3, END] for first in rng.integers(1, 3, 4000)]
    )
    network = Network.initial(NetworkShape(2, 3, 4, 8), np.bincount(symbols), seed=0)

    Trainer(network, rate=0.02, window_steps=12, max_lanes=4).learn(symbols)

    eval_symbols = np.array([1, 3, 3, 3, 4, END, 1, 3, 3, 3, 5, END])
    valid_prob, invalid_prob = np.exp(
        network.log_likelihoods(eval_symbols, np.array([6, 6]))
    )
    assert valid_prob > 0.35 and invalid_prob < 0.02


def test_model_beats_unigram_baseline_on_held_out_sample(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }

    scores = queries.document_likelihood(spark, sample_dir).collect()

    check_counts(
        scores, rows, [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    held_out = [row for row in scores if row.held_out]
    assert {row.doc_id for row in held_out} == held_out_ids
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.1


def test_broadcast_and_joined_counts_give_same_scores_on_edge_cases(spark):
    generator = TextGenerator()
    common_words = generator.words(500)
    texts = [
        " ".join(generator.draws.choices(common_words, range(500), k=90))
        for _ in range(60)
    ]
    texts += [None, "", " \n", "É é E e", generator.text(30_000), "x" * 100_000]
    rows = [*enumerate(texts), (0, texts[0]), (0, "never seen"), (None, texts[1])]
    scores = []
    for max_broadcast_words in (10**6, 200):
        config = TrainingConfig(
            NetworkShape(20, 16, 4, 4), stages=2, held_words=max_broadcast_words
        )
        model = LanguageModel.fit(make_documents_df(spark, rows[:-2], 1), config)
        scores.append(model.score(make_documents_df(spark, rows)).collect())
        check_counts(scores[-1], rows, [text for _, text in rows[:-2]])

    assert sorted(r.score for r in scores[0]) == pytest.approx(
        sorted(r.score for r in scores[1])
    )


def test_model_fitted_on_empty_corpus_can_score(spark):
    model = LanguageModel.fit(make_documents_df(spark, []), TrainingConfig(stages=1))
    rows = [(1, "a b"), (2, None)]

    check_counts(model.score(make_documents_df(spark, rows)).collect(), rows, [])


def test_broadcast_vocabulary_does_not_require_package_on_executors(spark):
    model = LanguageModel.fit(
        make_documents_df(spark, [(1, "a b")]), TrainingConfig(stages=1)
    )

    assert b"colophon" not in pickle.dumps(model.vocabulary.value)

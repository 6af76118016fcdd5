"""The arithmetic of a gated recurrent network (Cho et al. 2014) that predicts the next symbol.

The output is factored into a class and a member of that class (Goodman 2001), so a prediction costs
the square root of the number of symbols. Matrices have one column per position or lane.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

END = 0
"""The symbol that closes a document. The state starts from zero after it."""

_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class NetworkShape:
    """The sizes of a network."""

    classes: int = 48
    class_size: int = 48
    embedding: int = 16
    hidden: int = 16

    @property
    def symbols(self) -> int:
        """How many symbols the network tells apart."""
        return self.classes * self.class_size

    @property
    def parts(self) -> list[tuple[int, ...]]:
        """The shapes of the weight arrays. In the output layers, the last column is the bias."""
        return [
            (self.symbols, self.embedding),
            (3 * self.hidden, self.embedding),
            (3 * self.hidden, self.hidden),
            (3 * self.hidden, 1),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]


def _softmax(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Turn each column into probabilities, in place; return the logarithm of its chosen one."""
    logits -= logits.max(axis=0)
    picked = logits[chosen, np.arange(len(chosen))]
    totals = np.exp(logits, out=logits).sum(axis=0)
    logits /= totals
    return picked - np.log(totals)


class Network:
    """Views on one flat vector of ``weights``, which can be averaged and updated as a whole."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray) -> None:
        self.shape, self.weights = shape, weights
        pieces = np.split(
            weights, np.cumsum([math.prod(part) for part in shape.parts[:-1]])
        )
        views = [piece.reshape(part) for piece, part in zip(pieces, shape.parts)]
        self.embed, self.from_input, self.from_state, self.bias = views[:4]
        self.to_class, self.to_member = views[4:]

    @classmethod
    def initial(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int
    ) -> "Network":
        """A network that predicts each symbol by its frequency, whatever came before."""
        size = sum(map(math.prod, shape.parts))
        network = cls(
            shape, np.random.default_rng(seed).normal(0, 0.2, size).astype(np.float32)
        )
        by_class = frequencies.reshape(shape.classes, shape.class_size) + 1e-6
        network.to_class[:], network.to_member[:], network.bias[:] = 0, 0, 0
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        # Update gates start out with memories from two to some fifty steps.
        network.bias[: shape.hidden, 0] = np.linspace(0, -4, shape.hidden)
        return network

    def blank_state(self, lanes: int) -> np.ndarray:
        """The state before any symbol."""
        return np.zeros((self.shape.hidden, lanes), self.weights.dtype)

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log probability of each of several consecutive documents.

        Each document has a lane, and its state is carried from window to window until it ends.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        inputs = np.roll(symbols, 1)
        state = self.blank_state(len(lengths))
        sums, done = np.zeros(len(lengths)), 0
        while lanes := np.count_nonzero(lengths > done):
            steps = np.arange(
                done, min(done + _SCORING_BATCH_SIZE // lanes + 1, lengths[0])
            )[:, None]
            places = starts[:lanes] + np.minimum(steps, lengths[:lanes] - 1)
            window = ForwardPass(
                self, state[:, :lanes], inputs[places], symbols[places]
            )
            sums[order[:lanes]] += window.log_probabilities.sum(
                axis=0, dtype=np.float64, where=steps < lengths[:lanes]
            )
            state, done = window.last_state, done + len(steps)
        return sums


class ForwardPass:
    """A forward pass over ``inputs`` and ``targets``, with a row per step, a column per lane."""

    def __init__(
        self,
        network: Network,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self._network, self._inputs = network, inputs
        outputs = self._recur(state)
        self.log_probabilities = self._predict(outputs, targets.ravel()).reshape(
            targets.shape
        )

    def _recur(self, state: np.ndarray) -> np.ndarray:
        network = self._network
        size = self._network.shape.hidden
        self._embedded = network.embed.take(self._inputs, axis=0)
        self._carries = (self._inputs != END).astype(state.dtype)
        drives = network.from_input @ self._embedded.transpose(0, 2, 1) + network.bias
        outputs = np.ones((*self._inputs.shape, size + 1), state.dtype)
        self._steps = []
        for drive, carry, output in zip(drives, self._carries, outputs):
            before = state * carry
            echo = network.from_state @ before
            gates = 0.5 + 0.5 * np.tanh(0.5 * (drive[: 2 * size] + echo[: 2 * size]))
            candidate = np.tanh(drive[2 * size :] + gates[size:] * echo[2 * size :])
            state = before + gates[:size] * (candidate - before)
            output[:, :size] = state.T
            self._steps.append((before, echo[2 * size :], gates, candidate))
        self.last_state = state
        return outputs.reshape(-1, size + 1)

    def _predict(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Positions are sorted by their target's class, so each class is one matrix product."""
        network = self._network
        shape = self._network.shape
        self._order = np.argsort(
            (targets // shape.class_size).astype(np.uint16), kind="stable"
        )
        self._outputs = outputs.take(self._order, axis=0)
        self._classes, self._members = np.divmod(targets[self._order], shape.class_size)
        bounds = np.searchsorted(self._classes, np.arange(shape.classes + 1)).tolist()
        self._runs = {
            c: slice(*run) for c, run in enumerate(pairwise(bounds)) if run[0] < run[1]
        }

        self._class_odds = network.to_class @ self._outputs.T
        self._member_odds = np.empty((shape.class_size, len(targets)), outputs.dtype)
        for number, run in self._runs.items():
            layer = network.to_member[number]
            np.matmul(layer, self._outputs[run].T, out=self._member_odds[:, run])
        logs = np.empty(len(targets), outputs.dtype)
        logs[self._order] = _softmax(self._class_odds, self._classes)
        logs[self._order] += _softmax(self._member_odds, self._members)
        return logs

    def gradient(self, counted: np.ndarray) -> np.ndarray:
        """The gradient of the loss at the ``counted`` positions, cut off at the window's start.

        It uses up the window's probabilities, so it can be taken once.
        """
        slopes = Network(self._network.shape, np.zeros_like(self._network.weights))
        self._back_through_steps(self._back_through_output(counted, slopes), slopes)
        return slopes.weights

    def _back_through_output(self, counted: np.ndarray, slopes: Network) -> np.ndarray:
        network = self._network
        positions = np.arange(counted.size)
        ignored = np.flatnonzero(~counted.ravel()[self._order])
        for errors, chosen in (self._class_odds, self._classes), (
            self._member_odds,
            self._members,
        ):
            errors[chosen, positions] -= 1
            errors[:, ignored] = 0
        slopes.to_class[:] = self._class_odds @ self._outputs
        sorted_pulls = self._class_odds.T @ network.to_class
        for number, run in self._runs.items():
            errors = self._member_odds[:, run]
            slopes.to_member[number] = errors @ self._outputs[run]
            sorted_pulls[run] += errors.T @ network.to_member[number]
        positions[self._order] = positions.copy()
        return sorted_pulls.take(positions, axis=0).reshape(*counted.shape, -1)[
            :, :, :-1
        ]

    def _back_through_steps(self, pulls: np.ndarray, slopes: Network) -> None:
        network = self._network
        size = self._network.shape.hidden
        num_steps, lanes = self._inputs.shape
        drives = np.empty((num_steps, 3 * size, lanes), pulls.dtype)
        later = network.blank_state(lanes)
        for step in reversed(range(num_steps)):
            (before, echo, gates, candidate), drive = self._steps[step], drives[step]
            pull = later + pulls[step].T
            renewed = pull * gates[:size]
            drive[2 * size :] = renewed * (1 - candidate * candidate)
            drive[:size] = pull * (candidate - before)
            drive[size : 2 * size] = drive[2 * size :] * echo
            drive[: 2 * size] *= gates * (1 - gates)
            echoed = drive.copy()
            echoed[2 * size :] *= gates[size:]
            slopes.from_state += echoed @ before.T
            later = (pull - renewed + network.from_state.T @ echoed) * self._carries[
                step
            ]

        slopes.bias[:, 0] = drives.sum(axis=0).sum(axis=1)
        slopes.from_input[:] = (drives @ self._embedded).sum(axis=0)
        for feature, values in enumerate(
            (network.from_input.T @ drives).transpose(1, 0, 2)
        ):
            slopes.embed[:, feature] = np.bincount(
                self._inputs.ravel(), values.ravel(), network.shape.symbols
            )


class Trainer:
    """Truncated backpropagation through time with Adam (Kingma and Ba 2015), in place."""

    def __init__(
        self, network: Network, rate: float, window_steps: int, max_lanes: int
    ) -> None:
        self.network = network
        self._rate = rate
        self._window_steps = window_steps
        self._max_lanes = max_lanes
        self._mean, self._square = np.zeros(
            (2, len(network.weights)), network.weights.dtype
        )
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Pass once over consecutive documents, cut into lanes of equal length."""
        lanes = min(math.isqrt(len(symbols) // self._window_steps) + 1, self._max_lanes)
        places = np.arange(math.ceil(len(symbols) / lanes) * lanes).reshape(lanes, -1).T
        state = self.network.blank_state(lanes)
        for first in range(0, len(places), self._window_steps):
            here = np.ascontiguousarray(places[first : first + self._window_steps])
            inputs = symbols.take(here - 1, mode="wrap")
            targets = symbols.take(here, mode="wrap")
            window = ForwardPass(self.network, state, inputs, targets)
            self._update(window.gradient(here < len(symbols)) / here.size)
            state = window.last_state

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        # The tiny terms keep the moments of unused weights from sinking into slow denormal numbers.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-20 - self._square)
        rate = (
            self._rate * math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        )
        self.network.weights -= rate * self._mean / (np.sqrt(self._square) + 1e-5)

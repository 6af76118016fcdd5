"""Hash the words and word runs of an Arrow batch of texts, inside a task.

Words are set apart by ASCII white space, and A-Z count as a-z. A word or run stands for its 64-bit
hash: two texts of a million words each share a false one with a chance of 1 in 18 million.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colophon.batches import Runs, to_list_array

CHUNK_BYTES = 2**19

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers that looks random: the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], num_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recut batches, between rows, so that each holds about ``num_bytes`` of ``text``."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // num_bytes)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
            yield batch[start:end]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class TokenizedTexts:
    """The words of several texts, numbered through.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``j`` begins at byte ``origins[j]`` and has the
    words from ``bounds[j]`` up to ``bounds[j + 1]``. Each text is followed by a line break.
    """

    def __init__(self, texts: pa.Array) -> None:
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        _, offsets, content = pc.ascii_lower(lines).buffers()
        self.origins = np.frombuffer(offsets, np.int32, len(texts) + 1)
        padding = np.full(8, ord(" "), np.uint8)
        self.data = np.append(
            np.frombuffer(content, np.uint8, self.origins[-1]), padding
        )
        blank = (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) < 5)
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.origins)

    def _load(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Up to eight bytes of each stretch as one number."""
        at_every_byte = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return at_every_byte[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self._load(self.starts, self.ends)) + lengths.view(np.uint64)
        longer = np.flatnonzero(lengths > 8)
        rest = Runs.of((lengths[longer] - 1) // 8)
        words = longer[rest.owners]
        shifts = 8 * rest.counting_from(np.ones_like(longer))
        pieces = mix64(self._load(self.starts[words] + shifts, self.ends[words]))
        hashes[longer] += np.add.reduceat(
            mix64(pieces + shifts.view(np.uint64)), rest.starts
        )
        return hashes

    def ending_hashes(self, num_bytes: int) -> np.ndarray:
        """The hash of each word's last bytes."""
        return mix64(
            self._load(np.maximum(self.starts, self.ends - num_bytes), self.ends)
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.starts)
        sums = np.zeros(count + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_HASH_BASE, count), out=sums[1:])
        return sums, _powers(pow(_HASH_BASE, -1, 2**64), count)

    def run_hashes(self, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The hash of the words from each of ``firsts`` up to its stop. No run may be empty."""
        sums, inverse_powers = self._polynomial
        return mix64((sums[stops] - sums[firsts]) * inverse_powers[firsts])

    def line_bounds(self) -> np.ndarray:
        """Like ``bounds``, for the lines of all texts."""
        return np.append(
            0, np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n")))
        )

    def locate(self, firsts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each run of words: its text, and the bytes of that text where it starts and ends."""
        texts = np.searchsorted(self.bounds, firsts, side="right") - 1
        starts = self.starts[firsts]
        ends = self.ends[stops - 1]
        return texts, *(
            (at - self.origins[texts]).astype(np.int32) for at in (starts, ends)
        )


@dataclass(frozen=True)
class ShingleSets:
    """Several sets of shingle hashes, one after the other, each ascending as signed numbers."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedTexts, firsts: np.ndarray, stops: np.ndarray, width: int
    ) -> "ShingleSets":
        """The distinct ``width``-word shingles of each run. A shorter run is one shingle."""
        lengths = stops - firsts
        runs = Runs.of(np.maximum(lengths - width + 1, np.minimum(lengths, 1)))
        starts = runs.counting_from(firsts)
        ends = starts + np.minimum(lengths, width).repeat(runs.lengths)
        values = words.run_hashes(starts, ends).view(np.int64)
        for start, end in pairwise([*runs.starts.tolist(), len(values)]):
            values[start:end].sort()
        fresh = np.ones(len(values), bool)
        fresh[1:] = (values[1:] != values[:-1]) | (runs.owners[1:] != runs.owners[:-1])
        repeats = np.bincount(runs.owners[~fresh], minlength=len(lengths))
        return cls(values[fresh], runs.lengths - repeats)

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """One set per text."""
        words = TokenizedTexts(texts)
        return cls.of(words, words.bounds[:-1], words.bounds[1:], width)

    @property
    def starts(self) -> np.ndarray:
        """Where each set begins in ``values``."""
        return np.cumsum(self.sizes) - self.sizes

    def smallest(self, count: int) -> pa.ListArray:
        """The ``count`` smallest values of each set."""
        runs = Runs.of(np.minimum(self.sizes, count))
        return to_list_array(self.values[runs.counting_from(self.starts)], runs.lengths)

    def digests(self) -> pa.Array:
        """Sixteen bytes per set that are equal for equal sets."""
        halves = np.zeros((len(self.sizes), 2), np.uint64)
        filled = self.sizes > 0
        values = self.values.view(np.uint64)
        for half, terms in enumerate((values, mix64(values))):
            halves[filled, half] = np.add.reduceat(terms, self.starts[filled])
        digests = pa.Array.from_buffers(
            pa.binary(16), len(halves), [None, pa.py_buffer(halves)]
        )
        return digests.cast(pa.binary())

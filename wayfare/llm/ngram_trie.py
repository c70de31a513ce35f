"""A compact two-level trie of word pairs, stored as Elias-Fano sequences.

An Elias-Fano sequence keeps a sorted list of integers in two parts. The low
bits of each value stand in a plain array. The high bits are written in
unary: one set bit per value, and a clear bit each time the high part goes up
by one. The second level of the trie uses the number of the context as the
high part and the word as the low part, so the unary bits are at the same
time the monotone pointers from each context to its words.

All lookups work on whole arrays. The parts live in anonymous memory maps,
outside the heap of the interpreter, and are given back as soon as the trie
is closed.
"""

from __future__ import annotations

import mmap

import numpy as np

_LEVEL_BITS = 32
_LOG_STEPS = 2000  # stored log10 values are rounded to 1/2000


def _mapped(values: np.ndarray) -> np.ndarray:
    """A copy of ``values`` in a memory map of its own."""
    area = np.frombuffer(mmap.mmap(-1, max(1, values.nbytes)), values.dtype, len(values))
    area[:] = values
    return area


class EliasFano:
    """A sorted sequence of distinct integers below ``2 ** 64``."""

    def __init__(self, values: np.ndarray, low_bits: int):
        """``low_bits`` is 16 or 32; the high parts should not be much more than the values."""
        self.low_bits = np.uint64(low_bits)
        high = (values >> self.low_bits).astype(np.int64)
        self.buckets = int(high[-1]) + 1 if len(values) else 0
        self.low = _mapped(values.astype(f"u{low_bits // 8}"))
        bits = np.zeros(-(-(len(values) + self.buckets + 1) // 64) * 64, np.uint8)
        bits[high + np.arange(len(values))] = 1
        self.unary = _mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        clear = 64 - np.bitwise_count(self.unary).astype(np.int64)
        self.clear_before = _mapped(np.concatenate([[0], np.cumsum(clear)]))

    def _clear_bit(self, number: np.ndarray) -> np.ndarray:
        """The position of the clear bit with each number, counted from 0."""
        word = np.searchsorted(self.clear_before, number, side="right") - 1
        bits, rest = ~self.unary[word], number - self.clear_before[word]
        at = np.zeros(len(number), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            half = (bits >> at.astype(np.uint64)) & np.uint64((1 << width) - 1)
            inside = np.bitwise_count(half).astype(np.int64)
            skip = inside <= rest
            rest = rest - np.where(skip, inside, 0)
            at = at + np.where(skip, width, 0)
        return word * 64 + at

    def bucket(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the values with each high part begin and end."""
        end = self._clear_bit(high) - high
        begin = np.where(high > 0, self._clear_bit(np.maximum(high - 1, 0)) - high + 1, 0)
        return begin, end

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The index of each value, or -1: a successor search among those of its high part."""
        index = np.full(len(high), -1, np.int64)
        known = np.flatnonzero((high >= 0) & (high < self.buckets))
        begin, end = self.bucket(high[known])
        low = low[known].astype(self.low.dtype)
        last = end
        while (open_ := begin < end).any():
            middle = (begin + end) // 2
            after = open_ & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
            end = np.where(open_ & ~after, middle, end)
            begin = np.where(after, middle + 1, begin)
        hit = begin < last
        hit[hit] = self.low[begin[hit]] == low[hit]
        index[known[hit]] = begin[hit]
        return index


class PairTrie:
    """Quantised log10 weights of word pairs, looked up by context and word.

    ``pairs`` are sorted distinct integers with the context in the upper 32
    bits and the word in the lower ones.
    """

    def __init__(self, pairs: np.ndarray, weights: np.ndarray):
        contexts = pairs >> np.uint64(_LEVEL_BITS)
        first = np.concatenate([[True], contexts[1:] != contexts[:-1]])[:len(pairs)]
        number = (np.cumsum(first) - 1).astype(np.uint64)
        self.contexts = EliasFano(contexts[first], 16)
        self.words = EliasFano(number << np.uint64(_LEVEL_BITS) | pairs & np.uint64(0xFFFFFFFF),
                               _LEVEL_BITS)
        self.weights = _mapped(np.round(np.log10(weights) * _LOG_STEPS).astype(np.uint16))

    def codes(self, pairs: np.ndarray) -> np.ndarray:
        """The stored code of each pair plus 1, or 0 for a pair that is not there."""
        context = (pairs >> np.uint64(_LEVEL_BITS)).astype(np.int64)
        number = self.contexts.find(context >> 16, context & 0xFFFF)
        index = self.words.find(number, pairs & np.uint64(0xFFFFFFFF))
        found = index >= 0
        codes = np.zeros(len(pairs), np.uint16)
        codes[found] = self.weights[index[found]] + np.uint16(1)
        return codes


def decoded(codes: np.ndarray) -> np.ndarray:
    """The weights that codes stand for; 0 for a pair that is not in the trie."""
    return np.where(codes > 0, 10.0 ** ((codes.astype(np.float64) - 1) / _LOG_STEPS), 0.0)

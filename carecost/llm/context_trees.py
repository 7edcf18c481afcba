"""Context-tree weighting: the mathematics on arrays of counted byte windows.

A window is a byte and the bytes before it, its context. The next byte is predicted bit by bit: each context has a binary
tree over the byte's eight bits, with a Krichevsky-Trofimov estimate at each node. Every context weighs its own
estimate against those of the longer contexts below it by how well each explains the training text.

A window's code holds the context with the nearest byte first, then the byte itself, so that a shorter context is a
prefix of the longer ones and sorted codes keep each context together.
"""

from __future__ import annotations

from functools import cache
from math import log, pi
from typing import NamedTuple

import numpy as np

BITS = 8
BYTE = np.uint64(255)


def _stirling(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series eight steps up."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * log(2 * pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


@cache
def _small_counts(plus: float) -> np.ndarray:
    return _stirling(np.arange(1 << 14) + plus)


def log_gamma(counts: np.ndarray, plus: float) -> np.ndarray:
    """Logarithm of the gamma function at whole numbers plus a positive number."""
    table = _small_counts(plus)
    out = table[np.minimum(counts, len(table) - 1).astype(np.int64)]
    large = counts >= len(table)
    out[large] = _stirling(counts[large] + plus)
    return out


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sum of values of each."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(values, starts) if len(keys) else values


class Estimates(NamedTuple):
    """Of one context length: contexts, whether training text has them, and the logarithm of how well they explain it;
    of its windows: keys, place of their context, and predicted probability."""

    contexts: np.ndarray
    seen: np.ndarray
    evidence: np.ndarray
    windows: np.ndarray
    owner: np.ndarray
    predicted: np.ndarray


def estimate(windows: np.ndarray, counts: np.ndarray) -> Estimates:
    """Krichevsky-Trofimov estimates for sorted distinct windows, which are a context and a byte."""
    contexts, owner = np.unique(windows >> np.uint64(BITS), return_inverse=True)
    evidence, predicted, above = np.zeros(len(contexts)), np.ones(len(windows)), None
    for level in range(BITS + 1):
        nodes = windows >> np.uint64(BITS - level)
        starts = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]])) if len(nodes) else np.zeros(0, np.int64)
        totals = np.add.reduceat(counts, starts).astype(float) if len(nodes) else np.zeros(0)
        here = np.repeat(totals, np.diff(np.append(starts, len(nodes))))
        gain = np.zeros(len(totals))
        if level:
            predicted *= (here + 0.5) / (above + 1)
            gain += log_gamma(totals, 0.5) - 0.5 * log(pi)
        if level < BITS:
            gain -= log_gamma(totals, 1.0)
        evidence += np.bincount(owner[starts], gain, len(contexts))
        above = here
    seen = np.bincount(owner, counts, len(contexts)) > 0
    return Estimates(contexts, seen, evidence, windows, owner, predicted)


def shorter(codes: np.ndarray, length: int, to: int) -> np.ndarray:
    """Windows with contexts of ``length`` bytes, cut to the nearest ``to`` bytes."""
    return (codes >> np.uint64(BITS * (length - to + 1)) << np.uint64(BITS)) | (codes & BYTE)


def own_weight(evidence: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share that each context's own estimate gets by its evidence, and the weighted evidence of its whole subtree.

    ``below`` is the sum of the weighted evidence of the contexts one byte longer.
    """
    subtree = np.logaddexp(evidence, below) - log(2)
    return np.exp(evidence - log(2) - subtree), subtree


def weigh_long_contexts(codes: np.ndarray, counts: np.ndarray, length: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each window, mixed over context lengths from ``length`` down to ``least``.

    It is -1 where training text lacks even the shortest context. Also returns the contexts one byte shorter than
    ``least`` and the evidence below them.
    """
    here = estimate(codes, counts)
    mixed, subtree = np.where(here.seen[here.owner], here.predicted, -1), here.evidence
    for size in range(length - 1, least - 1, -1):
        parents = here.contexts >> np.uint64(BITS)
        cut = shorter(codes, length, size)
        longer, here = here, estimate(*summed(cut, counts))
        below = np.bincount(np.searchsorted(here.contexts, parents), np.where(longer.seen, subtree, 0), len(here.contexts))
        share, subtree = own_weight(here.evidence, below)
        place = np.searchsorted(here.windows, cut)
        own, share = here.predicted[place], share[here.owner[place]]
        mixed = np.where(mixed < 0, np.where(here.seen[here.owner[place]], own, -1), share * own + (1 - share) * mixed)
    parents, below = summed(here.contexts >> np.uint64(BITS), np.where(here.seen, subtree, 0))
    return mixed, parents, below


class MiddleContexts(NamedTuple):
    """Contexts of one length and the share that each one's own estimate gets against those of longer ones."""

    length: int
    contexts: np.ndarray
    share: np.ndarray

    def mixed(self, codes: np.ndarray, length: int, longer: np.ndarray, windows: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        """Add these contexts' estimates, ``predicted`` for sorted ``windows``, to the ``longer`` ones of windows with ``length`` bytes.

        Either is -1 where training text lacks the context.
        """
        cut = shorter(codes, length, self.length)
        own, share = predicted[np.searchsorted(windows, cut)], self.share[np.searchsorted(self.contexts, cut >> np.uint64(BITS))]
        return np.where(longer < 0, own, share * own + (1 - share) * longer)


class ShortContexts(NamedTuple):
    """How the shorter contexts finish a window's probability: ``fixed + share * longer`` where training text has
    the longer context, else ``alone``. One row per window with a context of ``length`` bytes."""

    length: int
    windows: np.ndarray
    fixed: np.ndarray
    share: np.ndarray
    alone: np.ndarray

    def probability(self, codes: np.ndarray, length: int, longer: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.windows, shorter(codes, length, self.length))
        return np.where(longer < 0, self.alone[place], self.fixed[place] + self.share[place] * longer)


def weigh_short_contexts(windows: np.ndarray, counts: np.ndarray, length: int, parents: np.ndarray, below: np.ndarray) -> ShortContexts:
    """Mix contexts from ``length`` bytes down to none; ``below`` is the evidence of longer ones by context."""
    fixed, share, alone = np.zeros(len(windows)), np.ones(len(windows)), np.full(len(windows), -1.0)
    evidence = np.zeros(0)
    for size in range(length, -1, -1):
        cut = shorter(windows, length, size)
        here = estimate(*summed(cut, counts))
        evidence = np.bincount(np.searchsorted(here.contexts, parents), below, len(here.contexts)) if len(parents) else np.zeros(len(here.contexts))
        own_share, subtree = own_weight(here.evidence, evidence)
        place = np.searchsorted(here.windows, cut)
        own, weight, seen = here.predicted[place], own_share[here.owner[place]], here.seen[here.owner[place]] | (size == 0)
        known = alone >= 0
        fixed, share = weight * own + (1 - weight) * fixed, (1 - weight) * share
        alone = np.where(known, weight * own + (1 - weight) * alone, np.where(seen, own, -1))
        parents, below = here.contexts >> np.uint64(BITS), np.where(here.seen, subtree, 0)
    return ShortContexts(length, windows, fixed, share, alone)

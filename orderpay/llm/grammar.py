"""Re-Pair: a grammar that replaces frequent pairs of ids by new symbols, in numpy.

Larsson and Moffat (1999) replace the most frequent pair and count again. Here
each round replaces every pair that occurs often enough, frequent ones first
where two overlap. Later rounds only count pairs that hold a symbol of the round
before, until no pair at all is frequent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAST_USES = 32


class Grammar(NamedTuple):
    """`symbols` stands for a sequence; symbol `base + i` stands for the two symbols of `rules[i]`."""

    base: int
    rules: np.ndarray
    symbols: np.ndarray


def _frequent(pairs: np.ndarray, least_uses: int, exactly: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of pairs that occur often, each one's number in the list of such pairs, and that list, frequent ones first.

    Pairs are counted in the slots of a table. Of several pairs in one slot only
    one is found, so `exactly` sorts the pairs of full slots instead.
    """
    bits = min(max(len(pairs).bit_length() + 1, 8), 20)
    slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int32)
    at = np.flatnonzero((np.bincount(slots, minlength=1 << bits) >= least_uses)[slots])
    if exactly:
        distinct, slots = np.unique(pairs[at], return_inverse=True)
    else:
        distinct, slots = np.zeros(1 << bits, np.uint64), slots[at]
        distinct[slots] = pairs[at]
        own = distinct[slots] == pairs[at]
        at, slots = at[own], slots[own]
    uses = np.bincount(slots, minlength=len(distinct))
    often = np.flatnonzero(uses >= least_uses)
    often = often[np.argsort(-uses[often], kind="stable")]
    rank = np.full(len(distinct), -1, np.int32)
    rank[often] = np.arange(len(often))
    which = rank[slots]
    return at[which >= 0], which[which >= 0], distinct[often]


def compress(ids: np.ndarray, least_uses: int = LEAST_USES) -> Grammar:
    """The grammar of a sequence of unsigned 32-bit ids, in which no pair is left that could be replaced `least_uses` times."""
    base = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules, made = ids.astype(np.uint32), [], 0
    fresh, exactly = None, False
    while len(symbols) > 1:
        if fresh is None:
            asked, left, right = None, symbols[:-1], symbols[1:]
        else:
            beside = np.zeros(len(symbols) + 1, bool)
            beside[fresh] = beside[fresh + 1] = True  # one place on, so that the pair before the first symbol has none
            asked = np.flatnonzero(beside[1:-1])
            left, right = symbols[asked], symbols[asked + 1]
        at, which, pairs = _frequent((left.astype(np.uint64) << np.uint64(32)) | right, least_uses, exactly)
        at = at if asked is None else asked[at]
        # In a run of one id every other pair is left out, as it overlaps the one before.
        run = np.arange(len(at))
        begins = np.ones(len(at), bool)
        begins[1:] = (np.diff(at) > 1) | (np.diff(which) != 0)
        apart = (run - np.maximum.accumulate(np.where(begins, run, 0))) % 2 == 0
        at, which = at[apart], which[apart]
        # Of two pairs that overlap the more frequent one is replaced.
        close = np.diff(at) == 1
        lower = np.diff(which) < 0
        kept = np.ones(len(at), bool)
        kept[:-1] &= ~(close & lower)
        kept[1:] &= ~(close & ~lower)
        at, which = at[kept], which[kept]
        pays = np.bincount(which, minlength=len(pairs)) >= least_uses
        at, which = at[pays[which]], which[pays[which]]
        if not len(at):
            if exactly:
                break
            fresh, exactly = None, True  # nothing left beside new symbols, so look at all pairs
            continue
        exactly = False
        number = np.cumsum(pays) - 1 + base + made
        rules.append(np.stack([pairs[pays] >> np.uint64(32), pairs[pays] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        made += int(pays.sum())
        symbols[at] = number[which]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        fresh = at - np.arange(len(at))
    return Grammar(base, np.concatenate(rules) if rules else np.empty((0, 2), np.uint32), symbols)


def expansion_lengths(grammar: Grammar) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(len(grammar.rules), np.int64)
    inner = grammar.rules.astype(np.int64) - grammar.base
    while True:
        parts = np.where(inner < 0, 1, lengths[np.maximum(inner, 0)]) if len(inner) else np.ones((0, 2), np.int64)
        new = parts.sum(axis=1)
        if np.array_equal(new, lengths):
            return lengths
        lengths = new


def _unfold(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The ids that a few symbols stand for, one level of the grammar after another."""
    while len(at := np.flatnonzero(symbols >= grammar.base)):
        pair = grammar.rules[symbols[at] - grammar.base]
        twice = np.ones(len(symbols), np.int64)
        twice[at] = 2
        symbols = np.repeat(symbols, twice)
        left = at + np.arange(len(at))
        symbols[left], symbols[left + 1] = pair[:, 0], pair[:, 1]
    return symbols


def expand(grammar: Grammar) -> np.ndarray:
    """The ids that all symbols stand for."""
    if not len(grammar.rules):
        return grammar.symbols
    # The ids of each rule lie one after another, then the symbols, for those that are ids themselves.
    lengths = expansion_lengths(grammar)
    known = np.concatenate([_unfold(grammar, grammar.rules.ravel()), grammar.symbols])
    rule = grammar.symbols.astype(np.int64) - grammar.base
    is_rule, rule = rule >= 0, np.maximum(rule, 0)
    size = np.where(is_rule, lengths[rule], 1)
    begin = np.where(is_rule, (np.cumsum(lengths) - lengths)[rule], len(known) - len(rule) + np.arange(len(rule)))
    ends = np.cumsum(size)
    return known[np.repeat(begin - (ends - size), size) + np.arange(size.sum())]


def expand_part(grammar: Grammar, lengths: np.ndarray, begin: int, end: int) -> np.ndarray:
    """The ids from position `begin` up to `end`, expanding only the symbols that cover them."""
    rule = grammar.symbols.astype(np.int64) - grammar.base
    ends = np.cumsum(np.where(rule < 0, 1, lengths[np.maximum(rule, 0)] if len(lengths) else 1))
    first, last = np.searchsorted(ends, [begin, end - 1], "right")
    before = int(ends[first - 1]) if first else 0
    return _unfold(grammar, grammar.symbols[first : last + 1])[begin - before : end - before]

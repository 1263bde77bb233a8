"""Suffix sorting by the difference cover of 3."""

from __future__ import annotations

import numpy as np


def names(*columns: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense ranks of the tuples formed by equally long columns, and how many there are."""
    out = columns[0].astype(np.int64)
    distinct = 0
    for column in columns[1:]:
        distinct, out = np.unique(out * (int(column.max(initial=0)) + 1) + column, return_inverse=True)
        distinct = len(distinct)
    return out, distinct


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of non-negative integers, in order.

    The suffixes at positions 1 and 2 modulo 3 are sorted first: their triples
    get names by rank, and the sequence of names is sorted in the same way
    where names repeat. The other suffixes follow from their first symbol and
    the rank behind it, and merge into place by the pairs and triples that
    make two suffixes comparable.
    """
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    s = np.concatenate([text.astype(np.int64) + 1, np.zeros(3, dtype=np.int64)])
    # One position past the end keeps the two halves of the name sequence apart.
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([one, two])
    name, distinct = names(s[sampled], s[sampled + 1], s[sampled + 2])
    order = np.argsort(name, kind="stable") if distinct == len(sampled) else suffix_order(name)
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    in_order = sampled[order]
    in_order = in_order[in_order < n]

    zero = np.arange(0, n, 3)
    size = len(sampled) + 1
    pair = s[:n] * size + rank[1:n + 1]
    zero = zero[np.argsort(pair[zero], kind="stable")]
    first, second = in_order[in_order % 3 == 1], in_order[in_order % 3 == 2]
    lead, _ = names(s[:n], s[1:n + 1])
    triple = lead * size + rank[2:n + 2]
    place = np.arange(len(zero)) + np.searchsorted(pair[first], pair[zero]) + np.searchsorted(triple[second], triple[zero])
    out = np.empty(n, dtype=np.int64)
    taken = np.zeros(n, dtype=bool)
    out[place], taken[place] = zero, True
    out[~taken] = in_order
    return out

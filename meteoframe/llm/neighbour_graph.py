"""A hierarchical navigable small-world graph over vectors, as flat arrays.

Insertions and searches run for many vectors in step, so that each step is
one array operation instead of a walk per vector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Neighbours a new vector links to; the lowest layer keeps twice as many per vector.
LINKS = 16
BUILD_BEAM = 64
SEARCH_BEAM = 160
QUERIES_AT_ONCE = 512
NONE = -1


class Layer(NamedTuple):
    """Vectors of one layer and each one's neighbours, as positions in ``members``; -1 fills short rows."""

    members: np.ndarray
    neighbours: np.ndarray


def build(vectors: np.ndarray, links: int = LINKS, beam: int = BUILD_BEAM, seed: int = 0) -> list[Layer]:
    """Layers from the top down; ``vectors`` have length 1.  Each layer holds a fraction 1/links of the one below."""
    n = len(vectors)
    height = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(links)).astype(int)
    layers: list[Layer] = []
    for level in range(int(height.max(initial=0)), -1, -1):
        members = np.flatnonzero(height >= level)
        # Higher vectors first: they are where searches enter this layer.
        members = members[np.argsort(-height[members], kind="stable")]
        layers.append(_layer(vectors, members, layers, links * (1 if level else 2), links, beam))
    return layers


def _layer(vectors: np.ndarray, members: np.ndarray, above: list[Layer], width: int, links: int, beam: int) -> Layer:
    own = vectors[members]
    neighbours = np.full((len(members), width), NONE, np.int32)
    done = min(len(members), 2 * beam)
    _connect(own, neighbours, np.arange(done), *_exact(own[:done], own[:done], beam, np.arange(done)), links)
    while done < len(members):
        new = np.arange(done, min(len(members), 2 * done, done + QUERIES_AT_ONCE))
        entry = np.zeros(len(new), int)
        if above:
            top = descend(vectors, above, own[new])
            place = np.full(len(vectors), 0)
            place[members[:done]] = np.arange(done)
            entry = place[top]
        found, near = walk(own, neighbours, own[new], entry, beam)
        also, also_near = _exact(own[new], own[new], links, np.arange(len(new)))
        found = np.hstack([found, np.where(also == NONE, NONE, also + done)])
        near = np.hstack([near, also_near])
        order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        _connect(own, neighbours, new, np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1), links)
        done = int(new[-1]) + 1
    return Layer(members, neighbours)


def _exact(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    near = queries @ vectors.T
    near[np.arange(len(queries)), own] = -np.inf
    order = np.argsort(-near, axis=1, kind="stable")[:, :k]
    near = np.take_along_axis(near, order, 1)
    return np.where(np.isinf(near), NONE, order), near


def _diverse(vectors: np.ndarray, found: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """Mark up to ``keep`` candidates per row, nearest first, skipping those nearer to a marked one than to the row."""
    each = vectors[found]
    between = np.einsum("ikd,ijd->ikj", each, each)
    chosen = np.zeros(found.shape, bool)
    for k in range(found.shape[1]):
        covered = (chosen[:, :k] & (between[:, k, :k] > near[:, k, None])).any(axis=1)
        chosen[:, k] = ~covered & (found[:, k] != NONE) & (chosen.sum(axis=1) < keep)
    # Fill up with the nearest of the others.
    rest = np.where(chosen | (found == NONE), found.shape[1], np.arange(found.shape[1]))
    rank = np.argsort(np.argsort(rest, axis=1, kind="stable"), axis=1)
    return chosen | ((rest < found.shape[1]) & (rank < keep - chosen.sum(axis=1, keepdims=True)))


def _connect(vectors: np.ndarray, neighbours: np.ndarray, new: np.ndarray, found: np.ndarray, near: np.ndarray,
             links: int) -> None:
    """Link new vectors with the chosen candidates in both directions; full rows keep a diverse choice."""
    for first in range(0, len(new), 128):
        part = slice(first, first + 128)
        chosen = _diverse(vectors, found[part, :2 * links], near[part, :2 * links], links)
        row, column = np.nonzero(chosen)
        source, target = new[part][row], found[part, :2 * links][row, column]
        count = np.bincount(row, minlength=len(chosen))
        neighbours[source, (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))] = target
    old = neighbours[new]
    source, target = np.repeat(new, old.shape[1]), old.ravel()
    source, target = source[target != NONE], target[target != NONE]
    known = (neighbours[target] == source[:, None]).any(axis=1)
    source, target = source[~known], target[~known]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    width = neighbours.shape[1]
    for some in np.array_split(np.arange(len(nodes)), len(nodes) // 256 + 1):
        if not len(some):
            continue
        incoming = np.full((len(some), count[some].max()), NONE, np.int32)
        row = np.repeat(np.arange(len(some)), count[some])
        column = np.arange(len(row)) - np.repeat(np.cumsum(count[some]) - count[some], count[some])
        incoming[row, column] = source[np.repeat(first[some], count[some]) + column]
        everyone = np.hstack([neighbours[nodes[some]], incoming])
        near = np.einsum("ikd,id->ik", vectors[everyone], vectors[nodes[some]])
        near[everyone == NONE] = -np.inf
        order = np.argsort(-near, axis=1, kind="stable")[:, :2 * width]
        everyone, near = np.take_along_axis(everyone, order, 1), np.take_along_axis(near, order, 1)
        keep = _diverse(vectors, everyone, near, width)
        order = np.argsort(~keep, axis=1, kind="stable")[:, :width]
        neighbours[nodes[some], :order.shape[1]] = np.where(np.take_along_axis(keep, order, 1),
                                                            np.take_along_axis(everyone, order, 1), NONE)


def walk(vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, entry: np.ndarray,
         beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest found for each query from its entry, nearest first, with their cosines."""
    n, rows = len(queries), np.arange(len(queries))
    found = np.full((n, beam), NONE, np.int64)
    near = np.full((n, beam), -np.inf)
    opened = np.ones((n, beam), bool)
    found[:, 0], near[:, 0], opened[:, 0] = entry, np.einsum("id,id->i", vectors[entry], queries), False
    seen = np.zeros((n, len(vectors)), bool)
    seen[rows, entry] = True
    active = rows
    while len(active):
        waiting = np.where(opened[active], -np.inf, near[active])
        best = waiting.argmax(axis=1)
        active, best = active[waiting.max(axis=1) > -np.inf], best[waiting.max(axis=1) > -np.inf]
        if not len(active):
            break
        opened[active, best] = True
        next_ones = neighbours[found[active, best]]
        fresh = (next_ones != NONE) & ~seen[active[:, None], next_ones]
        seen[np.repeat(active, fresh.sum(axis=1)), next_ones[fresh]] = True
        score = np.full(next_ones.shape, -np.inf)
        score[fresh] = np.einsum("kd,kd->k", vectors[next_ones[fresh]], queries[np.repeat(active, fresh.sum(axis=1))])
        all_near = np.hstack([near[active], score])
        order = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near[active] = np.take_along_axis(all_near, order, 1)
        found[active] = np.take_along_axis(np.hstack([found[active], next_ones]), order, 1)
        opened[active] = np.take_along_axis(np.hstack([opened[active], ~fresh]), order, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    near = np.take_along_axis(near, order, 1)
    return np.where(np.isinf(near), NONE, np.take_along_axis(found, order, 1)), near


def descend(vectors: np.ndarray, layers: list[Layer], queries: np.ndarray) -> np.ndarray:
    """The vector nearest to each query in the lowest of ``layers``, found from the top down."""
    nearest = np.full(len(queries), layers[0].members[0])
    for layer in layers:
        place = np.zeros(len(vectors), int)
        place[layer.members] = np.arange(len(layer.members))
        found, _ = walk(vectors[layer.members], layer.neighbours, queries, place[nearest], 4)
        nearest = layer.members[found[:, 0]]
    return nearest


def search(vectors: np.ndarray, layers: list[Layer], queries: np.ndarray, beam: int = SEARCH_BEAM) -> np.ndarray:
    """Positions of up to ``beam`` near vectors for each query, nearest first; -1 fills short rows."""
    if len(vectors) <= beam:
        order = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")
        return order
    low = layers[-1]
    place = np.zeros(len(vectors), int)
    place[low.members] = np.arange(len(low.members))
    out = []
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[first:first + QUERIES_AT_ONCE]
        entry = descend(vectors, layers[:-1], some) if len(layers) > 1 else np.full(len(some), low.members[0])
        found, _ = walk(vectors[low.members], low.neighbours, some, place[entry], beam)
        out.append(np.where(found == NONE, NONE, low.members[found]))
    return np.vstack(out)

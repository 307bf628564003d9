"""The few steps that run as NumPy inside a task, on one bounded block of rows at a time."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# These functions travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Intermediate arrays hold about this many numbers, 32 MB.
CHUNK_CELLS = 1 << 22


def _iter_chunks(rows: int, width: int) -> Iterator[slice]:
    step = max(1, CHUNK_CELLS // max(1, width))
    return (slice(start, start + step) for start in range(0, rows, step))


def find_local_roots(first: np.ndarray, second: np.ndarray, seed: int) -> pd.DataFrame:
    """For each node of the edges, the ``root`` of its connected piece and that root's ``priority``.

    The root is the node with the lowest priority, a hash that all tasks agree on.
    """
    ends, nodes = pd.factorize(np.concatenate([first, second]))
    priority = pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)).view(
        np.int64
    )
    by_priority = np.argsort(priority)
    nodes = nodes[by_priority]
    priority = priority[by_priority]
    ends = np.argsort(by_priority)[ends].reshape(2, -1)
    root = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        ends = root[ends]
        ends = ends[:, ends[0] != ends[1]]
    return pd.DataFrame(
        {"node": nodes, "root": nodes[root], "priority": priority[root]}
    )


def _to_matrix(block: pd.DataFrame) -> np.ndarray:
    return np.stack(block["vector"].to_numpy()).astype(np.float64)


def _euclidean_distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    difference = x - y
    return np.sqrt(np.square(difference, out=difference).sum(axis=-1))


def iter_pairwise_distances(
    left: pd.DataFrame, right: pd.DataFrame
) -> Iterator[pd.DataFrame]:
    """The distance between every vector of ``left`` and every vector of ``right``, in chunks."""
    if left.empty or right.empty:
        return
    x, y = _to_matrix(left), _to_matrix(right)
    x_ids = left["id"].to_numpy()
    y_ids = right["id"].to_numpy()
    for chunk in _iter_chunks(len(x), y.size):
        distance = _euclidean_distance(x[chunk, None, :], y[None, :, :])
        pairs = {
            "x_id": np.repeat(x_ids[chunk], len(y)),
            "y_id": np.tile(y_ids, len(distance)),
        }
        yield pd.DataFrame({**pairs, "distance": distance.ravel()})


def _squared_distance_lower_bounds(
    x: np.ndarray, y: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, float]]:
    """For chunks of ``x``: lower bounds of the squared distances to ``y``, and their largest error.

    The bounds come from one matrix product.
    """
    x_squares = np.square(x).sum(axis=1)
    y_squares = np.square(y).sum(axis=1)
    rounding = 8 * (x.shape[1] + 2) * np.finfo(np.float64).eps
    x_terms = np.column_stack([-2 * x, np.ones(len(x)), x_squares * (1 - rounding)])
    y_terms = np.vstack([y.T, y_squares * (1 - rounding), np.ones(len(y))])
    for chunk in _iter_chunks(len(x), len(y)):
        slack = 2 * rounding * (x_squares[chunk].max() + y_squares.max())
        yield chunk, x_terms[chunk] @ y_terms, slack


def sample_farthest_points(vectors: pd.DataFrame, count: int) -> np.ndarray:
    """The row numbers of so many vectors, each the farthest from those chosen before it."""
    x = _to_matrix(vectors)
    gaps = np.full(len(vectors), np.inf)
    chosen = []
    for _ in range(count):
        chosen.append(gaps.argmax())
        gaps = np.minimum(gaps, _euclidean_distance(x, x[chosen[-1]]))
    return np.unique(chosen)


def assign_cells(
    vectors: pd.DataFrame, sample: pd.DataFrame, centres: np.ndarray
) -> pd.DataFrame:
    """Add each vector's ``cell``, the ``radius`` at which it lies there, and its ``reach``.

    ``centres`` are rows of ``sample``. A sampled vector with another label bounds the distance to
    the closest such vector, which therefore lies within ``reach`` of the cell's centre.
    """
    x, y = _to_matrix(vectors), _to_matrix(sample)
    x_labels = vectors["label"].to_numpy()
    y_labels = sample["label"].to_numpy()
    cells, partners = np.empty((2, len(x)), np.int64)
    for chunk, squares, _ in _squared_distance_lower_bounds(x, y):
        cells[chunk] = squares[:, centres].argmin(axis=1)
        np.copyto(squares, np.inf, where=x_labels[chunk, None] == y_labels)
        partners[chunk] = squares.argmin(axis=1)
    radius = _euclidean_distance(x, y[centres[cells]])
    at_most = np.where(
        x_labels == y_labels[partners], np.inf, _euclidean_distance(x, y[partners])
    )
    return vectors.assign(cell=cells, radius=radius, reach=radius + at_most)


def find_candidate_cell_pairs(
    centres: pd.DataFrame, radius: np.ndarray, reach: np.ndarray
) -> np.ndarray:
    """For every two cells, whether one may hold the closest partner of a vector in the other."""
    x = _to_matrix(centres)
    gaps = np.stack([_euclidean_distance(x, centre) for centre in x])
    one_way = gaps * (1 - 1e-9) <= reach[:, None] + radius
    return one_way | one_way.T


def nearest_with_other_label(tile: pd.DataFrame) -> pd.DataFrame:
    """Each vector's closest with another label in the tile's other ``block``, or in its only one.

    One matrix product serves both blocks. Every partner that could be the closest within its
    rounding error is then measured directly, so the answer is exact.
    """
    vectors = _to_matrix(tile)
    ids = tile["id"].to_numpy()
    labels = tile["label"].to_numpy()
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    best = np.full(len(tile), np.inf)
    partner = ids.copy()

    def offer(rows: np.ndarray, others: np.ndarray, distance: np.ndarray) -> None:
        ranked = np.lexsort((ids[others], distance, rows))
        first = ranked[np.diff(rows[ranked], prepend=-1) > 0]
        rows = rows[first]
        others = ids[others[first]]
        distance = distance[first]
        wins = (distance < best[rows]) | (
            (distance == best[rows]) & (others < partner[rows])
        )
        best[rows[wins]], partner[rows[wins]] = distance[wins], others[wins]

    for chunk, squares, slack in _squared_distance_lower_bounds(
        vectors[left], vectors[right]
    ):
        np.copyto(squares, np.inf, where=labels[left[chunk], None] == labels[right])
        for_left = np.nan_to_num(squares.min(axis=1, keepdims=True) + slack)
        for_right = np.nan_to_num(
            np.minimum(squares.min(axis=0), best[right] ** 2) + slack
        )
        close = np.flatnonzero((squares <= for_left) | (squares <= for_right))
        for some in _iter_chunks(len(close), vectors.shape[1]):
            rows, others = (
                left[chunk][close[some] // len(right)],
                right[close[some] % len(right)],
            )
            distance = _euclidean_distance(vectors[rows], vectors[others])
            offer(rows, others, distance)
            offer(others, rows, distance)
    return pd.DataFrame({"x_id": ids, "y_id": partner, "distance": best})[best < np.inf]

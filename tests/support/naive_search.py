"""Brute-force reference implementations of the similarity searches."""

import math


def edit_distance(a: str, b: str, limit: int = 2) -> int:
    """Return the Levenshtein distance, or ``limit + 1`` if it exceeds ``limit``."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or limit == 0:
        return min(max(len(a), len(b)), limit + 1)
    suffix_pairs = (a[1:], b), (a, b[1:]), (a[1:], b[1:])
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def find_nearest_peers(points: list[tuple], top_k: int) -> list[tuple]:
    """Find the ``top_k`` nearest neighbours with the same key for each (key, name, vector) point.

    Returns (key, name, rank, peer, distance) tuples.
    """

    def euclidean_distance(a, b):
        squared_sum = 0.0
        for x, y in zip(a, b):
            squared_sum += (x - y) * (x - y)
        return math.sqrt(squared_sum)

    results = []
    for key, name, vector in points:
        candidates = sorted(
            (euclidean_distance(vector, v), n)
            for k, n, v in points
            if k == key and n != name
        )
        results += [
            (key, name, rank, n, d) for rank, (d, n) in enumerate(candidates[:top_k], 1)
        ]
    return results

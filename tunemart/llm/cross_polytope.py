"""Cross-polytope LSH for unit vectors (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each hash applies a pseudo-random rotation (three rounds of random sign flips and a fast Hadamard transform)
and returns the nearest vertex, or signed axis. A table's bucket ID concatenates two such hashes, or more for
a large index. Queries use multi-probe LSH, searching the buckets with the nearest vertices in each table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tunemart.llm.words import lengths_to_offsets, ranges

# Dimensions used per hash. Shorter vectors are zero-padded, and longer ones are truncated after rotation.
NUM_AXES = 64
NUM_VERTICES = 2 * NUM_AXES

# Minimum hashes and buckets per table. Another hash is added when the mean bucket size would exceed `BUCKET_ROWS`.
MIN_HASHES = 2
NUM_BUCKETS = NUM_VERTICES**MIN_HASHES
BUCKET_ROWS = 1_024

_VALUES_PER_BATCH = 1 << 15


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column in O(n log n). The row count must be a power of two."""
    num_rows = len(matrix)
    matrix = np.ascontiguousarray(matrix) / matrix.dtype.type(np.sqrt(num_rows))
    for level in range(num_rows.bit_length() - 1):
        halves = matrix.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return matrix


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash functions for all LSH tables. Bucket IDs are numbered consecutively across tables."""

    tables: int = 24
    seed: int = 0
    hashes: int = MIN_HASHES

    def __post_init__(self):
        if (
            self.hashes < MIN_HASHES
            or not 0 < self.tables * NUM_VERTICES**self.hashes < 2**63
        ):
            raise ValueError(
                f"tables need {MIN_HASHES} hashes or more, and bucket numbers must fit in 64 bits"
            )

    @classmethod
    def for_rows(cls, num_rows: int) -> CrossPolytopeHash:
        """Create a hasher with enough hashes per table that probe cost does not grow with the index size."""
        num_hashes = MIN_HASHES
        while num_rows > BUCKET_ROWS * NUM_VERTICES**num_hashes:
            num_hashes += 1
        return cls(hashes=num_hashes)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket ID in each table."""
        buckets_by_table = []
        for table in range(self.tables):
            buckets = table
            for hash_index in range(self.hashes):
                buckets = buckets * NUM_VERTICES + self._nearness(
                    unit_vectors, table, hash_index
                ).argmax(axis=1)
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)

    def probes(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's top `num_probes` buckets per table. `num_probes` must not exceed `NUM_BUCKETS`."""
        return np.concatenate(
            [
                self._probes_in(table, unit_vectors, num_probes)
                for table in range(self.tables)
            ],
            axis=1,
        )

    def _probes_in(
        self, table: int, unit_vectors: np.ndarray, num_probes: int
    ) -> np.ndarray:
        """Find a table's top buckets by beam search, extending the best bucket prefixes one hash at a time."""
        buckets, scores = np.full((len(unit_vectors), 1), table), np.zeros(
            (len(unit_vectors), 1), np.float32
        )
        for hash_index in range(self.hashes):
            # Prune candidates: the i-th best prefix with the j-th best vertex is outranked by i * j - 1 other pairs.
            vertex_counts = np.minimum(
                num_probes // np.arange(1, buckets.shape[1] + 1), NUM_VERTICES
            )
            similarities = self._nearness(unit_vectors, table, hash_index)
            prefix_indices = np.repeat(
                np.argsort(-scores, axis=1), vertex_counts, axis=1
            )
            vertices = np.argsort(-similarities, axis=1)[
                :, ranges(np.zeros_like(vertex_counts), vertex_counts)
            ]
            buckets = (
                np.take_along_axis(buckets, prefix_indices, axis=1) * NUM_VERTICES
                + vertices
            )
            scores = np.take_along_axis(
                scores, prefix_indices, axis=1
            ) + np.take_along_axis(similarities, vertices, axis=1)
            if buckets.shape[1] > num_probes:
                top_indices = np.argpartition(-scores, num_probes - 1, axis=1)[
                    :, :num_probes
                ]
                buckets, scores = (
                    np.take_along_axis(values, top_indices, axis=1)
                    for values in (buckets, scores)
                )
        return buckets

    def _nearness(
        self, unit_vectors: np.ndarray, table: int, hash_index: int
    ) -> np.ndarray:
        """Return the cosine similarity between each rotated vector and each vertex."""
        num_vectors, dimension = unit_vectors.shape
        padded_dim = max(NUM_AXES, 1 << (dimension - 1).bit_length())
        sign_flips = np.random.default_rng([self.seed, table, hash_index]).choice(
            np.float32([-1, 1]), (3, padded_dim, 1)
        )
        similarities = np.empty((num_vectors, NUM_VERTICES), np.float32)
        batch_size = max(_VALUES_PER_BATCH // padded_dim, 1)
        for start in range(0, num_vectors, batch_size):
            rotated = np.zeros(
                (padded_dim, min(batch_size, num_vectors - start)), np.float32
            )
            rotated[:dimension] = unit_vectors[start : start + batch_size].T
            for signs in sign_flips:
                rotated = hadamard_transform(signs * rotated)
            similarities[start : start + batch_size] = np.concatenate(
                [rotated[:NUM_AXES], -rotated[:NUM_AXES]]
            ).T
        return similarities


class HashTables:
    """Index of vector rows by LSH bucket. Buckets share slots, so memory scales with rows rather than buckets."""

    def __init__(self, hasher: CrossPolytopeHash, unit_vectors: np.ndarray):
        buckets = hasher.buckets(unit_vectors).ravel()
        self._size = len(unit_vectors)
        self._slots = 2 * len(buckets) + 1
        order = np.argsort(buckets % self._slots)
        self._rows = order // hasher.tables
        self._buckets = buckets[order]
        self._offsets = lengths_to_offsets(
            np.bincount(buckets % self._slots, minlength=self._slots)
        )

    def rows_in(self, buckets: np.ndarray) -> np.ndarray:
        """Return the indices of rows in any of the given buckets."""
        slots = buckets % self._slots
        counts = self._offsets[slots + 1] - self._offsets[slots]
        entries = ranges(self._offsets[slots], counts)
        row_mask = np.zeros(self._size, bool)
        row_mask[
            self._rows[entries[self._buckets[entries] == np.repeat(buckets, counts)]]
        ] = True
        return np.flatnonzero(row_mask)

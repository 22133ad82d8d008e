"""Executor-side steps of near-duplicate detection: shingling, MinHash signatures and pairwise tile joins."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tunemart.llm.words import (
    TokenizedTexts,
    split_batches,
    lengths_to_offsets,
    ranges,
    sorted_distinct,
    flatten_lists,
)

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_hash bigint, set_check bigint, signature array<bigint>"
SKETCH_WITH_SHINGLES_SCHEMA = f"{SKETCH_SCHEMA}, shingles array<bigint>"
EDGE_SCHEMA = "source bigint, target bigint"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 2_048


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme that defines the near-duplicate threshold and the allowed false negative rate.

    Text is split on ASCII whitespace, with ASCII letters lowercased. Its shingle set holds the 64-bit hashes
    of its n-grams of `shingle_words` words; a shorter text forms a single shingle. Two sets are similar if their
    Jaccard index is at least `similarity`. The probability that such a pair matches on fewer than `min_matches`
    signature coordinates is at most `miss_rate`, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 96
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word or more, and the similarity must be above 0 and at most 1"
            )
        if self.min_matches < 1:
            raise ValueError(
                "this similarity needs more coordinates to keep to the miss rate"
            )

    @property
    def min_matches(self) -> int:
        """The match threshold: the `miss_rate` quantile of the binomial distribution of matching coordinates."""
        n, p = self.coordinates, self.similarity
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def similar(self, overlap, total_size):
        """Check the Jaccard threshold given two sets' intersection size and summed sizes. Accepts arrays or columns."""
        threshold = Fraction(self.similarity).limit_denominator()
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    def sketch(
        self, batches: Iterator[pa.RecordBatch], with_sets: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Map batches of `doc_id` and `text` to `SKETCH_SCHEMA`, or to `SKETCH_WITH_SHINGLES_SCHEMA` if `with_sets`."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=(self.coordinates, 1), dtype=np.uint32
            )
            | 1
        )
        for batch in split_batches(batches):
            sets = self._shingle_sets(batch["text"])
            digests = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_hash": digests[0::2],
                "set_check": digests[1::2],
                "signature": _to_arrow_list_array(
                    [_compute_signature(shingles, multipliers) for shingles in sets]
                ),
            }
            yield pa.record_batch(
                {**columns, "shingles": _to_arrow_list_array(sets)}
                if with_sets
                else columns
            )

    def link_tiles(self, rows: pa.Table) -> pa.Table:
        """Join `probing` documents to indexed (`posted`) documents and return a spanning forest of the matches.

        A document's candidates come from the posting lists of its `tokens`. Those already in its cluster are
        skipped; the rest are ranked by signature collisions, and the most likely matches are verified first.
        """
        components, labels = np.unique(
            rows["component"].to_numpy(), return_inverse=True
        )
        initial_labels = labels.copy()
        signatures = flatten_lists(rows["signature"])[0].reshape(len(rows), -1)
        sets = _ShingleSets(rows["shingles"])
        min_matches = self.min_matches
        for row, candidates in _iter_candidates(rows):
            candidates = candidates[labels[candidates] != labels[row]]
            matches = (signatures[candidates] == signatures[row]).sum(axis=1)
            candidates = candidates[
                np.argsort(-matches)[: (matches >= min_matches).sum()]
            ]
            batch_size = 4
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
                if len(
                    verified := batch[
                        self.similar(
                            sets.shared(row, batch), sets.sizes[row] + sets.sizes[batch]
                        )
                    ]
                ):
                    merged_labels = labels[np.append(verified, row)]
                    labels[np.isin(labels, merged_labels)] = merged_labels.min()
                    candidates = candidates[labels[candidates] != labels[row]]
        changed, first_idx = np.unique(
            initial_labels[labels != initial_labels], return_index=True
        )
        return pa.table(
            {
                "source": components[changed],
                "target": components[labels[labels != initial_labels][first_idx]],
            }
        )

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        starts = ranges(words.starts[:-1], counts)
        doc_ends = np.repeat(words.starts[1:], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles += hashes.take(starts + offset, mode="clip") * (
                starts + offset < doc_ends
            )
            shingles *= _ODD_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
        return [
            sorted_distinct(shingles[start:end])
            for start, end in pairwise(lengths_to_offsets(counts).tolist())
        ]


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return one token per coordinate, encoding both the coordinate and the minimum shingle under its permutation.

    Multiplying by an odd number permutes the odd 32-bit integers. The token keeps all 64 bits of the shingle,
    so unrelated documents do not collide even in a very large corpus.
    """
    if not len(shingles):
        return shingles
    min_shingles = shingles[:0]
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        min_shingles = np.concatenate(
            [min_shingles, shingles[start : start + _SHINGLES_PER_BATCH]]
        )
        min_shingles = min_shingles[
            (multipliers * (min_shingles.astype(np.uint32) | 1)).argmin(axis=1)
        ]
    return min_shingles + np.arange(len(multipliers), dtype=np.uint64)


def _to_arrow_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets(np.array([len(row) for row in rows])).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _iter_candidates(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with the indexed rows that may share a token with it, excluding rows already used as probes."""
    tokens, offsets = flatten_lists(rows["tokens"])
    token_rows = np.repeat(np.arange(len(rows)), np.diff(offsets))
    is_eligible = rows["posted"].to_numpy().copy()
    postings = np.flatnonzero(is_eligible[token_rows])
    postings = postings[np.argsort(tokens[postings])]
    starts = np.searchsorted(tokens[postings], tokens)
    lengths = np.searchsorted(tokens[postings], tokens, side="right") - starts
    for row in np.flatnonzero(rows["probing"].to_numpy()).tolist():
        is_eligible[row] = False
        row_slice = slice(offsets[row], offsets[row + 1])
        if lengths[row_slice].sum() > 4 * len(rows):
            # Posting lists longer than the tile are not worth merging, so fall back to a full scan.
            yield row, np.flatnonzero(is_eligible)
        else:
            candidates = sorted_distinct(
                token_rows[postings[ranges(starts[row_slice], lengths[row_slice])]]
            )
            yield row, candidates[is_eligible[candidates]]


class _ShingleSets:
    """A task's shingle sets, dictionary-encoded so that one set can be intersected with many in a single pass."""

    def __init__(self, shingle_lists: pa.ChunkedArray):
        shingles, self._offsets = flatten_lists(shingle_lists)
        distinct, self._codes = np.unique(shingles, return_inverse=True)
        self._marked_by = np.full(len(distinct), -1, np.int32)
        self.sizes = np.diff(self._offsets)

    def shared(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self._marked_by[self._codes[self._offsets[row] : self._offsets[row + 1]]] = row
        hits = (
            self._marked_by[
                self._codes[ranges(self._offsets[candidates], self.sizes[candidates])]
            ]
            == row
        )
        return np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )

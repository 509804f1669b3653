"""Shingle sets and a pigeonhole filter for Jaccard similarity (Deng, Li, Wen and Feng, VLDB 2015).

Similar sets differ in at most some number ``h`` of shingles. If the universe of shingles is hashed into more
than ``h`` segments, two such sets must agree on a whole segment. More generally, allocate a budget of ``h + 1``
units, with 0, 1 or 2 per segment: in some segment the sets then differ in fewer shingles than its allocation.
The number of segments depends on the size band of the smaller set.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paged_events.llm.arrays import (
    RaggedArray,
    factorize,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    runs,
)
from paged_events.llm.words import Words, ngram_hashes, ngram_ids

# Maximum set size per band. Wider bands need more segments; narrower ones put more sets into two bands.
_BAND_LIMITS = np.ceil(8 * 1.5 ** np.arange(50)).astype(np.int64)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard index of their shingle sets is at least ``threshold``.

    Texts are ASCII-lowercased and split into words on ASCII whitespace. A text with fewer than ``shingle_words``
    words produces a single shingle of all its words. A text with no words has an empty set and matches nothing.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def hashed_sets(self, texts: pa.Array) -> RaggedArray:
        """Return shingle sets as 64-bit hashes, which are comparable across batches."""
        return self._sets(_words(texts).hashes(), ngram_hashes)

    def exact_sets(self, texts: pa.Array) -> RaggedArray:
        """Return shingle sets as small, collision-free integer ids, which are valid only within this batch."""
        words = _words(texts)
        return self._sets(
            RaggedArray(factorize(words.spellings().to_binary())[0] + 1, words.offsets),
            ngram_ids,
        )

    def holds(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def _sets(
        self, words: RaggedArray, ngram_fn: Callable[[RaggedArray, int], RaggedArray]
    ) -> RaggedArray:
        pad_lengths = np.where(
            words.lengths > 0, np.maximum(self.shingle_words - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        shingles = ngram_fn(
            RaggedArray.of_lengths(padded, words.lengths + pad_lengths),
            self.shingle_words,
        )
        dedup_keys = shingles.values.view(np.int64) + (shingles.rows() << 32)
        order = np.argsort(dedup_keys)
        is_first = np.empty(len(order), bool)
        is_first[order] = run_starts(dedup_keys[order])
        return shingles.where(is_first)


class SetPartitions:
    """Partitions of each non-empty set into segments, one per size band that could hold an equal-size or smaller match.

    For each partition, ``row`` is the set's index, ``at_home`` marks the set's own size band, and ``differences``
    is the maximum number of shingles by which a similar set can differ. ``signatures`` has one row per partition with
    a hash of each segment's subset. The hash is additive, so deleting a shingle takes a single subtraction.
    """

    def __init__(self, sets: RaggedArray, similarity: JaccardSimilarity):
        sizes, (numerator, denominator) = (
            sets.lengths,
            similarity.threshold.as_integer_ratio(),
        )
        own_band, min_band = np.searchsorted(
            _BAND_LIMITS, [sizes, -(-sizes * numerator // denominator)]
        )
        band_counts = np.where(sizes > 0, own_band - min_band + 1, 0)
        self.row = np.repeat(np.arange(len(sets)), band_counts)
        self.band = concat_ranges(min_band, band_counts)
        self.set_count = len(sets)
        self.at_home = self.band == own_band[self.row]
        limits = _BAND_LIMITS[self.band]
        self.differences = (
            np.minimum(sizes[self.row], limits) * (denominator - numerator) // numerator
        )
        # Use 20% more segments than required so that a set can skip segments with high-frequency signatures.
        segment_counts = (
            limits * (denominator - numerator) // numerator + 1
        ) * 6 // 5 + 4
        offsets = lengths_to_offsets(segment_counts)

        members = sets.take(self.row)
        self._terms = mix64(members.values + 1)
        high_bits = (self._terms >> np.uint64(33)).view(np.int64)
        self.segment_of_member = np.repeat(offsets[:-1], members.lengths)
        self.segment_of_member += (
            high_bits * np.repeat(segment_counts, members.lengths) >> 31
        )
        self.member_offsets = members.offsets
        sums = mix64(
            mix64(
                np.repeat(self.band + 1, segment_counts) << 40
                | concat_ranges(0, segment_counts)
            )
        )
        np.add.at(sums, self.segment_of_member, self._terms)
        self.signatures = RaggedArray(sums, offsets)

    def deletions(self) -> np.ndarray:
        """For each member of each partition, return its segment's signature with that member removed."""
        return self.signatures.values[self.segment_of_member] - self._terms


def cluster_similar_sets(
    sets: RaggedArray, cohorts: np.ndarray, similarity: JaccardSimilarity
) -> np.ndarray:
    """Label each set with the lowest row index in its connected component of the similarity graph.

    Sets are processed largest first and compared against smaller ones. Pairs in the same cohort or already in the
    same component are skipped.
    """
    sizes = sets.lengths
    roots = np.arange(len(sets))
    partitions = SetPartitions(sets, similarity)
    index = _SegmentIndex(partitions)
    in_current_set = np.zeros(sets.values.max(initial=0) + 1, bool)
    ranks = np.argsort(np.argsort(sizes, kind="stable"))
    for partition in np.argsort(-ranks[partitions.row]):
        row = partitions.row[partition]
        is_eligible = (
            (ranks < ranks[row]) & (roots != roots[row]) & (cohorts != cohorts[row])
        )
        is_eligible &= similarity.holds(sizes, sizes[row])
        candidates = (
            np.flatnonzero(is_eligible & index.candidates(partition))
            if is_eligible.any()
            else ()
        )
        if len(candidates):
            in_current_set[sets[row]] = True
            candidate_sets = sets.take(candidates)
            overlaps = candidate_sets.totals(in_current_set[candidate_sets.values])
            in_current_set[sets[row]] = False
            matches = candidates[
                similarity.holds(overlaps, sizes[row] + sizes[candidates] - overlaps)
            ]
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge, kind="table")] = roots_to_merge.min()
    return roots


class _SegmentIndex:
    """An index of each set's segment subsets and their one-deletion neighbourhoods, in the set's own size band.

    The first unit allocated to a segment looks up identical subsets. The second looks up subsets with one shingle
    added or removed. The cost of a unit is the total length of the posting lists it reads.
    """

    def __init__(self, partitions: SetPartitions):
        signatures = partitions.signatures
        deletions = partitions.deletions()
        segment_ids = partitions.segment_of_member
        rows = partitions.row[signatures.rows()]
        is_indexed = partitions.at_home[signatures.rows()]
        self._partitions = partitions
        self._subsets = _InvertedIndex(signatures.values[is_indexed], rows[is_indexed])
        self._neighbourhoods = _InvertedIndex(
            deletions[is_indexed[segment_ids]],
            rows[segment_ids][is_indexed[segment_ids]],
        )
        self._equal, self._smaller = self._subsets.find(
            signatures.values
        ), self._subsets.find(deletions)
        self._larger = self._neighbourhoods.find(signatures.values)
        first_unit_costs = self._subsets.lengths[self._equal] - is_indexed
        second_unit_costs = self._neighbourhoods.lengths[self._larger]
        np.add.at(second_unit_costs, segment_ids, self._subsets.lengths[self._smaller])
        # A segment's second unit requires its first, so it must not sort earlier by cost.
        self._costs = np.stack(
            [first_unit_costs, np.maximum(first_unit_costs, second_unit_costs)]
        )

    def candidates(self, partition: int) -> np.ndarray:
        """Return a mask of the candidates found by the cheapest ``differences + 1`` units, with no false negatives."""
        partitions = self._partitions
        start, stop = partitions.signatures.offsets[partition : partition + 2]
        cost_order = np.argsort(self._costs[:, start:stop].ravel(), kind="stable")
        allocation = np.bincount(
            cost_order[: partitions.differences[partition] + 1] % (stop - start),
            minlength=stop - start,
        )
        members = slice(*partitions.member_offsets[partition : partition + 2])
        deletion_list_ids = self._smaller[members][
            allocation[partitions.segment_of_member[members] - start] == 2
        ]
        is_candidate = np.zeros(partitions.set_count, bool)
        is_candidate[
            self._subsets.read(
                np.append(self._equal[start:stop][allocation > 0], deletion_list_ids)
            )
        ] = True
        is_candidate[
            self._neighbourhoods.read(self._larger[start:stop][allocation == 2])
        ] = True
        return is_candidate


class _InvertedIndex:
    """A mapping from keys to posting lists of rows. Missing keys map to an empty sentinel list at the end."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        order = np.argsort(keys)
        starts, lengths = runs(keys[order])
        self._keys = pa.array(keys[order[starts]])
        self.lengths = np.append(lengths, 0)
        self._lists = RaggedArray.of_lengths(rows[order], self.lengths)

    def find(self, keys: np.ndarray) -> np.ndarray:
        return pc.index_in(keys, self._keys).fill_null(len(self._keys)).to_numpy()

    def read(self, list_ids: np.ndarray) -> np.ndarray:
        return self._lists.take(list_ids).values


def _words(texts: pa.Array) -> Words:
    return Words.between_spaces(RaggedArray.of_bytes(pc.ascii_lower(texts)))

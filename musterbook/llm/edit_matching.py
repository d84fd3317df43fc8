"""Approximate multi-pattern string matching with a per-pattern edit budget.

A pattern with a budget of k edits is split into k + 1 seeds, at least one of which must appear exactly in any match.
An Aho-Corasick automaton finds the seeds, and Myers' bit-parallel edit distance verifies the hits in two steps.
Seeds are grouped into sections that fit in one machine word. By the same pigeonhole argument, some section of
g seeds has fewer than g edits, a check that is vectorized across hits with NumPy. The few remaining candidates are
verified against the full pattern. Neither step produces false negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice

import ahocorasick
import numpy as np

from musterbook.llm.arrays import sizes_to_offsets, concat_ranges

_WORD_BITS = 64
# The section filter compares code points modulo this number. Collisions can only lower the distance.
_CHARACTER_CLASSES = 128
_HIT_BATCH_SIZE = 1 << 14


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def myers_distances(match_masks: Iterable, length, full_mask) -> Iterator:
    """For each text position, yield the minimum edit distance between the pattern and any substring ending there.

    Implements Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999). Works on Python
    integers for one pattern of any length, or on uint64 arrays for many short patterns.

    Args:
        match_masks: For each text character, a bitmask of the pattern positions that contain it.
        length: The length of the pattern.
        full_mask: A bitmask with a bit set for every pattern position.
    """
    v_pos = full_mask
    v_neg = full_mask ^ full_mask
    distance = length
    top_bit = length - 1
    for match_mask in match_masks:
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) & full_mask
        h_neg = diag_zero & v_pos
        distance = distance + (h_pos >> top_bit) - (h_neg >> top_bit)
        h_pos = h_pos << 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = diag_zero & h_pos
        yield distance


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance between the pattern and any substring, and the earliest such end offset."""
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    distances = myers_distances(
        map(char_masks.__getitem__, text), len(pattern), (1 << len(pattern)) - 1
    )
    return min(
        (distance, end) for end, distance in enumerate(chain([len(pattern)], distances))
    )


class PatternIndex:
    """Search index over patterns and their edit budgets. Each budget must be less than its pattern's length."""

    def __init__(self, patterns: Sequence[str], budgets: Sequence[int]):
        self._patterns, self._budgets = patterns, budgets
        postings, sections = defaultdict(list), []
        for pattern_id, (pattern, budget) in enumerate(
            zip(patterns, budgets, strict=True)
        ):
            offsets = np.arange(budget + 2) * len(pattern) // (budget + 1)
            seeds_per_section = max(_WORD_BITS // np.diff(offsets).max(), 1)
            for seed_indices in np.array_split(
                np.arange(budget + 1), budget // seeds_per_section + 1
            ):
                start = offsets[seed_indices[0]]
                end = offsets[seed_indices[-1] + 1]
                for i in seed_indices:
                    postings[pattern[offsets[i] : offsets[i + 1]]].append(
                        (len(sections), offsets[i + 1] - start)
                    )
                sections.append(
                    (
                        pattern_id,
                        start,
                        min(end - start, _WORD_BITS),
                        len(seed_indices) - 1,
                    )
                )
        self._pattern, self._offset, self._length, self._slack = np.array(sections).T
        self._equal_bits = np.zeros((len(sections), _CHARACTER_CLASSES), np.uint64)
        for masks, (pattern_id, start, length, _) in zip(
            self._equal_bits, sections, strict=True
        ):
            char_classes = (
                to_code_points(patterns[pattern_id][start : start + length])
                % _CHARACTER_CLASSES
            )
            np.bitwise_or.at(
                masks, char_classes, 1 << np.arange(length, dtype=np.uint64)
            )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(postings):
            self._automaton.add_word(seed, seed_id)
        self._automaton.make_automaton()
        self._use_count = np.array([len(entries) for entries in postings.values()])
        self._first_use = sizes_to_offsets(self._use_count)
        self._use_section, self._use_end = np.array(
            [entry for entries in postings.values() for entry in entries]
        ).T

    def search(
        self, text: str, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield the best match of each pattern in each text segment as (segment, pattern, distance, start, end).

        Ties on distance are broken by the earliest end, then by the shortest match.
        """
        windows = defaultdict(list)
        for segment, pattern_id, start in sorted(self._candidates(text, bounds)):
            budget = self._budgets[pattern_id]
            low = max(start - budget, bounds[segment])
            high = min(
                start + len(self._patterns[pattern_id]) + budget, bounds[segment + 1]
            )
            merged = windows[segment, pattern_id]
            merged.append(
                (merged.pop()[0] if merged and low <= merged[-1][1] else low, high)
            )
        for (segment, pattern_id), merged in windows.items():
            pattern = self._patterns[pattern_id]
            window_matches = [
                (*find_best_match_end(pattern, text[low:high]), low)
                for low, high in merged
            ]
            distance, end, low = min(
                (distance, low + end, low) for distance, end, low in window_matches
            )
            if distance <= self._budgets[pattern_id]:
                _, length = find_best_match_end(
                    pattern[::-1],
                    text[max(low, end - len(pattern) - distance) : end][::-1],
                )
                yield segment, pattern_id, distance, end - length, end

    def _candidates(self, text: str, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (segment, pattern, estimated start) for each seed hit that passes the section filter."""
        char_classes = (to_code_points(text) % _CHARACTER_CLASSES).astype(np.uint8)
        hits = self._automaton.iter(text)
        candidates = set()
        while batch := list(islice(hits, _HIT_BATCH_SIZE)):
            hit_ends, seed_ids = np.array(batch).T
            posting_ids = concat_ranges(
                self._first_use[seed_ids], self._use_count[seed_ids]
            )
            hit_ends = np.repeat(hit_ends, self._use_count[seed_ids])
            sections = self._use_section[posting_ids]
            starts = hit_ends + 1 - self._use_end[posting_ids]
            is_match = self._sections_match(char_classes, sections, starts)
            segments = np.searchsorted(bounds, hit_ends[is_match], "right") - 1
            sections = sections[is_match]
            locations = np.stack(
                [
                    segments,
                    self._pattern[sections],
                    starts[is_match] - self._offset[sections],
                ],
                axis=1,
            )
            candidates.update(map(tuple, locations.tolist()))
        return candidates

    def _sections_match(
        self, char_classes: np.ndarray, sections: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        length = self._length[sections]
        max_edits = self._slack[sections]
        row_offsets = sections * _CHARACTER_CLASSES
        scan_starts = starts - max_edits
        steps = range((length + 2 * max_edits).max())
        masks = (
            self._equal_bits.take(
                row_offsets + char_classes.take(scan_starts + i, mode="clip")
            )
            for i in steps
        )
        min_distances = length = length.astype(np.uint64)
        for distances in myers_distances(
            masks, length, ~np.uint64(0) >> (_WORD_BITS - length)
        ):
            min_distances = np.minimum(min_distances, distances)
        return min_distances <= max_edits

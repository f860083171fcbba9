"""Patience diff: align two sequences using elements that occur exactly once in each as anchors."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence

Match = tuple[int, int]
Block = tuple[int, int, int]


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Block]:
    """Return the matching blocks in order, as ``(left start, right start, length)``."""
    blocks: list[Block] = []
    for i, j in sorted(_align(left, right)):
        if blocks and (i - blocks[-1][0], j - blocks[-1][1]) == (blocks[-1][2],) * 2:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def find_moved_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable], aligned: Sequence[Block]
) -> list[Block]:
    """Return blocks missing from ``aligned`` because they were moved or duplicated in ``right``.

    Each block is extended in both directions from an unaligned element that is unique in ``left``.
    """
    anchors = _index_unique_items(left, range(len(left)))
    aligned_indices = {
        j for _, start, length in aligned for j in range(start, start + length)
    }
    blocks: list[Block] = []
    end = 0
    for j, item in enumerate(right):
        if j < end or j in aligned_indices or item not in anchors:
            continue
        offset, start, end = anchors[item] - j, j, j + 1
        while (
            min(start, start + offset) > 0
            and right[start - 1] == left[start + offset - 1]
        ):
            start -= 1
        while (
            end < min(len(right), len(left) - offset)
            and right[end] == left[end + offset]
        ):
            end += 1
        blocks.append((start + offset, start, end - start))
    return blocks


def find_unanchored_blocks(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    spans: Sequence[tuple[int, int]],
) -> list[Block]:
    """Return a block for each ``(start, end)`` span of ``right`` that also occurs in ``left``.

    Patience diff can miss these because repeated elements cannot serve as anchors.
    """
    lengths_by_first_item = defaultdict(set)
    for start, end in spans:
        lengths_by_first_item[right[start]].add(end - start)
    left_starts = {
        tuple(left[i : i + n]): i
        for i, item in enumerate(left)
        for n in lengths_by_first_item.get(item, ())
    }
    right_runs = ((tuple(right[start:end]), start) for start, end in spans)
    return [
        (left_starts[run], start, len(run))
        for run, start in right_runs
        if run in left_starts
    ]


def _align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs matched by patience diff.

    Match the common prefix and suffix, then the longest common subsequence of unique elements, and
    repeat within each remaining gap.
    """
    matches: list[Match] = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        while (
            left_range and right_range and left[left_range[0]] == right[right_range[0]]
        ):
            matches.append((left_range[0], right_range[0]))
            left_range = left_range[1:]
            right_range = right_range[1:]
        while (
            left_range
            and right_range
            and left[left_range[-1]] == right[right_range[-1]]
        ):
            matches.append((left_range[-1], right_range[-1]))
            left_range = left_range[:-1]
            right_range = right_range[:-1]
        if not left_range or not right_range:
            continue
        right_unique = _index_unique_items(right, right_range)
        left_unique = _index_unique_items(left, left_range).items()
        anchors = _longest_increasing_subsequence(
            [(i, right_unique[item]) for item, i in left_unique if item in right_unique]
        )
        if anchors:
            matches += anchors
            bounds = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in zip(bounds, bounds[1:])
            ]
    return matches


def _index_unique_items(
    items: Sequence[Hashable], indices: range
) -> dict[Hashable, int]:
    counts = Counter(items[indices.start : indices.stop])
    return {items[i]: i for i in indices if counts[items[i]] == 1}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence with increasing right indices, using patience sorting.

    ``matches`` must already be sorted by left index.
    """
    top_indices: list[int] = []
    top_matches: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(top_indices, match[1])
        predecessors[match] = top_matches[pile - 1] if pile else None
        top_indices[pile : pile + 1], top_matches[pile : pile + 1] = [match[1]], [match]
    subsequence = top_matches[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]

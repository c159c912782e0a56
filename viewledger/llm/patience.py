"""Patience alignment of two word sequences."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return (text position, template position) pairs of matching words, increasing in both.

    Words that occur exactly once in each sequence are candidate anchors, and their longest
    increasing subsequence is kept. Gaps between anchors are aligned recursively, since a word that
    repeats overall is often unique within a gap.
    """
    return _align_ranges(text, template, range(len(text)), range(len(template)))


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    reversed_pairs, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def _align_ranges(
    text: Sequence, template: Sequence, text_range: range, template_range: range
) -> list[Pair]:
    # Extend anchors over adjacent matching words. The text boundaries do not count as anchors.
    head, tail = [], []
    while (
        text_range
        and template_range
        and text_range.start > 0
        and text[text_range[0]] == template[template_range[0]]
    ):
        head.append((text_range[0], template_range[0]))
        text_range = text_range[1:]
        template_range = template_range[1:]
    while (
        text_range
        and template_range
        and text_range.stop < len(text)
        and text[text_range[-1]] == template[template_range[-1]]
    ):
        tail.append((text_range[-1], template_range[-1]))
        text_range = text_range[:-1]
        template_range = template_range[:-1]

    anchors = (
        _find_anchors(text, template, text_range, template_range)
        if text_range and template_range
        else []
    )
    for text_pos, template_pos in anchors:
        head += _align_ranges(
            text,
            template,
            range(text_range.start, text_pos),
            range(template_range.start, template_pos),
        )
        head.append((text_pos, template_pos))
        text_range = range(text_pos + 1, text_range.stop)
        template_range = range(template_pos + 1, template_range.stop)
    if anchors:
        head += _align_ranges(text, template, text_range, template_range)
    return head + tail[::-1]


def _find_anchors(
    text: Sequence, template: Sequence, text_range: range, template_range: range
) -> list[Pair]:
    """Return the longest increasing subsequence of shared words that are unique in both ranges.

    If no shared word is unique, fall back to the first occurrence of the least frequent one.
    """
    counts = Counter(text[i] for i in text_range) + Counter(
        template[i] for i in template_range
    )
    first_positions = {template[i]: i for i in reversed(template_range)}
    shared_pairs = [
        (i, first_positions[text[i]]) for i in text_range if text[i] in first_positions
    ]
    unique_pairs = [pair for pair in shared_pairs if counts[text[pair[0]]] == 2]
    if unique_pairs or not shared_pairs:
        return longest_increasing_subsequence(unique_pairs)
    return [min(shared_pairs, key=lambda pair: counts[text[pair[0]]])]

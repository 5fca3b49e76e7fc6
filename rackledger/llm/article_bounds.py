"""Separate a page's main article from other page-specific text, such as teasers, ads and comments."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

from rackledger.llm.html_lines import Line

# Minimum fraction of the page-specific text a container needs to qualify as the article, with and without the title.
MIN_TEXT_RATIO_WITH_TITLE = 0.25
MIN_TEXT_RATIO_WITHOUT_TITLE = 0.8


def find_article_indices(
    lines: Sequence[Line], candidate_indices: list[int]
) -> list[int]:
    """Return the candidate line indices that form the article, using article markup or else the likeliest container.

    If the article has no title, prepend the nearest preceding one.
    """
    title_indices = [i for i in candidate_indices if lines[i].is_title]
    if article_indices := [i for i in candidate_indices if lines[i].article]:
        titled_articles = {lines[i].article for i in title_indices} - {0}
        body_indices = [
            i
            for i in article_indices
            if lines[i].article in titled_articles or not titled_articles
        ]
    else:
        non_link_indices = [i for i in candidate_indices if not lines[i].is_link]
        body_indices = _find_main_container(
            lines, [i for i in non_link_indices if lines[i].in_main] or non_link_indices
        )
    if not body_indices or any(lines[i].is_title for i in body_indices):
        return body_indices
    return [i for i in title_indices if i < body_indices[0]][-1:] + body_indices


def _find_main_container(
    lines: Sequence[Line], candidate_indices: list[int]
) -> list[int]:
    """Return the candidate indices in the smallest container that meets the minimum text ratio.

    The search starts from the last title before the longest line, falling back to the longest line itself.
    """
    lengths = {
        i: len(lines[i].text) for i in candidate_indices if not lines[i].is_title
    }
    if not lengths:
        return candidate_indices
    prefix_sums = [0, *accumulate(lengths.get(i, 0) for i in range(len(lines)))]
    longest = max(lengths, key=lengths.get)
    title_indices = [i for i in candidate_indices if lines[i].is_title and i < longest]
    anchor, min_ratio = (
        (title_indices[-1], MIN_TEXT_RATIO_WITH_TITLE)
        if title_indices
        else (longest, MIN_TEXT_RATIO_WITHOUT_TITLE)
    )
    for start, end in _iter_ancestor_ranges(lines, anchor):
        if prefix_sums[end] - prefix_sums[start] >= min_ratio * prefix_sums[-1]:
            return [i for i in candidate_indices if start <= i < end]
    return candidate_indices


def _iter_ancestor_ranges(
    lines: Sequence[Line], line_index: int
) -> Iterator[tuple[int, int]]:
    """Yield the half-open line range of each multi-line container enclosing the given line, innermost first."""
    start, end = line_index, line_index + 1
    while boundaries := [
        boundary for boundary in (start, end) if 0 < boundary < len(lines)
    ]:
        depth = max(lines[boundary].joined_at for boundary in boundaries)
        while start > 0 and lines[start].joined_at >= depth:
            start -= 1
        while end < len(lines) and lines[end].joined_at >= depth:
            end += 1
        yield start, end

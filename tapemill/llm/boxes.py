"""Remove boilerplate that varies between pages and cannot be identified from markup alone.

Page diffing removes the label "Comments", but not the comments under it. However, those are in the
same *box* as their label, separate from the box that contains the headline and the article.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable
from itertools import accumulate

from tapemill.llm.html_lines import UNMARKED, Box, PageLines

_LEAD_CHARS = 80
# Minimum fraction of a page's text that a box must contain to qualify as the article core.
_CORE_SHARE = 1 / 4


def select_article_lines(
    page: PageLines,
    candidate_lines: list[int],
    shared_lines: Collection[int],
    similar_pages: Iterable[PageLines] = (),
) -> list[int]:
    """Filter the ``candidate_lines`` left by page diffing to those that belong to the article.

    A box is dropped if it starts with one of ``shared_lines`` and is mostly links. Outside the
    article core, either condition is enough. A single-line box (see ``_find_single_line_boxes``)
    is dropped if it also appears in one of ``similar_pages``, which have a similar template, and
    lies above the core or after the table cell enclosing the core. All other lines are kept,
    however small their share of the text. Without a headline, the core is the whole page.
    """
    links = set(page.links)
    page_box = Box(0, len(page.lines), "")
    boxes = [*page.boxes, page_box]
    count_plain_chars = _build_char_counter(
        page, (i for i in candidate_lines if i not in links)
    )
    count_link_chars = _build_char_counter(
        page, (i for i in candidate_lines if i in links)
    )
    core = _smallest_enclosing_box(
        boxes,
        _find_article_lead(page, candidate_lines, links) or page_box,
        count_plain_chars,
        _CORE_SHARE,
    )

    def is_boilerplate(box: Box) -> bool:
        signals = box.first in shared_lines, count_link_chars(box) > count_plain_chars(
            box
        )
        if box.end <= core.first or box.first >= core.end:
            return any(signals)
        return all(signals) and not box.holds(core)

    core_cell = next(
        (box for box in boxes if box.tag == "td" and box.holds(core)), page_box
    )
    ad_candidates = [
        box
        for box in _find_single_line_boxes(page)
        if box.end <= core.first or box.first >= core_cell.end
    ]
    recurring_kinds = (
        {box.kind for other in similar_pages for box in _find_single_line_boxes(other)}
        if ad_candidates
        else ()
    )
    ad_boxes = [box for box in ad_candidates if box.kind in recurring_kinds]
    boilerplate_depth = _count_enclosing_boxes(
        page, [*filter(is_boilerplate, boxes), *ad_boxes]
    )
    return [i for i in candidate_lines if not boilerplate_depth[i]]


def _find_single_line_boxes(page: PageLines) -> list[Box]:
    """Find ``div`` boxes outside any main section with a unique class and one unmarked line."""
    kind_counts = Counter(box.kind for box in page.boxes if box.kind)
    innermost = {
        box.first: box for box in reversed(page.boxes) if box.end == box.first + 1
    }
    return [
        box
        for line, box in innermost.items()
        if box.tag == "div"
        and kind_counts[box.kind] == 1
        and page.lines[line][0] == UNMARKED
    ]


def _find_article_lead(
    page: PageLines, candidate_lines: list[int], links: set[int]
) -> Box | None:
    """Find the span from the first headline to the next non-link line long enough to be prose."""
    headline = min(
        set(page.headlines).intersection(candidate_lines), default=len(page.lines)
    )
    lengths = {i: len(page.lines[i][1]) for i in candidate_lines if i not in links}
    min_chars = min(_LEAD_CHARS, max(lengths.values(), default=0) / 2)
    leads = (i for i, length in lengths.items() if i > headline and length >= min_chars)
    return next((Box(headline, lead + 1, "") for lead in leads), None)


def _smallest_enclosing_box(
    boxes: list[Box], inner: Box, count_chars: Callable[[Box], int], min_share: float
) -> Box:
    min_chars = min_share * count_chars(boxes[-1])
    return next(
        box for box in boxes if box.holds(inner) and count_chars(box) >= min_chars
    )


def _build_char_counter(page: PageLines, lines: Iterable[int]) -> Callable[[Box], int]:
    """Return a constant-time function that counts the characters of ``lines`` within a box."""
    included_lines = set(lines)
    lengths = (
        len(text) * (i in included_lines) for i, (_, text) in enumerate(page.lines)
    )
    prefix_sums = list(accumulate(lengths, initial=0))
    return lambda box: prefix_sums[box.end] - prefix_sums[box.first]


def _count_enclosing_boxes(page: PageLines, boxes: Iterable[Box]) -> list[int]:
    """Count the boxes that contain each line."""
    deltas = [0] * (len(page.lines) + 1)
    for box in boxes:
        deltas[box.first] += 1
        deltas[box.end] -= 1
    return list(accumulate(deltas))

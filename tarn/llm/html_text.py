"""Extract the main text of web pages using line-based text density.

Stripping the markup turns a page into a sequence of lines. Text density, the sum of line lengths
over a sliding window, rises where prose begins and drops to zero in link lists and between layout
groups. The article runs from such a rise to the next zero. Tags and attributes do not select content
directly: they only adjust the weight of a line's characters.
"""

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.llm.arrays import objects
from tarn.llm.html_lines import (
    CONTAINER_TAGS,
    CONTENT,
    HEADING_TAGS,
    PLAIN,
    Element,
    Line,
    strip_markup,
)
from tarn.llm.tasks import add_columns

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80

# Score multiplier for a segment that contains a headline or follows its short lead.
HEADLINE_BONUS = 4
# Blocks treated as prose even if they contain only links, and the divisor for their link length.
PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "figcaption"}
LINK_DISCOUNT = 10


def extract_main_text(
    pages: DataFrame,
    window: int = WINDOW_LINES,
    min_density: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Add or replace the `text` column by applying `extract_article` to each row's full `html`.

    The text is empty for null, empty and boilerplate-only pages. Rows are processed independently
    without a shuffle, so duplicate rows are preserved. Other columns are kept, and an empty input
    produces an empty result.
    """

    def extract_batch(pages: pa.Array) -> dict:
        return {
            "text": [
                extract_article(page or "", window, min_density)
                for page in objects(pages)
            ]
        }

    return add_columns(pages, "html", extract_batch, "text string")


@dataclass(frozen=True, eq=False)
class _TextSegment:
    """The lines between two zero-density gaps, with total weighted length and peak density."""

    lines: list[Line]
    mass: int
    peak: int

    @property
    def weight(self) -> int:
        return self.lines[0].element.weight

    @property
    def from_headline(self) -> list[Line]:
        """The lines from the first headline onward, or an empty list if there is no headline."""
        indices = (i for i, line in enumerate(self.lines) if _is_headline(line))
        return self.lines[next(indices, len(self.lines)) :]


def extract_article(
    page: str, window: int = WINDOW_LINES, min_density: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the article text in page order, with whitespace collapsed and entities decoded."""
    segments = list(_split_into_segments(strip_markup(page), window))
    # On pages with little text, lower the threshold to the highest non-boilerplate peak.
    peaks = (segment.peak for segment in segments if segment.weight >= PLAIN)
    min_peak = min(min_density * PLAIN, max(peaks, default=min_density * PLAIN))
    candidates = [
        segment
        for segment in segments
        if segment.peak >= min_peak or segment.from_headline
    ]
    if not candidates:
        return ""
    parts = _merge_continuations(_select_best_segment(candidates, window), segments)
    lines = [line for part in parts for line in part.lines]
    if not any(map(_is_headline, lines)):
        preceding = [
            candidate
            for candidate in candidates
            if candidate.lines[0].number < lines[0].number
        ]
        lines = _find_article_intro(preceding[-window:], min_peak) + lines
    elif parts[0].weight < CONTENT and parts[0].from_headline:
        lines = lines[lines.index(parts[0].from_headline[0]) :]
    return " ".join(line.text for line in lines)


def _split_into_segments(lines: list[Line], window: int) -> Iterator[_TextSegment]:
    """Split lines at zero-density gaps, padding each layout group with blanks to force a split."""
    padded_lines: list[Line | None] = []
    for _, group in groupby(lines, _get_layout_key):
        padded_lines += [*group, *[None] * window]
    lengths = [
        _prose_length(line) * line.element.weight if line else 0
        for line in padded_lines
    ]
    for span, peak in find_dense_ranges(lengths, window):
        yield _TextSegment(padded_lines[span], sum(lengths[span]), peak)


def _select_best_segment(candidates: list[_TextSegment], window: int) -> _TextSegment:
    """Return the highest-scoring segment, choosing the earliest on ties.

    A headline followed by only a short lead also boosts the next candidate.
    """

    def score(index: int) -> int:
        segment = candidates[index]
        follows_lead = index and 0 < len(candidates[index - 1].from_headline) <= window
        is_continuation = (
            follows_lead and segment.lines[0].element.block.name not in HEADING_TAGS
        )
        return segment.mass * (
            HEADLINE_BONUS if segment.from_headline or is_continuation else 1
        )

    return candidates[max(range(len(candidates)), key=score)]


def _merge_continuations(
    main: _TextSegment, segments: list[_TextSegment]
) -> list[_TextSegment]:
    """Return `main` with the segments of its layout group that link lists or ads split off."""
    layout_key = _get_layout_key(main.lines[0])
    container = _get_container(main.lines[0])
    line_range = range(
        container.first_line,
        container.first_line + container.n_lines * (container.name != "body"),
    )

    def is_article_part(segment: _TextSegment) -> bool:
        first = segment.lines[0]
        return (
            _get_layout_key(first) == layout_key
            or first.number in line_range
            and segment.weight >= main.weight
        )

    indices = [i for i, segment in enumerate(segments) if is_article_part(segment)]
    candidates = segments[indices[0] : indices[-1] + 1]
    return [
        segment for segment in candidates if segment.weight >= min(main.weight, PLAIN)
    ]


def _find_article_intro(preceding: list[_TextSegment], min_peak: int) -> list[Line]:
    """Return the last headline in the `preceding` segments and any dense text that follows it."""
    lines = []
    for segment in preceding:
        if from_headline := segment.from_headline:
            lines = from_headline if segment.peak >= min_peak else from_headline[:1]
        elif lines:
            lines = lines + segment.lines
    return lines


def find_dense_ranges(
    lengths: Sequence[int], window: int
) -> Iterator[tuple[slice, int]]:
    """Yield the line range and peak density of each run of nonzero sliding-window sums."""
    prefix_sums = [0] * window + list(accumulate([*lengths, *[0] * (window - 1)]))
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    start = 0
    for has_text, run in groupby(window_sums, bool):
        densities = list(run)
        if has_text:
            yield slice(start, start + len(densities) - window + 1), max(densities)
        start += len(densities)


def _is_headline(line: Line) -> bool:
    return line.element.block.name == "h1" and line.element.weight >= PLAIN


def _prose_length(line: Line) -> int:
    """Count a line's prose characters.

    Link text counts fully in headlines, is discounted in prose blocks and is ignored elsewhere.
    """
    link_length = len(line.text) - len(line.unlinked)
    if _is_headline(line) or not link_length:
        return len(line.text)
    if line.element.block.name in PROSE_TAGS:
        return len(line.unlinked) + link_length // LINK_DISCOUNT + 1
    return len(line.unlinked) * any(map(str.isalnum, line.unlinked))


def _get_container(line: Line) -> Element:
    """Return a line's region, falling back to its nearest multi-line container below <body>."""
    element = line.element.region or line.element.block
    while element is not element.region and element.container:
        is_outermost = element.container.name in ("html", "body")
        if element.name in CONTAINER_TAGS and (element.n_lines > 1 or is_outermost):
            break
        element = element.container
    return element


def _get_layout_key(line: Line) -> Hashable:
    """Return the key of a line's layout group. All lines in a group have the same weight.

    Sibling containers share a group if they are sections or are marked as content, if they have the
    same attributes, or if each contains a single line.
    """
    element = _get_container(line)
    weight = line.element.weight
    if element is element.region:
        return element, weight
    if element.name == "section" or element.says_content:
        return element.container, "flow", weight
    if element.attributes or element.n_lines == 1:
        return element.container, element.name, element.attributes, weight
    return element, weight

"""Extracts the main text of web pages using their line-block distribution.

With markup stripped, a page is a list of lines: long and dense in the main content, short or blank around it. Text
lengths are summed over a sliding window of lines. The content starts where that sum rises sharply and ends where it
drops to zero (Chen, "General web page text extraction based on the line-block distribution function").
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cartcast.llm.frames import map_texts
from cartcast.llm.markup import Line, strip_markup


class TextRegion(NamedTuple):
    """Lines `[start, stop)` with their total `weight`, maximum window sum (`peak`) and top-ranked line (`core`)."""

    start: int
    stop: int
    weight: int
    peak: int
    core: Line


@dataclass(frozen=True)
class LineBlockExtractor:
    """Extracts main content by text density. A sum of `surge` characters over `window` lines indicates body text.

    Regions are delimited by zero window sums. The main region is the one with the highest weight, preferring those
    inside <article> or <main>. Other regions are included if they share its container, or if their container has the
    same style and they reach both `surge` and `min_share` of its weight. All lines from the first included region
    through the last are kept, except link menus.
    """

    window: int = 3
    surge: int = 80
    min_share: float = 0.2

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError(f"window must be at least 1, got {self.window}")

    def main_text(self, html: str) -> str:
        lines = strip_markup(html, gap=self.window)
        if not (regions := list(self._stretches(lines))):
            return ""
        main = max(
            regions,
            key=lambda region: (
                region.core.standing,
                region.peak >= self.surge,
                region.weight,
            ),
        )

        def is_main_content(other: TextRegion) -> bool:
            is_dense = (
                other.peak >= self.surge
                and other.weight >= self.min_share * main.weight
            )
            return (
                other is main
                or other.core.style == main.core.style
                and (is_dense or other.core.box == main.core.box)
            )

        content_regions = list(filter(is_main_content, regions))
        text_lines = [
            line
            for line in lines[content_regions[0].start : content_regions[-1].stop]
            if line.text
        ]
        runs = [
            list(run) for _, run in groupby(text_lines, key=lambda line: line.is_link)
        ]
        return "\n".join(
            line.text
            for run in runs
            if not run[0].is_link or len(run) < self.window
            for line in run
        )

    def _stretches(self, lines: list[Line]) -> Iterator[TextRegion]:
        totals = [0, *accumulate(line.weight for line in lines)]
        window_sums = [
            totals[min(start + self.window, len(lines))] - totals[start]
            for start in range(len(lines))
        ]
        for is_nonzero, run in groupby(
            range(len(lines)), key=lambda start: window_sums[start] > 0
        ):
            if is_nonzero:
                content_indices = [i for i in run if lines[i].weight]
                start, stop = content_indices[0], content_indices[-1] + 1
                top_line = max(
                    lines[start:stop], key=lambda line: (line.standing, line.weight)
                )
                yield TextRegion(
                    start,
                    stop,
                    totals[stop] - totals[start],
                    max(window_sums[start:stop]),
                    top_line,
                )


def with_main_text(
    pages: DataFrame,
    extractor: LineBlockExtractor = LineBlockExtractor(),
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add each page's main text: its blocks in page order, one per line, with character references decoded.

    Whitespace within a block is collapsed to one space. Null, empty and boilerplate-only pages produce an empty string.
    Tolerates malformed markup, runs in time linear in the page length, and requires no shuffle.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extractor.main_text(html) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn(text_col, map_texts(pages, html_col, extract, "string"))

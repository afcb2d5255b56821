"""Sample texts whose lines are known to be content or boilerplate, to fit the line labels on.

Two sources know lines one by one.  Web pages say in their markup what is navigation, advertising
or footer and what is the article.  In documents labelled good, lines that many documents
share are headers and footers and the others are content; documents labelled bad hold none.
"""

from __future__ import annotations

from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilscreen.llm.line_labels import LineField, content_shares, fit_line_field, line_features
from soilscreen.llm.text_arrays import text_slices
from soilscreen.llm.text_statistics import Lines, measure

# Pages and documents of each label that the fit uses at most.
SAMPLE = 250
# A line that this many documents hold is a header or footer.
SHARED_BY = 20

_LINE_BREAKS = {"p", "div", "li", "ul", "ol", "br", "tr", "table", "article", "section", "h1", "h2", "h3", "h4", "h5", "h6"}
_FRAMES = {"nav", "header", "footer", "aside", "form", "menu"}
_UNSEEN = {"script", "style", "title", "head", "template"}


class _PageLines(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[tuple[str, bool]] = []
        self.parts: list[str] = []
        self.frames: list[str] = []
        self.unseen: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, not self.frames))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _LINE_BREAKS or tag in _FRAMES:
            self.end_line()
        advert = tag == "div" and "ad" in (dict(attrs).get("class") or "").split()
        if tag in _FRAMES or advert or self.frames and tag == self.frames[-1]:
            self.frames.append(tag)
        if tag in _UNSEEN:
            self.unseen.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _LINE_BREAKS or tag in _FRAMES:
            self.end_line()
        if self.frames and self.frames[-1] == tag:
            self.frames.pop()
        if tag in self.unseen:
            del self.unseen[self.unseen.index(tag) :]

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """Visible lines of a page, and whether each belongs to its content."""
    parser = _PageLines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def _sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, the same ones on every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)


def sample_pages(pages: DataFrame, size: int = SAMPLE) -> list[list[tuple[str, bool]]]:
    """(line, is content) of sampled pages that show any text."""
    found = [page_lines(r.html) for r in _sample(pages.where("html is not null"), "page_id", size).collect()]
    return [lines for lines in found if lines]


def sample_documents(docs: DataFrame, labels: DataFrame, size: int = SAMPLE, shared_by: int = SHARED_BY) -> list[list[tuple[str, bool]]]:
    """(line, is content) of sampled documents with ``labels(doc_id, quality)``."""
    known = docs.where("text is not null").select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")
    chosen = _sample(known.where("quality = 1"), "doc_id", size).union(_sample(known.where("quality = 0"), "doc_id", size)).collect()
    wanted = docs.sparkSession.createDataFrame({(line,) for r in chosen for line in r.text.split("\n")}, "line string")
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    held = lines.join(F.broadcast(wanted), "line").groupBy("line").count().where(F.col("count") >= shared_by)
    shared = {r.line for r in held.collect()}
    return [[(line, r.quality == 1 and line not in shared) for line in r.text.split("\n")] for r in chosen]


def _measured(lines: list[tuple[str, bool]]) -> tuple[Lines, np.ndarray]:
    (texts,) = text_slices(pa.array(["\n".join(line for line, _ in lines)]), 1 << 40)
    return measure(texts).lines, np.array([content for _, content in lines], float)


def rightly_judged(documents: list[tuple[Lines, np.ndarray]], field: LineField) -> float:
    """Share of texts that hold mostly content, or mostly boilerplate, and are labelled so."""
    return float(np.mean([(2 * (x.n_words @ y) >= x.n_words.sum()) == (content_shares(x, field)[0] >= 0.5) for x, y in documents]))


def fit_on_samples(docs: DataFrame, labels: DataFrame, pages: DataFrame, size: int = SAMPLE) -> LineField:
    """Fit the line labels on at most ``size`` pages and ``size`` documents of each label.

    Most sampled texts change their label rarely or never, which overstates the pull between
    neighbouring lines: it would drown short texts in their own header.  So the pull is set to the
    part of its fitted value that judges most documents rightly.
    """
    documents = [_measured(lines) for lines in sample_documents(docs, labels, size)]
    examples = documents + [_measured(lines) for lines in sample_pages(pages, size)]
    field = fit_line_field([(line_features(lines), content) for lines, content in examples], steps=300)
    choices = [field._replace(same_label=round(field.same_label * part / 10, 2)) for part in range(10, 0, -1)]
    return max(choices, key=lambda choice: rightly_judged(documents, choice))

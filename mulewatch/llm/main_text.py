"""Main text of HTML pages by tag-path ratios.

Every text node has a root-to-leaf path of tags with their class names. Text
length and punctuation are summed per path; running prose gives long,
punctuated paths, navigation gives many short ones. The sums, smoothed over
neighbouring blocks of the page, add up in the elements that hold them, and
the smallest container of most of the prose is the content: the article or
main element where there is one. All its blocks stay, headings and one-word
paragraphs too, except for page furniture.

Names such as "sidebar" lower the score of what they hold. They make an
element furniture only if it holds neither the article nor most of the prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mulewatch.llm.arrow import slices, texts

#: What is left of a block's score for each element around it that is named or tagged like furniture.
EVIDENCE = 0.25
#: Blocks that an element named like furniture must have to count as the page's prose.
PROSE_BLOCKS = 3
#: Links that make a list of links, if most of its text is in them.
LIST_LINKS = 3

#: Elements that have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start a block of text and end an open paragraph.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
          "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "tr", "ul"}
#: Elements whose text can be judged together.
SECTIONS = {"article", "body", "div", "html", "main", "section", "td"}
#: Elements whose text is never shown as part of a page's prose.
SILENT = {"button", "head", "iframe", "noscript", "object", "option", "script", "select", "style", "svg", "template",
          "textarea", "title"}
#: Elements that are furniture unless they hold the content.
ASIDE = {"aside", "dialog", "footer", "form", "nav"}
#: Words in class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disclaimer"
    r"|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|outbrain|pagination|popup|promo\w*|related|replies"
    r"|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|taboola|toolbar)(?:$|[\s_-])", re.I)
#: Names that tell what stands beside an element, or what it lacks.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|hide|no|show|with|without)[_-][\w-]+", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")


class _Page(HTMLParser):
    """Collects elements, and blocks of text with their path."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, path so far, number, whether its text is left out.
        self.open: list[tuple[str, str, int, bool]] = [("", "", 0, False)]
        #: Of each element: its tag, the element around it, and whether it looks like furniture.
        self.tags, self.parents, self.marked = [""], [0], [False]
        #: Path, block element, and the pieces of text with the element that holds each.
        self.blocks: list[tuple[str, int, list[tuple[int, str]]]] = []
        self.parts: list[tuple[int, str]] = []
        self.path = ""

    def end_block(self) -> None:
        if any(not text.isspace() for _, text in self.parts):
            holder = self.parts[0][0]
            while holder and self.tags[holder] not in BLOCKS:
                holder = self.parents[holder]
            self.blocks.append((self.path, holder, self.parts))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" and self.parts:
            self.parts.append((self.parts[-1][0], " "))
        if tag in BLOCKS:
            self.end_block()
            self._close("p", BLOCKS - {"p"})
            if tag in ("li", "dd", "dt", "tr", "td", "th"):
                self._close(tag, {"ul", "ol", "dl", "table"})
        if tag in VOID:
            return
        _, path, around, silent = self.open[-1]
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.marked.append(
            tag in ASIDE or tag == "header" and not any(x[0] in ("article", "main") for x in self.open)
            or tag not in ("html", "body", "article", "main") and bool(named) and bool(FURNITURE.search(LAYOUT.sub("", named))))
        self.tags.append(tag)
        self.parents.append(around)
        self.open.append((tag, f"{path}/{tag}.{named}" if named else f"{path}/{tag}", len(self.tags) - 1, silent or tag in SILENT))

    def _close(self, tag: str, stop: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self._close(tag, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        _, path, element, silent = self.open[-1]
        if not silent:
            if not self.parts:
                self.path = path
            self.parts.append((element, data))

    def around(self, element: int) -> set[int]:
        """The element and all that hold it."""
        found = {0}
        while element:
            found.add(element)
            element = self.parents[element]
        return found

    def sums(self, values: list[float]) -> list[float]:
        """Each element's value with those of all elements in it."""
        values = list(values)
        for i in range(len(values) - 1, 0, -1):
            values[self.parents[i]] += values[i]
        return values

    def inherited(self, values: list[bool]) -> list[int]:
        """How many of an element and those around it have the value."""
        found = [int(values[0])]
        for i in range(1, len(values)):
            found.append(found[self.parents[i]] + values[i])
        return found


def _scores(page: _Page) -> list[float]:
    """Each block's tag-path ratio, smoothed over its neighbours."""
    paths: dict[str, list[int]] = {}  # nodes, characters and punctuation marks of each path
    for path, _, parts in page.blocks:
        text = " ".join("".join(x for _, x in parts).split())
        sums = paths.setdefault(path, [0, 0, 0])
        for i, n in enumerate((1, len(text), len(PUNCTUATION.findall(text)))):
            sums[i] += n
    ratio = [(1 + marks) * chars / nodes for nodes, chars, marks in (paths[path] for path, _, _ in page.blocks)]
    return [sum(ratio[max(0, i - 1):i + 2]) / len(ratio[max(0, i - 1):i + 2]) for i in range(len(ratio))]


def _smallest(page: _Page, scores: list[float]) -> int:
    """The smallest section with more than half of the score."""
    return max((i for i, x in enumerate(scores) if 2 * x > scores[0] and (not i or page.tags[i] in SECTIONS)), default=0)


def extract(html: str) -> str:
    """The page's main text, one line per block; "" if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    size = len(page.tags)
    scores, blocks, chars, linked = [0.0] * size, [0] * size, [0] * size, [0] * size
    marks, links = page.inherited(page.marked), page.inherited([x == "a" for x in page.tags])
    for (_, holder, parts), score in zip(page.blocks, _scores(page)):
        scores[holder] += score * EVIDENCE ** marks[holder]
        blocks[holder] += 1
        for element, text in parts:
            n = len(text.strip())
            chars[element] += n
            linked[element] += n if links[element] else 0
    total, blocks, chars, linked = map(page.sums, (scores, blocks, chars, linked))

    articles = page.inherited([x in ("article", "main") for x in page.tags])
    lead = max((i for i in range(size) if page.tags[i] in ("article", "main") and articles[i] == 1 and chars[i]),
               key=total.__getitem__, default=0)
    core = _smallest(page, chars)
    holders = page.around(lead) | (page.around(core) if blocks[core] >= PROSE_BLOCKS else set())
    furniture = page.inherited([x and i not in holders for i, x in enumerate(page.marked)])

    total = page.sums([0 if furniture[i] else x for i, x in enumerate(scores)])
    if lead and 2 * total[lead] >= total[0]:
        inside = page.inherited([i == lead for i in range(size)])
    else:  # all of the page but lists of links beside the content
        counts = page.sums([x == "a" for x in page.tags])
        content = {lead, _smallest(page, total)}
        near = set().union(*map(page.around, content))
        within = page.inherited([i > 0 and i in content for i in range(size)])
        lists = page.inherited([i not in near and not within[i] and counts[i] >= LIST_LINKS and 2 * linked[i] > chars[i]
                                for i in range(size)])
        inside = [not x for x in lists]
    lines = (" ".join("".join(text for element, text in parts if not furniture[element]).split())
             for _, holder, parts in page.blocks if inside[holder])
    return "\n".join(filter(None, lines))


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the HTML; null or empty pages give "".

    A column already named like ``text`` is replaced. Rows stay in their
    partitions (no shuffle).
    """
    kept = [c for c in pages.columns if c not in (html, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html):
            found = pa.array(map(extract, texts(batch.column(html))), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], names=[*kept, text])

    schema = pages.select(*kept, F.lit("").alias(text)).schema
    return pages.select(*kept, html).mapInArrow(run, schema)

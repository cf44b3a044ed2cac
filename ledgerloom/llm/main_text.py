"""Main text of web pages by text-to-tag ratio.

The standard library's parser reads a page as a stream of events. Each block
of text has a ratio of characters to tags; long paragraphs stand out from
link lists. The ratios are smoothed along the page with a Gaussian, blocks
above one standard deviation are taken as content, and the regions (articles
or innermost divisions) that hold them are kept whole, short paragraphs
included. Parts that name themselves as something else, by tag or by class or
id, are left out before. A class or id does not count if the element holds the
page's ``main``, an article or all of its text: it names the layout then. Nor
does that of a heading, which names what stands below it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SMOOTHING = 1.0

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
OTHER_TAGS = frozenset(
    "head script style noscript template svg math iframe object canvas nav menu header footer aside form button select "
    "textarea dialog".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
REGION_TAGS = frozenset("article main section div table body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose end tag may be missing: what the start of another one ends, and where the search for it stops.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
OTHER_NAMES = re.compile(
    r"(?<!\bhas)(?<!\bno)(?<!\bwith)(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|comments?|replies|disqus|sidebar|widget|menu|nav\w*|breadcrumbs?|header|masthead|footer|share|sharing|"
    r"social|related|recommended|login|signup|search|pagination|pager|skip)(?:$|[\s_-])",
    re.IGNORECASE,
)


class PageBlocks(HTMLParser):
    """Blocks of text outside marked boilerplate: text, tags before and in it, and region."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Open elements that matter: tag, whether text in them is left out, the region they belong to, and
        #: the elements around them, by number, that a class or id names as something else.
        self.open: list[tuple[str, bool, int, frozenset[int]]] = [("", False, 0, frozenset())]
        self.found: list[tuple[list[tuple[str, frozenset[int]]], int, int]] = []
        self.pieces: list[tuple[str, frozenset[int]]] = []
        self.tags = 1
        self.regions = 0
        self.named = 0
        self.layout: set[int] = set()
        #: How many elements of each tag are open.
        self.depth: Counter = Counter()

    def finish_block(self) -> None:
        if any(not piece.isspace() for piece, _ in self.pieces):
            self.found.append((self.pieces, self.tags, self.open[-1][2]))
            self.tags = 1
        self.pieces = []

    def blocks(self) -> list[tuple[str, int, int]]:
        """Blocks of the whole page; tags of those left out count for the next one."""
        blocks, before = [], 0
        around = [names - self.layout for pieces, _, _ in self.found for piece, names in pieces if not piece.isspace()]
        self.layout |= frozenset.intersection(*around) if around else frozenset()
        for pieces, tags, region in self.found:
            text = " ".join("".join(piece for piece, names in pieces if names <= self.layout).split())
            if text:
                blocks.append((text, tags + before, region))
                before = 0
            else:
                before += tags - 1
        return blocks

    def end(self, at: int) -> None:
        """Close an open element and all within it."""
        self.depth.subtract(tag for tag, *_ in self.open[at:])
        del self.open[at:]

    def end_implied(self, tag: str) -> None:
        """Close the element that the start of this one ends without an end tag."""
        ended, stops = IMPLIED_ENDS.get(tag, ({"p"}, BLOCK_TAGS))
        if any(self.depth[t] for t in ended):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in ended:
                    self.end(at)
                    break
                if self.open[at][0] in stops:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCK_TAGS:
            self.finish_block()
            self.end_implied(tag)
        elif tag == "br":
            self.pieces.append((" ", frozenset()))
        if tag in VOID_TAGS:
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        other = tag in OTHER_TAGS or any(name == "hidden" for name, _ in attrs)
        named = bool(names and tag not in ("html", "body", "main") and tag not in HEADINGS and OTHER_NAMES.search(names))
        if other or named or tag in BLOCK_TAGS or tag == self.open[-1][0]:
            _, skipped, region, around = self.open[-1]
            if named:
                self.named += 1
                around |= {self.named}
            elif tag == "main" or tag == "article" and not self.depth["article"]:
                # An article within an article is a comment on it or a related one.
                if not (skipped or other):
                    self.layout |= around
            if tag in REGION_TAGS and not self.depth["article"] and not self.depth["main"]:
                self.regions += 1
                region = self.regions
            self.open.append((tag, skipped or other, region, around))
            self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCK_TAGS:
            self.finish_block()
        if self.depth[tag]:
            self.end(next(at for at in range(len(self.open) - 1, 0, -1) if self.open[at][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.pieces.append((data, self.open[-1][3]))


def main_text(html: str | None) -> str:
    """Text of the content regions, blocks in page order joined by line breaks."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.finish_block()
    blocks = page.blocks()
    if not blocks:
        return ""
    regions = np.array([region for _, _, region in blocks])
    if (regions == regions[0]).all():
        return "\n".join(text for text, _, _ in blocks)
    ratios = np.array([len(text) / tags for text, tags, _ in blocks])
    reach = np.arange(-3, 4)
    weights = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratios, 3), weights, "valid") / np.convolve(np.pad(np.ones(len(ratios)), 3), weights, "valid")
    chosen = regions[smooth >= min(smooth.std(), smooth.max())]
    return "\n".join(text for (text, _, _), keep in zip(blocks, np.isin(regions, chosen), strict=True) if keep)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        text = [main_text(html) for html in batch["html"]]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text, "n_chars": [len(t) for t in text]})


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars`` (code points).

    Null and empty pages, and pages without text, give an empty text. Character
    references are decoded, white space within a block becomes one blank, and
    nothing else is cut.
    """
    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInPandas(
        _extract, "page_id long, url string, text string, n_chars long"
    )

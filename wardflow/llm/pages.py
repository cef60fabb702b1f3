"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block tags, and those inside menus, footers,
sidebars, forms, adverts, notices and comments are left out, unless what looks
like one holds the article.  The first pass
decides the others by length, links and, where the language's are known, stop
words.  The second lets every undecided block take over the label of the nearest
decided one, where blocks of the same section count as nearer than any other.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has he in is it of on or that the this to was were which will with
    au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
    auf aus bei das dem den der des die ein eine für im in ist mit nicht sich sie sind und von war wird zu
    al como con del el en es esta los las más no para pero por que se su una y""".split()
)
#: The last letter of the Latin script's main blocks, and letters that stand for a syllable or a word.
LATIN = "\u024f"
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")
#: Elements whose text is never shown or never prose.
SILENT = frozenset("script style noscript template textarea select datalist option button iframe object svg title".split())
#: Elements that hold no article text, and words in ``class``, ``id`` or ``role`` that say the same.
ASIDE = frozenset("nav footer aside menu dialog".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|popup|modal|comments?|"
    r"replies|disqus|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|related|share|social|newsletter|subscribe|"
    r"complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that stand for what an element holds, however much that is, and not for what is beside its text.
NEVER_ARTICLE = re.compile(
    r"(?:^|\s)(?:ads?|adverts?|advertisement|sponsored|cookies?|consent|comments?|replies|disqus)"
    r"(?:[_-](?:area|list|section|thread|banner|notice|bar|box))*(?=\s|$)",
    re.IGNORECASE,
)
#: Where a new word begins in names like ``siteFooter``.
CAPITAL = re.compile("(?<=[a-z0-9])(?=[A-Z])")
SECTIONS = frozenset("article main section div nav footer aside header form ul ol dl table menu dialog".split())
BLOCKS = SECTIONS | frozenset(
    "html head body p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr address figure figcaption fieldset legend summary details".split()
)
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())


@dataclass
class Block:
    text: str
    links: int  # characters inside links
    section: int


@dataclass
class Section:
    """The page, an article or main element, or an element that seems to hold no article text."""

    parent: int
    tag: str
    aside: bool  # by its tag
    never: bool  # by a name of NEVER_ARTICLE
    maybe: bool  # a form, or by another name


class Blocks(HTMLParser):
    """Text blocks of a page, with where they stand."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[tuple[str, int]] = [("", 0)]  # element, section
        self.sections = [Section(0, "", False, False, False)]
        self.silent: list[str] = []
        self.link = False
        self.parts: list[str] = []
        self.links = 0
        # a link that went past a block tag counts there only once its end tag comes
        self.past = False
        self.pending = 0
        self.linked: list[tuple[Block, int]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(text, self.links, self.open[-1][1]))
            if self.pending:
                self.linked.append((self.found[-1], self.pending))
        self.parts, self.links, self.pending = [], 0, 0

    def set_link(self, open_: bool) -> None:
        self.link, self.past, self.pending, self.linked = open_, False, 0, []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            if tag == "option":
                self.end_option()
            self.silent.append(tag)
        elif tag == "a":
            self.set_link(True)
        elif tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.flush()
            self.past = self.link
        if tag in SECTIONS:
            section = self.open[-1][1]
            article = tag in ("article", "main")
            aside = tag in ASIDE or (tag == "header" and not any(t in ("article", "main") for t, _ in self.open))
            names = [CAPITAL.sub("-", v) for k, v in attrs if k in ("class", "id", "role") and v]
            never = tag != "main" and any(NEVER_ARTICLE.search(v) for v in names)
            maybe = tag == "form" or (not article and any(ASIDE_NAMES.search(v) for v in names))
            if article or aside or never or maybe:
                self.sections.append(Section(section, tag, aside, never, maybe))
                section = len(self.sections) - 1
            self.open.append((tag, section))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT:
            if tag in self.silent:
                del self.silent[self.silent.index(tag) :]
        elif tag == "a":
            for block, characters in self.linked:
                block.links += characters
            self.links += self.pending
            self.set_link(False)
        if tag in BLOCKS:
            self.end_option()
            self.flush()
        if tag in SECTIONS:
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), None)
            if at:
                del self.open[at:]

    def end_option(self) -> None:
        """Options need no end tag: the next one ends them, and so does the end of what they stand in."""
        if self.silent and self.silent[-1] == "option":
            self.silent.pop()

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.past:
                self.pending += len(data.strip())
            elif self.link:
                self.links += len(data.strip())


def extent(text: str) -> int:
    """Length in letters of an alphabet; a letter that stands for a syllable or a word counts as three."""
    return len(text) if text.isascii() else len(text) + 2 * len(DENSE.findall(text))


def decide(blocks: list[Block], shortest: int = 70, stop_words: float = 0.1, links: float = 0.3) -> list[bool | None]:
    """Whether each block of a page is main text; None if it alone doesn't tell.

    Stop words tell only in their own languages.  In other scripts, and on pages
    where over a quarter of the long text lacks them, every long block with few
    links is main text.
    """
    labels: list[bool | None] = []
    lacking: dict[int, int] = {}  # words of long blocks in Latin script with too few stop words
    total = 0
    for i, block in enumerate(blocks):
        labels.append(False if block.links > links * len(block.text) else None)
        if labels[i] is None and extent(block.text) >= shortest:
            words = re.findall(r"[^\W\d_]+", block.text.lower())
            if 2 * sum(extent(w) for w in words if w[0] > LATIN) > sum(map(extent, words)):
                labels[i] = True
                continue
            total += len(words)
            if sum(w in STOP_WORDS for w in words) >= stop_words * len(words) > 0:
                labels[i] = True
            elif words:
                lacking[i] = len(words)
    if 4 * sum(lacking.values()) > total:
        for i in lacking:
            labels[i] = True
    return labels


def surely_aside(sections: list[Section]) -> list[bool]:
    """Per section whether its tag or name, or that of one around it, rules out article text."""
    main = [s.tag == "main" for s in sections]
    for i in range(len(sections) - 1, 0, -1):
        main[sections[i].parent] |= main[i]
    out = [False]
    for s, holds_main in zip(sections[1:], main[1:], strict=True):
        out.append(out[s.parent] or s.aside or (s.never and not holds_main))
    return out


def likely_aside(sections: list[Section], blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Per section whether it, or one around it, is a form or has a name of ``ASIDE_NAMES``, and doesn't hold the article.

    Articles are ``article`` elements with main text, at least a third as long as the
    longest; else ``main``; else, or if these are a small part of the text, the page.
    What holds one, or most of the text of the one it stands in, is not aside.  The
    page counts as one too if the articles are less than half of it.
    """
    text, prose = [0] * len(sections), [False] * len(sections)
    for block, label in zip(blocks, labels, strict=True):
        if label is not False:
            text[block.section] += extent(block.text)
            prose[block.section] |= label is True
    for i in range(len(sections) - 1, 0, -1):
        text[sections[i].parent] += text[i]
        prose[sections[i].parent] |= prose[i]
    articles = {0}
    for tag in ("article", "main"):
        found = [i for i, s in enumerate(sections) if s.tag == tag and prose[i]]
        longest = max((text[i] for i in found), default=0)
        found = {i for i in found if 3 * text[i] >= longest}
        if found and 4 * sum(text[i] for i in found) >= text[0]:
            articles = found
            break
    holds = [i in articles or s.tag == "main" for i, s in enumerate(sections)]
    for i in range(len(sections) - 1, 0, -1):
        holds[sections[i].parent] |= holds[i]
    out, within = [False], [0 if 2 * sum(text[i] for i in articles) < text[0] or 0 in articles else None]
    for i, s in enumerate(sections[1:], 1):
        article = within[s.parent]
        most = article is not None and 2 * text[i] > text[article]
        out.append(out[s.parent] or (s.maybe and not holds[i] and not most))
        within.append(i if i in articles else article)
    return out


def main_text(html: str | None) -> str:
    """Blocks of the page's main text, joined by blank lines; empty if there are none."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    aside = surely_aside(parser.sections)
    blocks = [b for b in parser.found if not aside[b.section]]
    labels = decide(blocks)
    aside = likely_aside(parser.sections, blocks, labels)
    labels = [x for b, x in zip(blocks, labels, strict=True) if not aside[b.section]]
    blocks = [b for b in blocks if not aside[b.section]]
    nearest = [(3 * len(blocks), True)] * len(blocks)  # distance and label; main text if nothing is decided
    last: dict[int, int] = {}
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last.clear()
        latest = None
        for i in order:
            if labels[i] is not None:
                last[blocks[i].section] = latest = i
                continue
            own = last.get(blocks[i].section)
            for j, extra in ((own, 0), (latest, len(blocks))):
                if j is not None:  # of equally near ones, main text wins
                    nearest[i] = min(nearest[i], (abs(i - j) + extra, labels[j]), key=lambda x: (x[0], not x[1]))
    keep = [b.text for b, x, (_, near) in zip(blocks, labels, nearest, strict=True) if (near if x is None else x)]
    return "\n\n".join(keep)


def extract_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Adds the main text of every page's whole ``html`` as ``column`` (replaced if there).

    A NULL or empty page has an empty text.
    """
    kept = pages.drop(column)
    kind = T.StructType(kept.schema.fields + [T.StructField(column, T.StringType())])

    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(html) for html in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, column])

    return kept.mapInArrow(extract, kind)

"""Main text of web pages by text density.

A page's parser events are cut into lines at block elements.  A line's density
is its characters per tag; smoothing the densities with a Gaussian lets short
lines count with their neighbours, and two clusters of the smoothed densities
(two-means) separate content from the rest.  The content region is the
innermost element that holds most of the characters of the dense lines, with the
elements beside it that hold dense lines or the headline.  Where ``article`` and
``main`` elements hold as much of them, those give the region its borders.  Everything in the region belongs to the text, short lines too, except for what the page itself marks as
something else: menus, headers, footers, sidebars, notices, adverts, forms,
scripts, styles and reader comments.  Such a mark does not count on an element
around the article itself.

Defined cases: a null or empty page, or one without text, gives the empty
string; unclosed and stray tags are tolerated; repeated rows are treated alike.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from clearfee.llm.batches import map_texts
from clearfee.sources.tables import read_table

# Elements whose whole content is not part of an article.
ASIDE_TAGS = frozenset("head title script style noscript template nav aside footer button "
                       "select textarea iframe object svg canvas audio video dialog menu".split())
# A header holds the page's name and menus, but inside an article its headline.
HEADER_TAG = "header"
# Words in class, id or role that mark such content.
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar widget related recommended "
    "comment comments disqus respond reply replies cookie cookies consent gdpr notice notices "
    "alert popup modal newsletter subscribe subscription signup share sharing social footer "
    "masthead complementary contentinfo search pagination pager toolbar".split())
# Words that may stand beside them in one name.  A name with any other word, such as
# ``share-price`` or ``has-sidebar``, says something else.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box btn button buttons card cards center column container content cta feed form global "
    "group header icons inner inline item items js layout left link links list main mobile more news outer page "
    "panel post posts primary reader readers right row secondary section site slot sticky stories tags text thread "
    "title top unit user users wrap wrapper articles article".split())
WORD = re.compile(r"[a-z]+")
# Elements inside a line; every other tag begins a new one.
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd "
                        "label mark q rp rt ruby s samp small span strike strong sub sup time tt u "
                        "var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# Elements that can hold a whole article; others hold a line or a list.
HOLDER_TAGS = ARTICLE_TAGS | {"page", "html", "body", "div", "section", "center", "td"}

# Standard deviation of the smoothing in lines, and the share of the dense
# lines' characters that the content region, or a wrapper around it, must hold.
SMOOTHING = 1.0
REGION_SHARE = 0.8
# Clusters whose mean densities differ by less than this factor are one.
CLUSTER_FACTOR = 3.0


def names_aside(names: str) -> bool:
    """Whether one of the names in a class, id or role marks something beside the article."""
    for name in names.lower().split():
        words = WORD.findall(name)
        if not ASIDE_WORDS.isdisjoint(words) and ASIDE_WORDS.union(LAYOUT_WORDS).issuperset(words):
            return True
    return False


class Lines(HTMLParser):
    """Collects a page's lines: text, number of tags and enclosing elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.tags = {0: "page"}
        self.asides: set[int] = set()
        self.linking: set[int] = set()
        self.open: list[tuple[str, int, bool]] = [("page", 0, False)]
        self.pieces: list[str] = []
        self.count = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append((text, self.count, tuple(number for _, number, _ in self.open)))
        self.pieces.clear()
        self.count = 0

    def skips(self, tag: str) -> bool:
        """Whether an element never holds text of the article."""
        return tag in ASIDE_TAGS or (
            tag == HEADER_TAG and not any(name in ARTICLE_TAGS for name, _, _ in self.open))

    def is_marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether an element is a form or named as something other than the article."""
        if tag in ARTICLE_TAGS or tag in ("html", "body"):
            names = [value for name, value in attrs if name in ("class", "id") and value]
            return tag == "article" and any("comment" in WORD.findall(n.lower()) for n in names)
        return tag == "form" or (tag != HEADER_TAG and any(
            names_aside(value) for name, value in attrs if name in ("class", "id", "role") and value))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_line()
        self.count += 1
        if tag == "a":
            self.linking.update(number for _, number, _ in self.open)
        if tag in VOID_TAGS:
            return
        if tag == "p" and self.open[-1][0] == "p":
            self.open.pop()
        number = len(self.tags)
        self.tags[number] = tag
        if self.is_marked(tag, attrs):
            self.asides.add(number)
        self.open.append((tag, number, self.open[-1][2] or self.skips(tag)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_line()
        self.count += 1
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == tag:
                del self.open[at:]
                return
            # An inline or paragraph end tag cannot close the blocks around it.
            if (tag in INLINE_TAGS or tag == "p") and name not in INLINE_TAGS:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.pieces.append(data)


def dense(lines: list[tuple[str, int, tuple[int, ...]]]) -> np.ndarray:
    """Mask of the lines whose smoothed density is in the upper of two clusters."""
    # On a log scale one very long line does not make all others sparse.
    density = np.log([len(text) / (tags + 1) for text, tags, _ in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(density, 3, "edge"), kernel / kernel.sum(), "valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    if high - low < np.log(CLUSTER_FACTOR):
        return np.full(len(lines), True)
    return smooth >= (low + high) / 2


def without_asides(lines: list[tuple[str, int, tuple[int, ...]]], tags: dict[int, str],
                   asides: set[int]) -> list[tuple[str, int, tuple[int, ...]]]:
    """The lines outside of elements marked as something other than the article.

    A mark does not count on an element around the page's articles or around
    most of its dense text: such a class tells of the layout, as ``has-sidebar``.
    """
    around = [[n for n in path if n in asides] for _, _, path in lines]
    if not any(around):
        return lines
    articles = any(tags[n] in ARTICLE_TAGS for (_, _, path), marks in zip(lines, around)
                   if not marks for n in path)
    # Text counts for the innermost mark, so a list of comments is no wrapper;
    # beside an article, nor is an element with bare text, such as an advert.
    inside: dict[int, int] = {}
    wrappers: set[int] = set()
    for (text, _, path), marks, counts in zip(lines, around, dense(lines)):
        if counts:
            number = marks[-1] if marks and not (articles and path[-1] == marks[-1]) else 0
            inside[number] = inside.get(number, 0) + len(text)
    most = max(inside, key=inside.__getitem__)
    if most and inside[most] >= REGION_SHARE * sum(inside.values()):
        wrappers.update(next((marks for marks in around if marks and marks[-1] == most), ()))
    # Of the articles, those under the fewest marks are the page's own; others
    # are cards in a sidebar or a list of related ones.
    above = []
    for _, _, path in lines:
        first = next((i for i, n in enumerate(path) if tags[n] in ARTICLE_TAGS and n not in asides), None)
        if first is not None:
            above.append([n for n in path[:first] if n in asides and n not in wrappers])
    fewest = min(map(len, above), default=0)
    wrappers.update(n for marks in above if len(marks) == fewest for n in marks)
    return [line for line, marks in zip(lines, around) if wrappers.issuperset(marks)]


def beside(core: int, inside: dict[int, int], lines: list[tuple[str, int, tuple[int, ...]]],
           tags: dict[int, str]) -> set[int]:
    """Elements next to the core, or next to one around it, that hold dense lines or a headline."""
    around = next(path[:path.index(core) + 1] for _, _, path in lines if core in path)
    found = set()
    for _, _, path in lines:
        split = next((i for i, (a, b) in enumerate(zip(path, around)) if a != b), None)
        if split is not None and (path[split] in inside or "h1" in (tags[n] for n in path[split:])):
            found.add(path[split])
    return found


def choose_region(lines: list[tuple[str, int, tuple[int, ...]]], tags: dict[int, str],
                  linking: set[int]) -> list[str]:
    """The texts of the lines in the content region."""
    inside: dict[int, int] = {}
    total = 0
    for (text, _, path), counts in zip(lines, dense(lines)):
        if counts:
            total += len(text)
            for number in path:
                inside[number] = inside.get(number, 0) + len(text)
    core = max(n for n, chars in inside.items()
               if chars >= REGION_SHARE * total and tags[n] in HOLDER_TAGS)
    # Nested ones belong to the outermost, and a page can hold several.
    outermost = {next((n for n in path if tags[n] in ARTICLE_TAGS), None) for _, _, path in lines}
    articles = outermost - {None}
    marked = sum(inside.get(n, 0) for n in articles) >= REGION_SHARE * total
    region = articles if marked else {core}
    region |= beside(next(n for n in articles if n in inside) if marked else core, inside, lines, tags)
    # An article with a link and without a dense line is a card that leads to another page.
    return [text for text, _, path in lines if region.intersection(path)
            and all(n in inside or n not in linking or tags[n] != "article" for n in path)]


def extract(html: str) -> str:
    """The main text of one page."""
    parser = Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines and without_asides(parser.lines, parser.tags, parser.asides)
    return " ".join(choose_region(lines, parser.tags, parser.linking)) if lines else ""


def extract_main_text(pages: DataFrame, html: str = "html",
                      keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Columns ``keep`` and ``text``, the main text of each page."""
    return map_texts(pages, list(keep), html, [StructField("text", StringType())],
                     lambda: lambda page: (extract(page),))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page of a corpus folder."""
    found = extract_main_text(read_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

"""The main text of web pages by tag-path ratios.

The text of a page hangs at the ends of paths such as ``body/article/p``. A path that
carries article text has long, well punctuated pieces; menus and labels have short
ones. Both ratios are computed per path, smoothed over neighbouring pieces and
multiplied, and the paths above a threshold hold content. The element that encloses
them is the article, and all its blocks are taken, short ones too, except for what its
markup names as something else (navigation, adverts, comments and the like). A name
does not count where it would leave out the article itself, as that of a page-wide
``<div class="has-sidebar">`` would.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What follows a tag's name, up to its end or that of the page. Quotes count only after an equals sign.
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?)*+"
#: A comment, an element whose content is no markup, a tag, or text. Each ends with the page at the latest, so no part is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|math)(?=[\s/>]){ATTRIBUTES}(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|(?P<text>(?:[^<]++|<(?![a-z!?/]))++)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")

#: Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on within a line; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that can enclose an article.
CONTAINERS = set("article body center div html main section table tbody td tr".split())
#: Elements that a new one of the same kind ends, and what they stay within.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = set("address article aside blockquote center div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements and roles that are never part of an article.
ASIDE_TAGS = set("aside button dialog footer head menu nav select".split())
ASIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Words in a class or id that name something other than the article.
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies respond share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them whose parts are often article elements too, but not the page's article.
LISTING_NAMES = set("comment comments disqus promo promotion related replies respond sponsored".split())
#: A punctuated piece of this length is prose; beside it, comments and the like are never the article, however long.
PROSE_CHARS = 60

#: Elements nested deeper than this count as lying side by side, as in browsers.
MAX_DEPTH = 512

#: Weights of a piece's neighbours when ratios are smoothed.
SMOOTHING = np.array([0.25, 0.5, 1.0, 0.5, 0.25])
#: An article or main element that holds this share of the content is the article.
ENCLOSING_SHARE = 0.9


def aside_words(tag: str, attributes: str) -> set[str]:
    """The words of an element's class, id and role that name something other than an article's text."""
    found: set[str] = set()
    if tag not in ("html", "body", "article", "main") and "=" in attributes:
        for name, *values in ATTRIBUTE.findall(attributes):
            found |= set(re.split(r"[^a-z]+", "".join(values).lower())) & (ASIDE_ROLES if name.lower() == "role" else ASIDE_NAMES)
    return found


class Page:
    """The pieces of text of a page that may be content, each with its element and block.

    Elements are numbered from 0, the page itself, so that parents come before their
    children. ``named`` are those that look like asides, ``listings`` those of them
    that may hold articles of their own.
    """

    def __init__(self, source: str):
        self.parents, self.tags = [-1], [""]
        self.named: set[int] = set()
        self.listings: set[int] = set()
        self.pieces: list[tuple[str, int, int]] = []
        # Open elements: number, tag, whether inside an aside, and the place of the innermost one that is not inline.
        stack, block = [(0, "", False, 0)], 0
        opened = Counter({"": 1})
        for token in TOKEN.finditer(source):
            if token["text"] is not None:
                if not stack[-1][2]:
                    self.pieces.append((html.unescape(token["text"]), stack[-1][0], block))
                continue
            if token["tag"] is None:
                continue
            tag = token["tag"].lower()
            if tag == "br":
                self.pieces.append((" ", stack[-1][0], block))
                continue
            block += tag not in INLINE
            if token["end"]:
                while opened[tag]:
                    last = stack.pop()[1]
                    opened[last] -= 1
                    if last == tag:
                        break
                continue
            if tag in VOID:
                continue
            around = stack[-1][3]
            if around and stack[around][1] in SELF_ENDING.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set()):
                opened.subtract(s[1] for s in stack[around:])
                del stack[around:]
            _, _, aside, around = stack[-1]
            number = len(self.tags)
            self.parents.append(stack[min(len(stack), MAX_DEPTH) - 1][0])
            self.tags.append(tag)
            words = aside_words(tag, token["attributes"])
            if tag == "form" or words:
                self.named.add(number)
                if words & LISTING_NAMES:
                    self.listings.add(number)
            in_article = opened["article"] or opened["main"]
            aside = aside or tag in ASIDE_TAGS or (tag == "header" and not in_article)
            stack.append((number, tag, aside, around if tag in INLINE else len(stack)))
            opened[tag] += 1
        self.drop_asides()

    def within(self, own: dict[int, int]) -> list[int]:
        """The sum over each element and all that it encloses."""
        sums = [own.get(e, 0) for e in range(len(self.tags))]
        for e in range(len(sums) - 1, 0, -1):
            sums[self.parents[e]] += sums[e]
        return sums

    def merge_named(self) -> None:
        """Keep only the outer one of nested named elements of one kind that hold the same text."""
        count, nearest = self.within(Counter(e for text, e, _ in self.pieces if text.strip())), [-1]
        for e in range(1, len(self.tags)):
            above = nearest[self.parents[e]]
            if e in self.named and above >= 0 and count[e] == count[above] and (e in self.listings) == (above in self.listings):
                self.named.remove(e)
            nearest.append(e if e in self.named else above)

    def drop_asides(self) -> None:
        """Leave out the text of named elements, but of none that encloses the article."""
        self.merge_named()
        while True:
            outer, article = [-1], [0]
            for e in range(1, len(self.tags)):
                above = self.parents[e]
                outer.append(outer[above] if outer[above] >= 0 else e if e in self.named else -1)
                article.append(e if self.tags[e] in ("article", "main") and self.tags[article[above]] != "article" else article[above])
            wrapper = self.wrapper(outer, article)
            if wrapper < 0:
                break
            self.named.remove(wrapper)
        self.pieces = [p for p in self.pieces if outer[p[1]] < 0]

    def wrapper(self, outer: list[int], article: list[int]) -> int:
        """A named element that encloses the article, or -1. ``outer``: each element's outermost named one; ``article``: the article or main element it is in, or 0."""
        full = [p for p in self.pieces if p[0].strip()]
        free = {article[e] for _, e, _ in full if outer[e] < 0}
        scope = next((x for tag in ("article", "main") if (x := {e for e in free if self.tags[e] == tag})), set())
        full = [p for p in full if not scope or article[p[1]] in scope]
        others = [p for p in full if outer[p[1]] not in self.listings]
        if any(len(text.strip()) >= PROSE_CHARS and PUNCTUATION.search(text) for text, _, _ in others):
            full = others
        held, marked, open_chars = {}, {}, 0
        for text, e, _ in full:
            if outer[e] < 0:
                open_chars += len(text)
            else:
                held[outer[e]] = held.get(outer[e], 0) + len(text)
                if article[e] and not scope and outer[e] not in self.listings:
                    marked[outer[e]] = marked.get(outer[e], 0) + len(text)
        if marked and max(marked.values()) >= open_chars:
            return max(marked, key=marked.get)
        if sum(held.values()) <= open_chars:
            return -1
        content = [full[i][1] for i in content_pieces(self, full)]
        return -1 if any(outer[e] < 0 for e in content) else max(held, key=held.get)

    def paths(self) -> list[int]:
        """A number for each element's path of tags from the root."""
        known: dict[tuple[int, str], int] = {}
        out = [0]
        for e in range(1, len(self.tags)):
            out.append(known.setdefault((out[self.parents[e]], self.tags[e]), len(known) + 1))
        return out


def content_pieces(page: Page, pieces: list[tuple[str, int, int]]) -> list[int]:
    """Places of the pieces on the paths whose smoothed length and punctuation ratios are above the threshold."""
    full = [i for i, (text, _, _) in enumerate(pieces) if text.strip()]
    if not full:
        return []
    paths = page.paths()
    _, path = np.unique([paths[pieces[i][1]] for i in full], return_inverse=True)
    count = np.bincount(path)
    ratios = []
    for measure in (lambda t: len(t.strip()), lambda t: 1 + len(PUNCTUATION.findall(t))):
        per_path = np.bincount(path, [measure(pieces[i][0]) for i in full]) / count
        spread = np.convolve(per_path[path], SMOOTHING, "full")[2:-2] / np.convolve(np.ones(len(full)), SMOOTHING, "full")[2:-2]
        ratios.append(np.bincount(path, spread) / count)
    fused = ratios[0] * ratios[1]
    threshold = min(fused[path].std(), fused.max())
    return [i for i, p in zip(full, path) if fused[p] >= threshold]


def enclosing_element(page: Page, content: list[int]) -> int:
    """The article or main element that holds nearly all content, or else the innermost container that holds all of it."""
    chars, count = Counter(), Counter()
    for i in content:
        text, element, _ = page.pieces[i]
        chars[element] += len(text)
        count[element] += 1
    chars, count = page.within(chars), page.within(count)
    articles = [e for e, tag in enumerate(page.tags) if tag in ("article", "main") and count[e] and chars[e] >= ENCLOSING_SHARE * chars[0]]
    if articles:
        return articles[0]
    return max(e for e, n in enumerate(count) if n == count[0] and (e == 0 or page.tags[e] in CONTAINERS))


def main_text(source: str) -> str:
    """The blocks of a page's article in order, with an empty line between them; empty if there is none."""
    page = Page(source)
    content = content_pieces(page, page.pieces)
    if not content:
        return ""
    article = enclosing_element(page, content)
    inside, blocks = [article == 0], {}
    for e in range(1, len(page.tags)):
        inside.append(e == article or inside[page.parents[e]])
    for text, element, block in page.pieces:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def extracted(source: Column) -> Column:
    """The main text of an html column."""

    @F.arrow_udf("string")
    def run(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "") for page in batch.to_pylist()], pa.string())

    return run(source)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of each page and its number of characters, ``n_chars``; columns of these names are replaced.

    A null or empty html, or one without text, gives an empty text.
    """
    return pages.withColumn("text", extracted(F.col("html"))).withColumn("n_chars", F.length("text").cast("long"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of a folder's web pages."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "url", "text", "n_chars")

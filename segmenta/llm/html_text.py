"""Main text of web pages by composite text density.

Every DOM node gets its characters per tag, lowered for link text. A node's sum over its children is largest for the
element that holds the article; the lowest density between that element and the body is the threshold for further
parts of the same article. From the body down, each part that reaches it gives the element with its largest sum.

Defined results: null, empty and text-free pages give an empty string; damaged mark-up is read as browsers do in the
common cases (unclosed tags end with their parent); a page without mark-up is its own text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text never belongs to an article.
DROPPED = set("script style noscript template svg iframe object canvas nav footer aside button select "
              "textarea dialog menu head title audio video".split())
BLOCKS = set("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 "
             "h4 h5 h6 header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Words in class, id or role that mark a part of the page around the article.
AROUND = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
             "disqus footer menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar "
             "social sponsor sponsored subscribe toolbar widget complementary contentinfo".split())
#: The same, but for the head of the article itself.
HEADER, OF_ARTICLE = {"header", "masthead"}, {"article", "content", "entry", "post", "story"}
ARTICLE = {"article", "main"}
#: A form with one of these inside wraps the page; the text of other forms belongs to no article.
PAGE = {"article", "main", "h1"}
#: Elements that may stay unclosed.
OPEN_ENDED = {"li", "p", "dt", "dd", "tr", "td", "th", "option"}
#: An opening tag of the first kind ends an open element of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}} | {t: {"p"} for t in BLOCKS - {"li", "dt", "dd", "tr", "td", "th"}}
SCOPE = {"table", "ul", "ol", "dl", "article", "main", "section", "div", "body", "html"}

#: A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


class Node:
    __slots__ = ("tag", "parts", "parent", "chars", "tags", "link_chars", "link_tags", "density", "total", "in_article")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent, self.parts = tag, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.in_article = tag in ARTICLE or parent is not None and parent.in_article


def _around(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in DROPPED or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    for name, value in attrs:
        if name in ("class", "id", "role"):
            for word in (value or "").lower().split():
                parts = re.split("[-_]", word)
                if name == "id" and in_article:
                    parts = [word]  # ids within an article name its sections, such as related-work
                if parts[0] not in ("has", "no", "with", "without") and (parts[0] in AROUND or parts[-1] in AROUND):
                    return True
                if parts[-1] in HEADER and parts[0] not in OF_ARTICLE and not in_article:
                    return True
        elif name == "hidden":
            return True
    return False


class _Tree(HTMLParser):
    """The elements and texts of a page, without the parts around the article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.here = Node("html", None)
        self.nodes = [self.root]
        self.skipped: list[str] = []
        self.open = Counter()

    def _close(self, node: Node) -> None:
        """End an open element and all within it."""
        while self.here is not node.parent:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent

    def handle_starttag(self, tag, attrs):
        if self.skipped and self.skipped[0] in ENDS.get(tag, ()) and not SCOPE & set(self.skipped):
            self.skipped = []  # the skipped element was left unclosed
        if self.skipped:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if ends := ENDS.get(tag):
            node = self.here
            while node.parent and node.tag not in ends and node.tag not in SCOPE:
                node = node.parent
            if node.parent and node.tag in ends:
                self._close(node)
        if tag in VOID:
            self.here.parts.append("\n" if tag == "hr" else " ")
            return
        if _around(tag, attrs, self.here.in_article):
            self.skipped.append(tag)
            return
        self.here = Node(tag, self.here)
        self.here.parent.parts.append(self.here)
        self.nodes.append(self.here)
        self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
                return
            if self.skipped[0] not in OPEN_ENDED or not self.open[tag]:
                return
            self.skipped = []  # the end of its parent ends it too
        if self.open[tag] > 0:
            node = self.here
            while node.tag != tag:
                node = node.parent
            self._close(node)

    def handle_data(self, data):
        if not self.skipped:
            self.here.parts.append(data)


def _without_forms(nodes: list[Node]) -> list[Node]:
    """The nodes without forms and what they hold, but for forms that wrap the page."""
    wraps = set()
    for node in reversed(nodes):
        if node.parent and (node.tag in PAGE or id(node) in wraps):
            wraps.add(id(node.parent))
    kept, out = {id(nodes[0])}, nodes[:1]
    for node in nodes[1:]:
        if id(node.parent) in kept:
            if node.tag == "form" and id(node) not in wraps:
                node.parent.parts[node.parent.parts.index(node)] = " "
            else:
                kept.add(id(node))
                out.append(node)
    return out


def _measure(nodes: list[Node]) -> None:
    """Counts of every subtree, then densities; children come after their parents in the list."""
    for node in reversed(nodes):
        own = sum(len("".join(x.split())) for x in node.parts if isinstance(x, str))
        node.chars += own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        if node.chars:
            tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
            base = math.log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars + share * node.chars + math.e)
            node.density = node.chars / tags * math.log(max(1.0, node.chars / links * tags / link_tags)) / math.log(max(base, 1.0001))
        if node.parent:
            node.parent.total += node.density


def _parts(nodes: list[Node], threshold: float) -> set[int]:
    """The element with the largest sum in each part that the threshold lets through from the body down."""
    largest = {id(n): n for n in nodes}
    for node in reversed(nodes[1:]):
        own, above = largest[id(node)], largest[id(node.parent)]
        if own.total > above.total or own.total == above.total and above is not node.parent:  # the outermost and first
            largest[id(node.parent)] = own
    reached, chosen = {id(nodes[0])}, set()
    for node in nodes[1:]:
        if id(node.parent) in reached and node.density >= threshold:
            reached.add(id(node))
            if (part := largest[id(node)]).chars > 2 * part.link_chars:
                chosen.add(id(part))
    return chosen


def _blocks(node: Node, chosen: set[int] | None) -> list[str]:
    """Texts of the blocks in page order; chosen: only what lies in these nodes."""
    out: list[list[str]] = [[]]
    stack: list = [(node, chosen is None or id(node) in chosen)]
    while stack:
        item, take = stack.pop()
        if item is None:
            out.append([])
        elif isinstance(item, str):
            if take:
                out[-1].append(item)
        else:
            take = take or chosen is not None and id(item) in chosen
            edge = [(None, take)] if item.tag in BLOCKS else []
            stack += edge + [(x, take) for x in reversed(item.parts)] + edge
    found = (" ".join("".join(x).split()) for x in out)
    return [x for x in found if x]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, one a line."""
    tree = _Tree()
    tree.feed(_CUT_TAG.sub("", html or ""))
    tree.close()
    nodes = _without_forms(tree.nodes)
    _measure(nodes)
    best = max(nodes, key=lambda n: n.total)  # of equal sums, the outermost and first
    if not best.total:
        return "\n".join(_blocks(tree.root, None))
    threshold, node, article = best.density, best, None
    while node:
        if node.tag == "article" or node.tag == "main" and not article:
            article = node  # an element that the page itself marks as the article is taken whole
        if node.parent:
            threshold = min(threshold, node.density)
        node = node.parent
    if article:
        return "\n".join(_blocks(article, None))
    return "\n".join(_blocks(tree.root, _parts(nodes, threshold) | {id(best)}))


def extract_text(html: Column) -> Column:
    """The main text of a column of pages."""

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())

    texts.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(texts, "string").asNondeterministic()(html)

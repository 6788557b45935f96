"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is not markup, tags, declarations, and what a cut-off page ends with.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe|template|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|<[a-z][^>]*\Z", re.I | re.S)
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADLINES = frozenset("h1 h2 h3".split())
ARTICLES = frozenset(("article", "main"))
#: A marked element without a landmark holds the article only if it has so many characters outside links, and such a share
#: of the page's. Readers' comments are often longer than the article, so they need nearly all.
LEAST_ARTICLE, LEAST_SHARE, COMMENTS_SHARE = 100, 0.25, 0.9
COMMENTS = re.compile("comment|replies|disqus", re.I)
#: Elements that never belong to an article's text.
ASIDE = frozenset("nav footer aside button select dialog menu".split())
#: The names that layouts give to elements.
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Words in such names that mark parts beside the article.
MARKS = re.compile(r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|nav\w*|menu|breadcrumbs?|sidebar|side-bar|"
                   r"footer|comments?|replies|disqus|related|share|social|newsletter|subscribe|popup|modal|login|complementary|contentinfo)(?![a-z])")
#: Of these, words that articles are about too. With another word of content beside them ("social-history") they mark nothing.
TOPICS = frozenset("banner consent cookie cookies login menu newsletter notice related share social subscribe".split())
LAYOUT = frozenset("area bar block body bottom box button buttons center col column container content end floating form header icons inner item "
                   "items left link links list main media message module outer page panel policy posts post right row section signup site sticky "
                   "text title top widget wrap wrapper".split())
#: Wording of notices that stand below articles in plain elements.
NOTICE = re.compile(r"©|\(c\) ?\d{4}|copyright|rights reserved|cookie", re.I)
#: Elements that hold the text of an article; a bare line in a plain element may be a notice or an advert.
PROSE = HEADLINES | frozenset("h4 h5 h6 p li td th dd dt blockquote pre figcaption caption".split())
#: An opening tag of the left kind ends an open element of the right kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class _Node:
    """An element: its parent and children, its tags, characters and link characters, and where its blocks of text lie.

    ``at`` and ``end`` bound the places of the element and all in it among the page's elements. ``marked`` is 0, or the
    share of the page's text from which a marked element counts as the article's container. ``prosaic`` elements are, or
    hold, one of ``PROSE``, and ``titled`` ones a headline.
    """

    __slots__ = ("name", "up", "children", "tags", "chars", "link_chars", "first", "last", "marked", "at", "end", "prosaic", "titled")

    def __init__(self, name: str, up: _Node | None, first: int, at: int = 0, marked: float = 0.0) -> None:
        self.name, self.up, self.children, self.at, self.end, self.marked = name, up, [], at, at, marked
        self.tags, self.chars, self.link_chars, self.first, self.last = 1, 0, 0, first, first
        self.prosaic = self.titled = False
        for flag, names in (("prosaic", PROSE), ("titled", HEADLINES)):
            n = self if name in names else None
            while n is not None and not getattr(n, flag):
                setattr(n, flag, True)
                n = n.up

    @property
    def prose(self) -> int:
        """Characters outside links."""
        return self.chars - self.link_chars

    @property
    def density(self) -> float:
        """Characters outside links for each tag."""
        return self.prose / self.tags

    @property
    def mostly_links(self) -> bool:
        return 2 * self.prose <= self.chars

    def holds(self, other: _Node) -> bool:
        return self.at <= other.at < self.end


def _mark(attributes: str) -> str | None:
    """The name among an element's class, id and role that marks it as no part of an article."""
    for names in NAMES.findall(attributes):
        for name in names.strip("\"'").lower().split():
            if MARKS.search(name):
                words = {w for w in re.split(r"[^a-z]+", name) if w}
                if not words & TOPICS or words <= TOPICS | LAYOUT:
                    return name
    return None


def main_text(html: str | None) -> str:
    """Blocks of the page's main part, parted by empty lines; empty for a page without text."""
    blocks: list[str] = []
    pending: list[str] = []
    root = node = _Node("body", None, 0)
    nodes = [root]
    links, skipped, at = 0, [], 0
    standing: Counter[str] = Counter()  # open elements by name

    def flush() -> None:
        if text := " ".join(unescape("".join(pending)).split()):
            blocks.append(text)
            node.chars += len(text)
        pending.clear()

    def close(upto: _Node) -> None:
        nonlocal node
        while True:
            node.last, node.end, up = len(blocks), len(nodes), node.up
            if up is None:
                return
            up.tags, up.chars, up.link_chars = up.tags + node.tags, up.chars + node.chars, up.link_chars + node.link_chars
            standing[node.name] -= 1
            done, node = node, up
            if done is upto:
                return

    def opened(names: tuple[str, ...], within: frozenset[str]) -> _Node | None:
        if not any(map(standing.__getitem__, names)):
            return None
        n = node
        while n.up is not None and n.name not in names:
            if n.name in within:
                return None
            n = n.up
        return n if n.up is not None else None

    html = html or ""
    for token in TOKEN.finditer(html):
        piece, at = html[at:token.start()], token.end()
        if piece and not skipped:
            pending.append(piece)
            if links:
                node.link_chars += len(piece.strip())
        if not token[3]:
            continue
        name, ending = token[3].lower(), bool(token[2])
        if skipped:
            if ending and name in skipped:
                while skipped.pop() != name:
                    pass
            elif not ending and name not in VOID and name not in INLINE and name != "p" and name != "li":
                skipped.append(name)
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if ending else 1
            elif name == "br":
                pending.append(" ")
            node.tags += not ending
            continue
        if name in ("html", "head", "body"):
            continue
        flush()
        links = 0
        if ending:
            if target := opened((name,), frozenset()):
                close(target)
            continue
        if name not in VOID and name in ASIDE:
            skipped.append(name)
            continue
        if target := opened(("p",), frozenset(("td", "li", "article", "section", "div", "blockquote"))):
            close(target)
        if name in ENDS and (target := opened(ENDS[name], frozenset(("ul", "ol", "dl", "table", "select")))):
            close(target)
        if name in VOID:
            node.tags += 1
        else:
            mark = _mark(token[4]) if name not in HEADLINES else None
            marked = COMMENTS_SHARE if mark and COMMENTS.search(mark) else LEAST_SHARE if mark or name == "form" else 0.0
            standing[name] += 1
            child = _Node(name, node, len(blocks), len(nodes), marked)
            node.children.append(child)
            nodes.append(child)
            node = child
    if not skipped:
        pending.append(html[at:])
    flush()
    close(root)
    out = _take_out(nodes, _page_headers(nodes)) + _take_out_marked(nodes)
    top, menus = _with_rest_of_article(*_densest(root), blocks)
    left_out = {k for n in out + menus for k in range(n.first, n.last)}
    return "\n\n".join(blocks[k] for k in range(top.first, top.last) if k not in left_out)


def _page_headers(nodes: list[_Node]) -> list[_Node]:
    """Headers of the page, not of its article: those outside an ``article``, unless the page's headline stands in one."""
    headers = [n for n in nodes if n.name == "header"]
    if not headers:
        return []
    headlines = [n for n in nodes if n.name == "h1"]
    free = [h for h in headlines if not any(n.holds(h) for n in headers)]
    around = set()
    for n in nodes:  # parents come before their children
        if n.name == "article" or n.up in around:
            around.add(n)
    titled = lambda n: not free and n.up.up is not None and any(n.holds(h) for h in headlines)
    return [n for n in headers if n not in around and not titled(n)]


def _take_out(nodes: list[_Node], out: list[_Node]) -> list[_Node]:
    """Take elements, none in another one, out of the tree and of the sums over it."""
    for n in out:
        up = n.up
        while up is not None:
            up.tags, up.chars, up.link_chars = up.tags - n.tags, up.chars - n.chars, up.link_chars - n.link_chars
            up = up.up
    gone = set(out)
    for up in {n.up for n in out}:
        up.children = [c for c in up.children if c not in gone]
    for n in out:
        for k in range(n.at, n.end):
            nodes[k].marked = 0.0
    return out


def _take_out_marked(nodes: list[_Node]) -> list[_Node]:
    """Take forms and marked elements out of the tree, except those around the article; returns what was taken out.

    An element is around the article if an ``h1`` or an unmarked ``article`` or ``main`` stands in it, or if it has much of
    the page's text and no such part elsewhere has a tenth as much.
    """
    if not any(n.marked for n in nodes):
        return []
    around, parts = set(), []
    for n in nodes:
        if n.name == "h1" or n.name in ARTICLES and not n.marked:
            parts.append(n.up if n.name == "h1" else n)
            while n is not None and n not in around:
                around.add(n)
                n = n.up
        elif n.name in HEADLINES:  # a marked article with a headline of its own, as in lists of posts
            while n is not None and n.name not in ARTICLES:
                n = n.up
            if n is not None:
                around.add(n)

    def elsewhere(m: _Node) -> bool:
        return any(10 * p.prose >= m.prose and not m.holds(p) and not p.holds(m) for p in parts)

    total, out, at = nodes[0].prose, [], 0
    while at < len(nodes):
        n = nodes[at]
        at += 1
        sure = n in around and not n.mostly_links
        if n.marked and not sure and (n not in around and n.prose < max(LEAST_ARTICLE, n.marked * total) or elsewhere(n)):
            out.append(n)
            at = n.end
    return _take_out(nodes, out)


def _densest(root: _Node) -> tuple[_Node, float]:
    """The element whose children's densities add up highest, and the density of the sparsest one on its path.

    Only elements at least as dense as the sparsest one on their path from the body are looked into.
    """
    best, threshold, most, left = root, root.density, sum(c.density for c in root.children), [(root, root.density)]
    while left:
        node, least = left.pop()
        for child in node.children:
            if child.density >= least:
                total = sum(c.density for c in child.children)
                if total > most:
                    best, threshold, most = child, least, total
                left.append((child, min(least, child.density)))
    return best, threshold


def _with_rest_of_article(best: _Node, threshold: float, blocks: list[str]) -> tuple[_Node, list[_Node]]:
    """The element that holds ``best`` and all text that belongs with it, and the menus and notices in it that do not.

    That is the ``article`` around it, and any parent that has text of its own or another child that belongs with it. Groups
    of links do not, nor do bare lines less dense than ``threshold`` that come before the headline or are worded as notices. Such a
    parent starts or ends with these, unless a headline names them.
    """
    top, menus, waiting, node = best, [], [], best
    while (parent := node.up) is not None:
        texts = [c for c in parent.children if c.chars]

        def is_menu(c: _Node) -> bool:
            if c is node or c.name == "p" or c.name in HEADLINES:
                return False
            bare = not c.prosaic and c.density < threshold
            return c.mostly_links or bare and (node.titled if c.at < node.at else bool(NOTICE.search(" ".join(blocks[c.first:c.last]))))

        own = parent.chars > sum(c.chars for c in texts)
        if parent.name == "article":
            top, menus, waiting = parent, [], []
        else:
            if not own:
                first, last = 0, len(texts)
                while first < last and is_menu(texts[first]):
                    first += 1
                while last > first and is_menu(texts[last - 1]):
                    last -= 1
                if last and texts[last - 1].name in HEADLINES:
                    last = len(texts)
                waiting += texts[:first] + texts[last:]
            if own or any(c is not node and not is_menu(c) for c in texts):
                top, menus = parent, menus + waiting
                waiting = []
        node = parent
    return top, menus


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the HTML of every page by its main text: all other columns, then ``text`` and ``n_chars`` (long).

    Menus, headers, footers, sidebars, adverts, forms, scripts and comments are left out, character references decoded,
    and blocks parted by an empty line. A null, empty or text-free page has an empty text. Whole pages are read; broken
    markup is closed as browsers do in the common cases.
    """
    kept = [f for f in pages.schema.fields if f.name not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(h.as_py()) for h in b[html_col]]
            columns = [b[f.name] for f in kept] + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), "text", "n_chars"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["text string", "n_chars long"])
    return pages.select(*[F.col(f.name) for f in kept], html_col).mapInArrow(extract, schema)

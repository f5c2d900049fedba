"""Extract the main text of web pages by scoring the document tree.

Every paragraph gives points for its length and commas to its parent, and half
as many to its grandparent. Points are discounted by the share of the text that
is links. The container with most points is kept, with its siblings that read
like text.

Forms, articles within articles and containers with names such as "sidebar" are
left out, unless hardly any prose stands outside them: then they wrap the article.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = set("aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
BLOCKS = set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul aside".split()
)
PARAGRAPHS = {"p", "pre", "blockquote", "td", "li", "dd", "div", "section", "article", "main", "body"}
HEAD = set("base link meta noscript script style template title".split())
# A form or clutter-named container counts as a wrapper if it holds this many
# times the prose outside.
WRAPPER = 4
# Share of prose, against what is kept so far, that makes more of the page part of the article.
PART = 0.3
# A neighbouring article with links and less than this share of the main one's prose is a teaser.
TEASER = 0.2
# Names that pages give to everything but the article.
CLUTTER = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|"
    r"popup|promo\w*|reactions|related|replies|responses|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# Open elements that a start tag closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "doubtful", "score")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.doubtful, self.score = tag, parent, dropped, doubtful, 0.0
        self.children: list[Node | str] = []


class _Tree(HTMLParser):
    """Builds the tree of a page, closing what its author left open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.open: Counter[str] = Counter()

    def _close(self, tags: set[str], within: set[str]) -> None:
        if not any(self.open[t] for t in tags):
            return
        node = self.at
        while node.parent and node.tag not in tags and node.tag not in within:
            node = node.parent
        if node.parent and node.tag in tags:
            while self.at is not node.parent:
                self._leave()

    def _leave(self) -> None:
        self.open[self.at.tag] -= 1
        self.at = self.at.parent

    def _leave_head(self) -> None:
        """Content ends a head that its author left open."""
        if self.at.tag == "head":
            self._leave()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD:
            self._leave_head()
        if tag in VOID:
            self.at.children.append(" ")
            return
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._close(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        named = dict(attrs)
        inside_article = tag == "header" and self.open["article"] > 0
        hidden = "hidden" in named or re.search(r"display\s*:\s*none", named.get("style") or "") or named.get("aria-hidden") == "true"
        label = " ".join(named.get(k) or "" for k in ("class", "id", "role"))
        clutter = tag not in ("html", "body", "article", "main") and CLUTTER.search(label)
        drop = tag in DROPPED or bool(hidden) or (tag == "header" and not inside_article)
        # An article within an article is a reader's comment or points to another page.
        nested = tag == "article" and self.open["article"] > 0
        node = Node(tag, self.at, drop, not drop and (tag == "form" or bool(clutter) or nested))
        self.at.children.append(node)
        self.at = node
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.at.children.append(" ")
        else:
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        self.at.children.append(data)


def _upwards(node: Node | None):
    while node:
        yield node
        node = node.parent


def _blocks(top: Node) -> list[str]:
    """Texts of the blocks below a node in page order, white space collapsed."""
    out, run, todo = [], [], [top]

    def flush() -> None:
        if text := " ".join("".join(run).split()):
            out.append(text)
        run.clear()

    while todo:
        item = todo.pop()
        if item is None:
            flush()
        elif isinstance(item, str):
            run.append(item)
        elif not item.dropped:
            if item.tag in BLOCKS:
                flush()
                todo.append(None)
            todo.extend(reversed(item.children))
    flush()
    return out


def _measure(root: Node) -> tuple[list[Node], dict[int, tuple[int, int]]]:
    """Nodes in page order, and the characters of text and of links below each."""
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        order.append(node)
        todo.extend(c for c in reversed(node.children) if isinstance(c, Node) and not c.dropped)
    sizes: dict[int, tuple[int, int]] = {}
    for node in reversed(order):
        text = sum(len(c.strip()) if isinstance(c, str) else sizes.get(id(c), (0, 0))[0] for c in node.children)
        links = text if node.tag == "a" else sum(sizes.get(id(c), (0, 0))[1] for c in node.children if isinstance(c, Node))
        sizes[id(node)] = text, links
    return order, sizes


def _drop_clutter(root: Node) -> None:
    """Drop the doubtful containers, but for those that wrap the page's prose."""
    order, sizes = _measure(root)
    # Prose below each node outside doubtful containers, and the outermost of these.
    plain: dict[int, int] = {id(root): 0}
    inner: dict[int, list[Node]] = {id(root): []}
    area, linked = {id(root): root}, {id(root): False}
    for node in order:
        if node is not root:
            area[id(node)] = node if node.doubtful else area[id(node.parent)]
            linked[id(node)] = node.tag == "a" or linked[id(node.parent)]
        if node.doubtful:
            plain[id(node)], inner[id(node)] = 0, []
            inner[id(area[id(node.parent)])].append(node)
            node.dropped = True
        if not linked[id(node)]:
            plain[id(area[id(node)])] += sum(len(c.strip()) for c in node.children if isinstance(c, str))
    waiting: list[tuple[int, int, Node]] = []

    def enter(node: Node) -> int:
        for n in inner[id(node)]:
            heapq.heappush(waiting, (sizes[id(n)][1] - sizes[id(n)][0], id(n), n))
        return plain[id(node)]

    outside = enter(root)
    while waiting and -waiting[0][0] > WRAPPER * outside:
        node = heapq.heappop(waiting)[2]
        node.dropped = False
        outside += enter(node)


def main_text(html: str) -> str:
    """The main text of a page, one block per line; empty if there is none."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _drop_clutter(tree.root)
    order, sizes = _measure(tree.root)
    prose = lambda n: 1 - sizes[id(n)][1] / max(sizes[id(n)][0], 1)
    for node in order:
        if node.tag in PARAGRAPHS and (own := _inline(node)).strip():
            points = 1 + own.count(",") + min(len(own) / 100, 3)
            holder = node.parent or node
            holder.score += points
            if holder.parent:
                holder.parent.score += points / 2
    best = max(order, key=lambda n: n.score * prose(n))
    if best.score <= 0:
        return "\n".join(_blocks(tree.root))
    for node in _upwards(best):
        if node.tag in ("article", "main"):
            best = node
    if best.tag not in ("article", "main"):
        best = _whole(best, sizes)
    kept = [best]
    if best.parent and best.tag not in ("body", "html", "article", "main"):
        for n in best.parent.children:
            if isinstance(n, Node) and n is not best and not (sizes.get(id(n), (0, 0))[0] and prose(n) > 0.5):
                n.dropped = True
        # Text that stands in the parent itself belongs to the article too.
        kept = [best.parent]
    elif best.parent:
        # Short neighbours with links are teasers of other articles.
        least = (sizes[id(best)][0] - sizes[id(best)][1]) * TEASER
        kept = [
            n for n in best.parent.children
            if n is best or isinstance(n, Node) and n.tag == best.tag and not n.dropped and not (sizes[id(n)][1] and sizes[id(n)][0] < least)
        ]
    return "\n".join(block for node in kept for block in _blocks(node))


def _whole(best: Node, sizes: dict[int, tuple[int, int]]) -> Node:
    """The part of an article, or what holds all its parts.

    An ancestor replaces the best container if a good share of its prose stands
    outside, beyond the container's own siblings.
    """
    plain = lambda n: sizes[id(n)][0] - sizes[id(n)][1]
    whole = best
    for node in _upwards(best.parent):
        if node.tag in ("body", "html"):
            break
        if node.parent and node.parent.tag not in ("html",) and plain(node.parent) > (1 + PART) * plain(node):
            whole = node
    return whole


def _inline(block: Node) -> str:
    """Text of a block and its inline elements; blocks within it have their own points."""
    out, todo = [], list(reversed(block.children))
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            out.append(item)
        elif not item.dropped and item.tag not in BLOCKS:
            todo.extend(reversed(item.children))
    return "".join(out)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code points), one
    row per input row. Character references are decoded, white space within a
    block becomes one space, and blocks are joined by line feeds. A page that is
    null, empty or has no article gives an empty text. Other columns are ignored.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "") for h in html], pa.string())

    return pages.select("page_id", "url", extract("html").alias("text")).select("*", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the pages of a folder of tables."""
    return extract_pages(read_table(spark, folder, "pages"))

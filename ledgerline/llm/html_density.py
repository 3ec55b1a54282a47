"""Main text of web pages by composite text density.

Every node of a page gets the characters per tag below it, lowered by how much of its text is links.
The node whose children's densities have the greatest sum holds the article. The lowest density on its
path up to the body is the threshold that other parts of the page must reach to belong to it. Words such as
"sidebar" in class, id or role mark furniture, but never what holds the article, and in it only thin parts; comments,
adverts and notices go however dense they are.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import once
from ledgerline.llm.textkernel import pieces

# Attribute values may hold ">" in quotes; a tag with an unclosed quote ends at the next ">".
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""", re.S)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACES = re.compile(r"\s+")
# Parts of a page that are never the article, by element and by words in class, id or role.
RAW = frozenset("script style noscript template iframe textarea title svg object select annotation annotation-xml".split())
APART = frozenset("nav footer aside form button dialog menu".split())
_WORDS = r"(?:^|[\s_-])(?:%s)(?:$|[\s_-])"
# These are never text of the article, however dense; headings are often named after their own words.
FOREIGN = re.compile(_WORDS % r"""ad|ads|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|notification|alert|popup|modal|newsletter|
subscribe|signup|comments?|replies|disqus""".replace("\n", ""), re.I)
NOISE = re.compile(_WORDS % r"""banner|sidebar|side-bar|nav\w*|menu|breadcrumbs?|footer|header|masthead|share|social|related|recommended|
widget|complementary|contentinfo|search""".replace("\n", ""), re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1
h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag closes an open element of these kinds before it.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table tbody thead tfoot article section div main body".split())


class Node:
    __slots__ = ("tag", "parent", "children", "apart", "marked", "foreign", "chars", "heads", "links", "tags", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, apart: bool, marked: bool = False, foreign: bool = False):
        self.tag, self.parent, self.apart, self.marked, self.foreign, self.children = tag, parent, apart, marked or foreign, foreign, []
        self.chars = self.heads = self.links = self.tags = self.link_tags = 0
        self.density = 0.0


def parse(page: str) -> tuple[Node, list[Node]]:
    """Tree of a page; children are nodes, texts, or None where a block begins or ends."""
    root = Node("html", None, False)
    nodes, at, here, end = [root], root, 0, len(page)
    while here < end:
        found = TOKEN.search(page, here)
        stop = found.start() if found else end
        if stop > here and not at.apart:
            at.children.append(page[here:stop])
        if not found:
            break
        here = found.end()
        name = found[2] or found[5]
        if not name:
            continue
        name, closing, rest = name.lower(), found[1] or found[4], found[3] or found[6] or ""
        if name in BLOCKS:
            at.children.append(None)
        if closing:
            node = at
            while node is not root and node.tag != name and not (node.tag in SCOPES and name not in SCOPES and name not in APART):
                node = node.parent
            if node.tag == name and node is not root:
                at = node.parent
                if name in BLOCKS:
                    at.children.append(None)
            continue
        if name in VOID:
            at.children.append(" ")
            continue
        if name in RAW:
            if not rest.endswith("/"):
                close = re.compile(f"</{re.escape(name)}\\b[^>]*>", re.I).search(page, here)
                here = close.end() if close else end
            continue
        if name in ("html", "body"):
            continue
        for shut in ("p",) if name in BLOCKS else ():
            node = at
            while node.tag != shut and node.tag not in SCOPES and node is not root:
                node = node.parent
            at = node.parent if node.tag == shut else at
        if name in CLOSES:
            node = at
            while node.tag not in CLOSES[name] and node.tag not in SCOPES and node is not root:
                node = node.parent
            at = node.parent if node.tag in CLOSES[name] else at
        inside = at
        while inside is not root and inside.tag not in ("article", "main"):
            inside = inside.parent
        words = " ".join(a or b or c for a, b, c in LABEL.findall(rest))
        apart = at.apart or name in APART or (name == "header" and inside is root)
        if name in ("article", "main"):
            words = ""
        foreign = bool(words and FOREIGN.search(words))
        node = Node(name, at, apart, foreign or bool(words and NOISE.search(words)), foreign and name not in HEADINGS)
        at.children.append(node)
        nodes.append(node)
        at = node
    return root, nodes


def measure(root: Node, nodes: list[Node]) -> None:
    """Densities of all nodes, after Sun, Song and Liao, "DOM based content extraction via text density"."""
    for node in reversed(nodes):  # children come after their parent
        if node.apart:
            continue
        node.chars += sum(len(x) - x.count(" ") - x.count("\n") for x in node.children if isinstance(x, str))
        if node.tag == "a":
            node.links, node.link_tags = node.chars, node.tags + 1
        if node.tag in HEADINGS:
            node.heads = node.chars
        if node.tag == "math":  # a formula is text, whatever it is built from
            node.tags = 0
        up = node.parent
        if up is not None:
            up.chars += node.chars
            up.heads += node.heads
            up.links += node.links
            up.tags += node.tags + 1
            up.link_tags += node.link_tags
    share = root.links / max(1, root.chars)
    for node in nodes:
        if node.apart or not node.chars:
            continue
        tags, links, other = max(1, node.tags), max(1, node.links), max(1, node.chars - node.links)
        base = math.log(node.chars * node.links / other + share * node.chars + math.e)
        node.density = node.chars / tags * math.log(node.chars / links * tags / max(1, node.link_tags) + 1) / max(base, 1.0)


def main_text(page: str | None) -> str:
    """Blocks of the article, one a line; empty if the page has no text outside its furniture."""
    if not page:
        return ""
    root, nodes = parse(page)
    measure(root, nodes)
    sums = {id(n): sum(c.density for c in n.children if isinstance(c, Node)) + (n.density if any(
        isinstance(c, str) and not c.isspace() for c in n.children) else 0.0) for n in nodes if not n.apart}
    best = _densest(nodes, sums)
    least, node = best.density, best
    while node is not None:
        least = min(least, node.density)
        if node.tag in ("article", "main"):
            best = node
        node = node.parent
    core, end = best, nodes[-1]
    if best.tag not in ("article", "main"):
        best, end = _joined(nodes, best)
    for node in nodes:  # a marked part of the article is furniture only if it is foreign, or thin and no heading
        if node is end:
            break
        if node.marked and not node.foreign and (node.density >= least > 0 or 2 * node.heads >= node.chars) and _holds(best, node):
            node.marked = False
    parts: list[str | None] = []

    def walk(top: Node, taken: bool) -> None:
        todo: list[tuple[object, bool]] = [(top, taken)]
        while todo:
            x, taken = todo.pop()
            if isinstance(x, Node):
                menu = taken and x.tag in BLOCKS and x.density < least and 2 * x.links > x.chars and best.tag not in ("article", "main")
                if not x.apart and not x.marked and not menu:
                    taken = taken or x is best or (x.tag in BLOCKS and x.density >= least > 0 and not _holds(x, core) and _beside(x, core))
                    todo.extend((c, taken) for c in reversed(x.children))
            elif taken:
                parts.append(x)

    walk(root, False)
    blocks = "".join("\0" if x is None else x.replace("\0", " ") for x in parts).split("\0")
    lines = (SPACES.sub(" ", html.unescape(b)).strip() for b in blocks)
    return "\n".join(x for x in lines if x)


def _densest(nodes: list[Node], sums: dict[int, float]) -> Node:
    """The node that holds the article; marks on the way to it are taken back."""
    whole = [n for n in nodes if n.tag in ("article", "main") and not n.apart and n.chars > n.links]
    if whole:
        inner = [max((n for n in whole if n.tag == tag), key=lambda n: n.chars - n.links, default=None) for tag in ("article", "main")]
    else:
        foreign: set[int] = set()
        for node in nodes:  # parents come first
            if node.foreign or id(node.parent) in foreign:
                foreign.add(id(node))
        inner = [max((n for n in nodes if not n.apart and not n.marked), key=lambda n: (id(n) not in foreign and n.chars > 0, sums[id(n)]))]
    for node in inner:
        while node is not None:
            node.marked, node = False, node.parent
    clear: set[int] = set()
    for node in nodes:  # parents come first
        if not node.apart and not node.marked and (node.parent is None or id(node.parent) in clear):
            clear.add(id(node))
    best = max((n for n in nodes if id(n) in clear), key=lambda n: sums[id(n)] - sum(
        c.density for c in n.children if isinstance(c, Node) and c.marked))
    if not any(isinstance(c, str) and not c.isspace() for n in nodes if id(n) in clear for c in n.children):
        best = node = max((n for n in nodes if not n.apart), key=lambda n: sums[id(n)])  # all text is marked
        while node is not None:
            node.marked, node = False, node.parent
    return best


def _joined(nodes: list[Node], best: Node) -> tuple[Node, Node]:
    """The lowest node that holds ``best`` and all other dense text of the page, and the last part of that text."""
    clear, parts = set(), [best]
    for node in nodes:
        if not node.apart and not node.marked and (node.parent is None or id(node.parent) in clear):
            clear.add(id(node))
            if node.tag in BLOCKS and 2 * node.density >= best.density > 0 and any(isinstance(c, str) and not c.isspace() for c in node.children):
                parts.append(node)
    top = best
    for part in parts:
        while not _holds(top, part):
            top = top.parent
    return top, parts[-1]


def _holds(node: Node, other: Node | None) -> bool:
    while other is not None and other is not node:
        other = other.parent
    return other is node


def _beside(node: Node, best: Node) -> bool:
    """Only parts of the same container continue an article; a whole ``article`` element is complete."""
    return best.tag not in ("article", "main") and node.parent is best.parent


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text`` and its length in characters in ``n_chars``.

    A null or empty page has an empty text. Other columns stay; input columns of these names are replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([main_text(x) for part in pieces(pa.record_batch([texts], ["html"]), "html")
                            for x in part.column("html").to_pylist()], pa.string())

    return pages.withColumn("text", once(F.arrow_udf(run, "string"))("html")).withColumn("n_chars", F.char_length("text").cast("long"))

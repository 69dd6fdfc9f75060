"""Extract the main text of web pages by how much their branches vary.

The pages of a host share templates, so their DOMs are merged to one style
tree: elements with the same tags, names and roles from the root down are one node.
Names with a number, and those of a page's or article's own element, tell pages
apart rather than templates, and don't count.
A node whose content differs from page to page carries texts; one that repeats
the same few texts is furniture. So every node has an importance from 0 to 1: the entropy
of its contents on its host, lowered towards that of the same node over all hosts where the host
has few pages. Hints then shift it: tags such as ``<nav>`` and ``<article>``, and names such
as ``sidebar``. A name may also belong to a wrapper of the main text, so high entropy
outvotes it, and it ends at an article within. Footers, comments and the like vary as main
texts do, so their hints weigh more than any entropy, as does an article for its own text.
Branches of low importance are removed from every page.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterable, Iterator, Set
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.url_rules import host_and_path
from quire.session import cut_lineage

#: Branches below this importance are removed.
IMPORTANT = 0.7
#: As many pages of a host weigh as much as all hosts together.
TRUSTED = 1000
#: So many further contents, each of its own, are added to every node's, so that a few equal ones don't make furniture.
UNSEEN = 20
#: Parts into which the nodes met on most hosts are split.
PARTS = 16

#: Elements that never hold main text.
FURNITURE = {"head", "title", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "button", "select", "textarea", "iframe", "svg", "dialog", "menu", "object", "canvas", "audio", "video"}
#: Words in a class, id or role that name furniture which repeats from page to page.
REPEATED_NAMES = {"banner", "consent", "cookie", "cookies", "footer", "form", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup",
                  "search", "share", "sharing", "sidebar", "signup", "social", "subscribe", "toolbar", "widget"}
#: Words that name furniture which differs from page to page.
VARIED_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "disqus", "promo", "promotion", "related", "replies", "sponsor", "sponsored"}
#: A name with one of these words tells of a layout or a topic, as ``has-sidebar`` and ``category-social`` do, and not of furniture.
OTHER_NAMES = {"category", "content", "has", "layout", "no", "tag", "with", "without"}
#: Words for containers. The id of an article's section or heading is its topic, as ``related-work`` is, if it has words besides these and those for furniture.
CONTAINERS = {"area", "articles", "block", "box", "container", "links", "list", "posts", "section", "stories", "wrap", "wrapper"}
#: Roles: furniture for good, furniture by a name of either kind, unknown, in the main text, and in an article.
FURNITURE_ROLE, VARIED_ROLE, REPEATED_ROLE, UNKNOWN_ROLE, MAIN_ROLE, ARTICLE_ROLE = -3, -2, -1, 0, 1, 2
#: By how much each role shifts a node's importance.
SHIFTS = {FURNITURE_ROLE: -1.0, VARIED_ROLE: -0.5, REPEATED_ROLE: -0.2, UNKNOWN_ROLE: 0.0, MAIN_ROLE: 0.7, ARTICLE_ROLE: 0.7}
#: Elements that can stand in a head; any other ends it, as does text.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand within a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that may stand in a line of text without being part of it.
EMBEDDED = {"audio", "button", "canvas", "iframe", "noscript", "object", "select", "svg", "template", "textarea", "video"}
#: Elements whose start ends an open element of the kinds named.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Hints(NamedTuple):
    """What tags and names tell of a branch. With empty sets the style tree decides alone."""

    elements: Set[str] = frozenset(FURNITURE)
    repeated: Set[str] = frozenset(REPEATED_NAMES)
    varied: Set[str] = frozenset(VARIED_NAMES)


class Node:
    """An open element: its place in the style tree, the role it has from itself or from above, and whether it is within a line of text."""

    __slots__ = ("tag", "path", "role", "inline")

    def __init__(self, tag: str, path: int, role: int, inline: bool = False):
        self.tag, self.path, self.role, self.inline = tag, path, role, inline


class StyleTree:
    """Numbers the nodes of the style tree alike in every task."""

    def __init__(self, hints: Hints = Hints()):
        self.hints = hints
        self.known: dict[tuple, tuple[int, int]] = {}

    def child(self, parent: Node, tag: str, attributes: str) -> Node:
        key = (parent.path, parent.role, tag, attributes if "=" in attributes else "")
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            named = [(kind.lower(), name) for kind, *values in _NAMES.findall(attributes) for name in "".join(values).lower().split()]
            role = self.role(parent.role, tag, named)
            shared = "" if tag in ("html", "body", "main", "article") else " ".join(name for _, name in named if not re.search(r"\d", name))
            self.known[key] = _number(f"{parent.path}/{tag} {role} {shared}"), role
        return Node(tag, *self.known[key], parent.inline or tag in INLINE or tag in EMBEDDED)

    def role(self, above: int, tag: str, named: list[tuple[str, str]]) -> int:
        """A page's header is furniture, an article's is not. An article ends the role of a name above, unless it is itself within an article, as comments are."""
        elements, repeated, varied = self.hints
        if above == FURNITURE_ROLE or tag in elements or elements and tag == "header" and above < MAIN_ROLE:
            return FURNITURE_ROLE
        if tag not in ("html", "body", "main"):
            said = set()
            for kind, name in named:
                words = set(re.findall("[a-z]+", name))
                topic = kind == "id" and above >= MAIN_ROLE and re.fullmatch("section|h[1-6]", tag) and words - varied - repeated - CONTAINERS
                if not topic and not words & OTHER_NAMES:
                    said |= words
            if said & varied:
                return FURNITURE_ROLE if above == ARTICLE_ROLE else VARIED_ROLE
            if said & repeated:
                return min(above, REPEATED_ROLE)
        return {"main": MAIN_ROLE, "article": ARTICLE_ROLE}.get(tag, above)


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def plain(pieces: Iterable[str]) -> str:
    """One line of text: character references decoded, and white space, line breaks included, turned into single spaces."""
    return " ".join(html.unescape("".join(pieces)).split())


def blocks(page: str, tree: StyleTree) -> Iterator[list[tuple[Node, str]]]:
    """The page's blocks in order, each as the pieces of its source with the nodes that hold them.

    An element within a line is a node of its own only if it is less than the text around it, as an advert or a button is.
    """
    stack = [Node("", 0, 0)]
    pieces: list[tuple[Node, str]] = []
    at, end = 0, len(page)
    while at < end:
        token = _TOKEN.search(page, at)
        stop = token.start() if token else end
        if stop > at:
            if stack[-1].tag == "head" and not page[at:stop].isspace():
                stack.pop()
            pieces.append((stack[-1], page[at:stop]))
        if not token:
            break
        at = token.end()
        tag, attributes = (token[2] or token[5] or "").lower(), token[3] or token[6] or ""
        if not tag:
            continue
        if token[1] or token[4]:
            place = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if tag in INLINE or tag in EMBEDDED:
                # ends nothing but elements within the same line
                if place and stack[place].inline:
                    del stack[place:]
                continue
            breaks = not stack[place or -1].inline
            if place:
                del stack[place:]
        elif tag in ("script", "style"):
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        elif tag in VOID:
            if tag == "br":
                pieces.append((stack[-1], " "))
            breaks = tag == "hr" and not stack[-1].inline
        elif tag in INLINE or tag in EMBEDDED:
            node = tree.child(stack[-1], tag, attributes)
            if node.role < stack[-1].role or stack[-1].inline or tag in EMBEDDED:
                stack.append(node)
            continue
        else:
            if stack[-1].tag == "head" and tag not in IN_HEAD:
                stack.pop()
            elif tag == "body":
                del stack[next((k for k, node in enumerate(stack) if node.tag == "head"), len(stack)):]
            ends = ENDS.get(tag, ())
            # what was left open in a line ends with its paragraph or item
            open_block = next(k for k in range(len(stack) - 1, -1, -1) if stack[k].tag not in INLINE)
            if stack[open_block].tag == "p" or stack[open_block].tag in ends:
                del stack[open_block:]
                if stack[-1].tag in ends:
                    stack.pop()
            breaks = not stack[-1].inline
            stack.append(tree.child(stack[-1], tag, attributes))
        if breaks and pieces:
            yield pieces
            pieces = []
    if pieces:
        yield pieces


def style_tree(df: DataFrame, url: str, page: str, hints: Hints = Hints()) -> DataFrame:
    """(host, path, role, pages, importance): every node of each host's style tree, ``path`` being its number on all hosts."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = StyleTree(hints)
        for batch in batches:
            out: dict[tuple, list[int]] = {}
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                met = set()
                for pieces in blocks(page or "", tree):
                    for node in {node.path: node for node, _ in pieces}.values():
                        if text := plain(piece for own, piece in pieces if own.path == node.path):
                            counts = out.setdefault((host, node.path, node.role, _number(text)), [0, 0])
                            counts[0] += 1
                            counts[1] += node.path not in met
                            met.add(node.path)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*zip(*out), *zip(*out.values()))], names=["host", "path", "role", "content", "n", "pages"])

    seen = df.select(host_and_path(url)[0].alias("host"), F.col(page).alias("page")).mapInArrow(features, "host string, path long, role long, content long, n long, pages long")
    sums = F.sum("n").alias("n"), F.sum("pages").alias("pages")
    seen = cut_lineage(seen.groupBy("host", "path", "role", "content").agg(*sums), "contents")

    def entropies(contents: DataFrame, *node: str) -> DataFrame:
        n = F.sum("n")
        entropy = F.when(n > 1, 1 - F.sum(F.col("n") * F.log("n")) / n / F.log(n)).otherwise(1.0)
        return contents.groupBy(*node).agg(F.sum("pages").alias("pages"), ((n * entropy + UNSEEN) / (n + UNSEEN)).alias("entropy"))

    # a content counts once for each host, so that no large host speaks for all
    everywhere = entropies(seen.groupBy("path", "content").agg(F.count("*").alias("n"), F.count("*").alias("pages")), "path").select("path", F.col("entropy").alias("overall"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    nodes = entropies(seen, "host", "path", "role").withColumn("part", F.pmod(F.xxhash64("host"), F.lit(PARTS)).cast("int")).join(everywhere, ["path", "part"])
    drawn = F.least("entropy", (F.col("pages") * F.col("entropy") + TRUSTED * F.col("overall")) / (F.col("pages") + TRUSTED))
    # a name is only outvoted by several pages
    drawn = F.when(F.col("role") == REPEATED_ROLE, drawn * F.col("pages") / (F.col("pages") + 1)).otherwise(drawn)
    shift = F.element_at(F.create_map(*(F.lit(x) for pair in SHIFTS.items() for x in pair)), F.col("role").cast("int"))
    return nodes.select("host", "path", "role", "pages", F.greatest(F.lit(0.0), F.least(F.lit(1.0), drawn + shift)).alias("importance"))


def outvoted(df: DataFrame, url: str, page: str, hints: Hints = Hints()) -> DataFrame:
    """(host, nodes): for each host, the nodes of its style tree whose importance speaks against their role.

    All others are decided alike by both, so the list has only nodes whose texts repeat, or that several pages share.
    """
    against = (F.col("importance") >= IMPORTANT) != (F.col("role") >= UNKNOWN_ROLE)
    return style_tree(df, url, page, hints).filter(against).groupBy("host").agg(F.collect_list("path").alias("nodes"))


def extract_main_text(df: DataFrame, key: str, url: str, page: str, hints: Hints = Hints()) -> DataFrame:
    """(key, url, text, n_chars): the main text of every page, its blocks joined by blank lines.

    Null and empty pages have an empty text. Pages without a host are one site. Repeated rows and null keys
    keep their rows; an empty table gives an empty result. What is kept of a site is one list of nodes,
    which grows with its templates and not with its pages.
    """
    against = cut_lineage(outvoted(df, url, page, hints), "outvoted")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = StyleTree(hints)
        for batch in batches:
            keys, urls, pages, nodes = batch.columns
            texts = []
            for content, against in zip(pages.to_pylist(), nodes.to_pylist()):
                against = set(against or ())
                kept = (plain(piece for node, piece in pieces if (node.role >= UNKNOWN_ROLE) != (node.path in against)) for pieces in blocks(content or "", tree))
                texts.append("\n\n".join(filter(None, kept)))
            yield pa.RecordBatch.from_arrays([keys, urls, pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=[key, "url", "text", "n_chars"])

    rows = df.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("page"), host_and_path(url)[0].alias("host"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.join(against, "host", "left").select("key", "url", "page", "nodes").mapInArrow(extract, f"`{key}` {kind}, url string, text string, n_chars long")

"""Main text of web pages by wrapper induction.

Pages of one host are filled into one template.  Their DOM trees are aligned by
simple tree matching; what stays the same on all of them is the host's template,
what varies is content, in articles as elsewhere.  Elements whose role is plain
from their name, such as menus and adverts, go even though their text varies.
Article and main elements are hints: one that has as much of the varying text as
all that stands around them shows where the main text is.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

# A tag that a page breaks off in ends with the page; where a quote never closes, the
# next ">" ends the tag.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:[^>"']|"[^"]*"|'[^']*')*+(?=>|\Z)|[^>]*)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
         "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
           "sub", "sup", "time", "tt", "u", "var"}
# Start tags that end an open element of the same group.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog",
                "alert", "alertdialog", "menu", "menubar", "form"}
# Whole class names and ids that leave no doubt.  Names that layouts or sections of
# a text also have, such as "menu", "related" or "hidden", are left to the template.
_ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertisements", "adsbygoogle", "sponsored",
    "breadcrumb", "breadcrumbs", "comments", "comment-list", "disqus_thread", "cookie-banner",
    "cookie-bar", "cookie-consent", "cookie-notice", "footer", "site-footer", "page-footer",
    "site-header", "nav", "navbar", "main-menu", "main-nav", "site-nav", "newsletter-signup",
    "related-articles", "related-posts", "share-buttons", "social-links", "sidebar"}
# Pages that must have differed before what they share counts as template.
_LEAST_PAGES = 3
_SALTS = 64
# The text of deeper elements counts as text of the element at this depth.
_DEPTH = 200

# A node is [name, children]; children are nodes and texts (str).
Node = list


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    if not attributes:
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, words = name.lower(), "".join(values).lower().split()
        if name == "hidden" and words != ["until-found"] \
                or name == "role" and not _ASIDE_ROLES.isdisjoint(words[:1]) \
                or name in ("class", "id") and not _ASIDE_NAMES.isdisjoint(words):
            return True
    return False


def _holders(texts: list[list[Node]]) -> set[int]:
    """Ids of the elements that are or hold the page's main text, going by its tags.

    ``texts`` has every article and main element, each behind those around it.
    Of several articles the longest counts; others may be comments or cards.
    """
    articles = [path for path in texts if path[-1][0] == "article"]
    if len(articles) > 1:
        articles = [max(articles, key=lambda path: _length(path[-1]))]
    mains = [path for path in texts if path[-1][0] == "main"]
    return {id(node) for path in articles + mains for node in path}


def _length(node: Node) -> int:
    return sum(len(child) if isinstance(child, str) else _length(child) for child in node[1])


def _tidied(node: Node, asides: set[int]) -> Node:
    children: list = []
    line: list[str] = []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            children.append(text)
        line.clear()

    todo = node[1][::-1]
    while todo:
        child = todo.pop()
        if isinstance(child, str):
            line.append(child)
        elif id(child) in asides:
            continue
        elif child[0] in _INLINE:
            todo.extend(reversed(child[1]))
        else:
            end()
            children.append(_tidied(child, asides))
    end()
    return [node[0], children]


def parse(page: str) -> Node:
    """The tree of a page, without scripts, styles and asides.

    Inline elements are dissolved: each text child is the tidied text of a whole
    block, or of the part of it between two block elements.  An aside that holds
    the page's article or main element is none.
    """
    root: Node = ["", []]
    stack, at = [root], 0
    opened: Counter[str] = Counter()
    asides: set[int] = set()
    texts: list[list[Node]] = []

    def close(depth: int) -> None:
        opened.subtract(node[0] for node in stack[depth:])
        split = len(stack) > _DEPTH and any(node[0] not in _INLINE for node in stack[depth:])
        del stack[depth:]
        if split:
            stack[-1][1].append(["", []])

    while True:
        token = _TOKEN.search(page, at)
        text = page[at:token.start() if token else len(page)]
        if text:
            stack[-1][1].append(html.unescape(text))
        if token is None:
            return _tidied(root, asides - _holders(texts) if asides else asides)
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if opened[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth][0] == tag))
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "br":
            stack[-1][1].append(" ")
            continue
        if tag not in _INLINE:
            ended = _ENDS.get(tag, set()) | {"p"}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ended:
                    close(depth)
                    break
                if stack[depth][0] not in _INLINE and stack[depth][0] != "p":
                    break
        node: Node = [tag, []]
        aside = _is_aside(tag, token[3], opened["article"] > 0)
        if len(stack) < _DEPTH or aside and stack[-1][1] is stack[_DEPTH - 1][1]:
            stack[-1][1].append(node)
            if aside:
                asides.add(id(node))
        else:
            if tag not in _INLINE:
                stack[-1][1].append(["", []])
            node[1] = stack[-1][1]
        if tag in ("article", "main"):
            texts.append([*stack[:_DEPTH], node])
        if tag not in _VOID:
            stack.append(node)
            opened[tag] += 1


def _find(node: Node, tag: str) -> list[Node]:
    """Outermost elements ``tag`` below a node."""
    found, todo = [], [node]
    while todo:
        node = todo.pop()
        if node[0] == tag:
            found.append(node)
        else:
            todo.extend(child for child in reversed(node[1]) if isinstance(child, list))
    return found


def blocks(node: Node) -> Iterator[str]:
    """The texts of a tree in page order."""
    for child in node[1]:
        if isinstance(child, str):
            yield child
        else:
            yield from blocks(child)


def outline(node: Node) -> Node:
    """The tree with a 64-bit hash in place of every text, for alignment."""
    return [node[0], [outline(child) if isinstance(child, list) else xxhash.xxh3_64_hexdigest(child)
                      for child in node[1]]]


def _with_texts(node: Node, texts: set[str]) -> Node:
    """``node`` with these texts alone, and without elements that then hold none."""
    children: list = []
    for child in node[1]:
        if isinstance(child, list):
            child = _with_texts(child, texts)
            if child[1]:
                children.append(child)
        elif child in texts:
            children.append(child)
    return [node[0], children]


def matched(a: Node, b: Node) -> tuple[int, Node]:
    """Simple tree matching: the largest tree common to both, and its size.

    Elements match by name if they have texts in common, and texts by being equal,
    in order, level by level.  Texts that only one tree has go first, then equal
    siblings at both ends are matched, which leaves little to align.
    """
    a, b = _with_texts(a, set(blocks(b))), _with_texts(b, set(blocks(a)))
    x, y = a[1], b[1]
    least = min(len(x), len(y))
    start = next((i for i in range(least) if x[i] != y[i]), least)
    end = next((i for i in range(least - start) if x[-1 - i] != y[-1 - i]), least - start)
    common = [a[0], [*x[:start], *_aligned(x[start:len(x) - end], y[start:len(y) - end]),
                     *x[len(x) - end:]]]
    return _size(common), common


def _signs(child: Node | str) -> set[tuple[str, str]]:
    return {(child[0], text) for text in blocks(child)} if isinstance(child, list) else {("", child)}


def _aligned(x: list, y: list) -> list:
    """What two lists of siblings have in common, in order, of the largest total size.

    Hirschberg's method: the memory grows with the length of the lists, not with
    their product.  Equal siblings are compared once.
    """
    if not x or not y:
        return []
    names = [repr(child) for child in y]
    places: dict[str, list[int]] = {}
    holders: dict[tuple[str, str], set[str]] = {}
    for j, name in enumerate(names):
        if name not in places:
            for sign in _signs(y[j]):
                holders.setdefault(sign, set()).add(name)
        places.setdefault(name, []).append(j)
    shared: dict[str, dict[str, tuple[int, Node | str]]] = {}
    for child in x:
        if (own := repr(child)) not in shared:
            shared[own] = {}
            for name in set().union(*(holders.get(sign, ()) for sign in _signs(child))):
                size, common = matched(child, y[places[name][0]]) if isinstance(child, list) else (1, child)
                if common[1:] != [[]]:
                    shared[own][name] = size, common
    rows = [own for own in map(repr, x) if shared[own]]
    spots = {name: np.array(at) for name, at in places.items()}

    @lru_cache(maxsize=128)
    def sizes(own: str) -> np.ndarray:
        found = np.zeros(len(y), np.int64)
        for name, (size, _) in shared[own].items():
            found[spots[name]] = size
        return found

    def totals(rows: list[str], part: slice) -> np.ndarray:
        best = np.zeros(len(names[part]) + 1, np.int64)
        for row in rows:
            best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + sizes(row)[part]))
        return best

    chain, todo = [], [(0, len(rows), 0, len(y))]
    while todo:
        first, last, low, high = todo.pop()
        if first == last or low == high:
            continue
        if last - first == 1:
            found = sizes(rows[first])[low:high]
            if found.any():
                chain.append(shared[rows[first]][names[low + int(found.argmax())]][1])
            continue
        middle = (first + last) // 2
        behind = totals(rows[middle:last][::-1], slice(high - 1, low - 1 if low else None, -1))
        cut = low + int((totals(rows[first:middle], slice(low, high)) + behind[::-1]).argmax())
        todo += [(middle, last, cut, high), (first, middle, low, cut)]
    return chain


def merged(a: list | None, b: list) -> list:
    """Two wrappers of one host, each [pages that differed, template], as one."""
    if a is None or a[1] == b[1]:
        return b if a is None else [max(a[0], b[0]), a[1]]
    return [a[0] + b[0], matched(a[1], b[1])[1]]


def without_template(node: Node, shape: Node, fixed: Node, in_articles: bool = True) -> Node:
    """``node`` without the texts of ``fixed``, a tree that is part of its outline ``shape``."""
    rest, at = [], 0
    for child, outlined in zip(node[1], shape[1]):
        known = fixed[1][at] if at < len(fixed[1]) else None
        if isinstance(child, str):
            if outlined == known:
                at += 1
            else:
                rest.append(child)
        elif isinstance(known, list) and known[0] == child[0] \
                and matched(outlined, known)[0] == _size(known):
            at += 1
            rest.append(without_template(child, outlined, known, in_articles)
                        if in_articles or child[0] != "article" else child)
        else:
            rest.append(child)
    return [node[0], rest]


def _size(node: Node) -> int:
    return 1 + sum(1 if isinstance(child, str) else _size(child) for child in node[1])


def main_text(page: str | None, wrapper: str | None = None) -> str:
    """The main text of a page, given its host's wrapper (JSON) if there is one."""
    tree = parse(page or "")
    varied, template = json.loads(wrapper) if wrapper else (0, None)
    if varied >= _LEAST_PAGES:
        shape = outline(tree)
        fixed = matched(shape, template)[1]
        varying = without_template(tree, shape, fixed)
        # An article that loses most of its text is the same one on all pages of the
        # host, in several versions, and no template.
        longest = max(map(_length, _find(tree, "article")), default=0)
        tree = varying if longest <= 2 * _length(varying) else without_template(tree, shape, fixed, False)
    for tag in ("main", "article"):
        found = _find(tree, tag)
        lengths = [_length(node) for node in found]
        # Many short articles beside a longer text are cards that lead to other pages.
        if found and max(lengths) >= _length(tree) - sum(lengths):
            tree = ["", found]
    return "\n\n".join(blocks(tree))


def _hosts(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", "html", F.coalesce(
        F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) for every host of ``pages``.

    Tasks first merge the pages that they hold; the partial wrappers of a host,
    which can only shrink, are then merged in two steps.
    """
    schema = pa.schema([("host", pa.string()), ("wrapper", pa.string())])

    def rows(wrappers: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"host": host, "wrapper": json.dumps(w)} for host, w in wrappers.items()], schema=schema)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers: dict[str, list] = {}
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                if page:
                    wrappers[host] = merged(wrappers.get(host), [1, outline(parse(page))])
            yield rows(wrappers)

    def merge(table: pa.Table) -> pa.Table:
        whole = None
        for wrapper in sorted(table["wrapper"].to_pylist()):
            whole = merged(whole, json.loads(wrapper))
        return pa.Table.from_batches([rows({table["host"][0].as_py(): whole})])

    parts = _hosts(pages).select("host", "html").mapInArrow(learn, "host string, wrapper string")
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(_SALTS))).applyInArrow(
        merge, "host string, wrapper string")
    return some.groupBy("host").applyInArrow(merge, "host string, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (its blocks, two line ends apart) of every page.

    Null and empty pages, and pages without main text, give an empty text.  Rows
    without a URL are taken for one host; repeated rows stay.
    """
    wrappers = stored(induce_wrappers(pages), "page-wrappers")

    @F.arrow_udf("string")
    def text(page: pa.Array, wrapper: pa.Array) -> pa.Array:
        return pa.array(map(main_text, page.to_pylist(), wrapper.to_pylist()), pa.string())

    return (_hosts(pages).join(wrappers, "host", "left")
            .select("page_id", "url", text("html", "wrapper").alias("text")))

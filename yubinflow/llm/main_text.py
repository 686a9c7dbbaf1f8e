"""The main text of a web page, found by scoring its element tree.

Each paragraph passes points for its length and commas to the elements around
it, fewer the further out, and discounted by the share of its text that is
links.  The element with most points leads to the article: the page's only
article element, the article or main element around it, or else the element
itself and the text beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold an article's own text.
LEFT_OUT = frozenset(
    "head script style noscript template iframe object svg canvas audio video map nav footer aside menu "
    "form button select textarea input dialog".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Words in a class or id that mark what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|notification|alert|popup|modal"
    r"|side-?bar|nav\w*|menu|breadcrumbs?|pagination|pager|footer|masthead|toolbar"
    r"|related|recommend\w*|share|sharing|social|subscribe|newsletter|signup|login|search|widget|skip-?link)(?:$|[^a-z])"
)
# The same for what readers wrote below it.
COMMENTS = re.compile(r"(?:^|[^a-z])(?:comments?|disqus|discussions?|respond|replies)(?:$|[^a-z])")
# Elements whose text belongs to the element around them.
PARAGRAPHS = frozenset("p pre h1 h2 h3 h4 h5 h6 li blockquote".split())
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)
# Parts of a text, which goes on beside the element around them.
_PARTS = frozenset("blockquote dd dl dt figure li ol pre section ul".split())
# An open element that a new one of the kind closes, up to the element that bounds the search.
_REPLACES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


_NEVER_NAMED = ("html", "body", "article", "main")


class Element:
    __slots__ = ("tag", "parent", "children", "left_out", "named", "score", "length", "linked")

    def __init__(self, tag: str, parent: Element | None, left_out: bool = False, named: str = ""):
        self.tag, self.parent = tag, parent
        self.left_out = left_out or named != ""
        self.named = named  # "surroundings" or "comments" if only its name says so
        self.children: list[Element | str] = []
        self.score = 0.0
        self.length = self.linked = 0


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements = [self.root]  # each one after the element around it

    def _close(self, tags: set[str] | frozenset[str], bounds: set[str]) -> None:
        element = self.at
        while element.parent is not None and element.tag not in bounds:
            if element.tag in tags:
                self.at = element.parent
                return
            element = element.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, {"td", "th", "button", "object", "table", "div", "article", "section", "li"})
        if tag in _REPLACES:
            self._close(*_REPLACES[tag])
        if tag == "body":
            self._close({"head"}, set())
        known = dict(attrs)
        left_out = self._is_left_out(tag, known)
        element = Element(tag, self.at, left_out, "" if left_out else _named(tag, known))
        self.at.children.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.at = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag in _ENDS_PARAGRAPH - {"p"} or tag in LEFT_OUT else {"td", "th", "table"} - {tag})

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _is_left_out(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in LEFT_OUT or "hidden" in attrs:
            return True
        if tag == "header":  # a page's, not an article's own
            return not self._inside({"article", "main"})
        role = (attrs.get("role") or "").lower()
        return tag not in _NEVER_NAMED and role in ("navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert")

    def _inside(self, tags: set[str]) -> bool:
        element: Element | None = self.at
        while element is not None:
            if element.tag in tags:
                return True
            element = element.parent
        return False


def _named(tag: str, attrs: dict[str, str | None]) -> str:
    """What an element's class and id say that it is, if not part of the article."""
    if tag in _NEVER_NAMED:
        return ""
    names = re.sub(r"([a-z])([A-Z])", r"\1-\2", f"{attrs.get('class') or ''} {attrs.get('id') or ''}").lower()
    return "comments" if COMMENTS.search(names) else "surroundings" if SURROUNDINGS.search(names) else ""


def _keep_wrappers(elements: list[Element]) -> None:
    """Keep elements with a name such as ``with-sidebar`` or ``share-enabled`` that hold the article.

    That is an article or main element, if the page has none elsewhere, or more
    than half of the page's plain text, if it has none at all.  Comments can be
    articles too, so among them only one with a main element or a title counts.
    """
    holds: dict[int, set[str]] = {}
    inside: dict[int, bool] = {}  # of an element that is left out
    for element in elements:
        inside[id(element)] = element.left_out or (element.parent is not None and inside[id(element.parent)])
        if element.tag in ("article", "main") and not inside[id(element)]:
            return
    for element in reversed(elements):
        if element.left_out and not element.named:
            continue
        own = holds.pop(id(element), set()) | ({element.tag} & {"article", "main", "h1"})
        element.length += 0 if element.tag == "a" else sum(len(x.strip()) for x in element.children if isinstance(x, str))
        if element.named == "comments":
            element.left_out = not ("main" in own or {"article", "h1"} <= own)
        elif element.named:
            element.left_out = not own & {"article", "main"}
        if element.parent is not None:
            holds.setdefault(id(element.parent), set()).update(own)
            element.parent.length += 0 if element.tag == "a" else element.length
    found = any(element.tag in ("article", "main") for element in elements)
    for element in elements:
        if not found and element.named == "surroundings" and element.length > elements[0].length / 2:
            element.left_out = False
    for element in elements:
        element.length = 0


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    _keep_wrappers(builder.elements)
    return builder.root


def _blocks(root: Element) -> tuple[list[tuple[Element, str, int]], list[Element]]:
    """The blocks of text below an element in page order, and all elements that aren't left out.

    Each block has the element that holds it, its text with single spaces, and
    how many of its characters are links.  An element comes after the one around it.
    """
    seen = [root]
    found: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    linked = 0
    holder = root

    def end() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((holder, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    # Each entry: an element or text, whether inside a link, or the end of a block element.
    todo: list[tuple[Element | str, bool, bool]] = [(child, False, False) for child in reversed(root.children)]
    while todo:
        node, in_link, ends = todo.pop()
        if isinstance(node, str):
            parts.append(node)
            linked += len(node.strip()) if in_link else 0
        elif ends:
            end()
            holder = node.parent or root
        elif node.left_out:
            if node.tag not in INLINE:
                end()
        else:
            seen.append(node)
            if node.tag == "br":
                parts.append(" ")
            if node.tag not in INLINE:
                end()
                holder = node
                todo.append((node, in_link, True))
            todo.extend((child, in_link or node.tag == "a", False) for child in reversed(node.children))
    end()
    return found, seen


def _score(blocks: list[tuple[Element, str, int]], elements: list[Element]) -> list[Element]:
    """Pass each block's points to the elements around it; return those that can hold an article."""
    for holder, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        # A paragraph's container is the element around it; bare text has its own.
        container = holder.parent if holder.parent and holder.tag in PARAGRAPHS else holder
        container.score += points
        holder.length += len(text)
        holder.linked += linked
    for element in reversed(elements):
        if element.parent is not None:
            element.parent.score += element.score / 2
            element.parent.length += element.length
            element.parent.linked += element.linked
    return [element for element in elements if element.length and (element.score or element.tag not in PARAGRAPHS)]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, with an empty line between them.

    Keeps the page's only article element, or else the outermost one around the
    best container, or else the main element, or else the container.  What stands beside it is kept if it
    has few links, but other articles only with a fifth of its points.  Empty
    if the page has no such text.
    """
    root = parse(html or "")
    blocks, elements = _blocks(root)
    scored = _score(blocks, elements)
    if not scored:
        return ""
    articles = [element for element in scored if element.tag == "article" and element.score]
    if len(articles) == 1:
        return _joined(blocks, elements, {id(articles[0])}, set())
    best = _enclosing(max(scored, key=lambda element: element.score * (1 - element.linked / element.length)))
    chosen, around = {id(best)}, set()
    while best.parent is not None and best.tag != "main":
        parent = best.parent
        around.add(id(parent))
        for sibling in parent.children:
            if isinstance(sibling, Element) and sibling is not best and sibling.linked < sibling.length / 2:
                if sibling.tag != "article" or sibling.score >= best.score / 5:
                    chosen.add(id(sibling))
        if best.tag not in _PARTS and best.length < parent.length:
            break
        best = parent
    return _joined(blocks, elements, chosen, around)


def _joined(blocks: list[tuple[Element, str, int]], elements: list[Element], chosen: set[int], around: set[int]) -> str:
    """The blocks inside the chosen elements, and those with few links right in the ones around them."""
    for element in elements:
        if element.parent is not None and id(element.parent) in chosen:
            chosen.add(id(element))
    return "\n\n".join(
        text for holder, text, linked in blocks if id(holder) in chosen or (id(holder) in around and linked < len(text) / 2)
    )


def _enclosing(element: Element) -> Element:
    """The outermost article around an element, or else the main element, or else itself."""
    found = {"": element}
    around: Element | None = element
    while around is not None:
        if around.tag in ("article", "main"):
            found[around.tag] = around
        around = around.parent
    return found.get("article") or found.get("main") or element


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page as ``text_col``; all rows and columns stay.

    Leaves out menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and comments.  Broken markup is read as browsers do.  A
    null or empty page, or one without an article, has an empty text.  A
    column named like the result is replaced.
    """
    columns = [c for c in pages.columns if c != text_col or c == html_col]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(columns.index(html_col)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, text_col])

    kept = pages.select(*columns)
    return kept.mapInArrow(rows, StructType([*kept.schema.fields, StructField(text_col, StringType())]))

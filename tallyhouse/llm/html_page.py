"""Parse a web page into nested elements and text blocks, and score its containers to find the main content."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

# HTML tags by category.
RAW_TEXT_TAGS = {"script", "style", "title", "textarea", "noscript", "iframe"}
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
CONTAINER_TAGS = {"article", "main", "section", "div", "td"}
BOILERPLATE_TAGS = {
    "nav",
    "menu",
    "header",
    "footer",
    "aside",
    "form",
    "dialog",
    "button",
    "select",
    "template",
    "svg",
}
PARAGRAPH_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre"}
LIST_AND_TABLE_TAGS = {
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "caption",
    "thead",
    "tbody",
    "tfoot",
    "tr",
    "th",
}
OTHER_BLOCK_TAGS = {
    "address",
    "blockquote",
    "center",
    "details",
    "summary",
    "fieldset",
    "figure",
    "figcaption",
    "hr",
}
BLOCK_TAGS = (
    CONTAINER_TAGS
    | PARAGRAPH_TAGS
    | LIST_AND_TABLE_TAGS
    | OTHER_BLOCK_TAGS
    | BOILERPLATE_TAGS - {"button", "select", "svg"}
)
CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
CLOSED_BY_SIBLING["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Keywords that mark a header as part of the article, as in "entry-header".
ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}

# Fraction of a nested container's score that propagates to its parent container.
INHERITED_SHARE = 0.5
ARTICLE_BONUS, HEADLINE_BONUS = 4.0, 2.5
MAX_PATH_DEPTH = 8

# Every alternative also matches truncated input, which avoids rescanning after a failed match.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# In "<a href=/about/>" the trailing slash is part of the attribute value.
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_LONG_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,9})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# The page-specific number in a class or id such as "post-17" or "node4711".
_SERIAL_NUMBER = re.compile(r"[-_][0-9]+|[0-9]{3,}")
# Class names that describe a state or topic rather than the element's purpose.
_MODIFIER_CLASS_PREFIX = re.compile(r"(?:has|is|no|with|without|tag|category)[-_]")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: "Element | None" = None
    names: str = ""
    is_furniture: bool = False
    # The nearest enclosing block element, which may be this element.
    block: "Element | None" = None
    # True within inline boilerplate, whose text must be excluded from the enclosing block.
    is_muted: bool = False
    # Set after parsing: the nearest candidate container (possibly this element), and whether this element is excluded.
    container: "Element | None" = None
    is_dropped: bool = False
    # Only set on candidate containers.
    steps: tuple[str, ...] = ()
    score: float = 0.0
    has_headline: bool = False


class Page:
    """Parses any string as HTML in linear time and without recursion, tolerating missing and unmatched end tags."""

    def __init__(self, html: str):
        self._root = Element("body", steps=("body",))
        self._root.container = self._root.block = self._root
        self._elements: list[Element] = []
        self._open = [self._root]
        self._open_tags = Counter()
        self._blocks: list[tuple[Element, str, float]] = []
        self._runs, self._linked_chars = [], 0
        for is_end_tag, tag, content in _tokenize_html(html):
            if not tag:
                self._add_text(content)
            elif tag not in ("html", "head", "body"):
                self._end_tag(tag) if is_end_tag else self._start_tag(tag, content)
        self._end_block()
        self._candidates = [self._root, *self._find_candidates()]
        self._score_candidates()

    def best_path(self) -> str | None:
        """Return the normalized path of the highest-scoring container, or None if there is no main text."""
        best = max(self._candidates, key=_score_candidate)
        return _format_path(best) if best.score else None

    def main_text(self, host_paths: Sequence[str] = ()) -> str:
        """Return the text under the first matching path in ``host_paths``, falling back to the page's best path."""
        candidates_by_path: dict[str, list[Element]] = {}
        for candidate in self._candidates:
            candidates_by_path.setdefault(_format_path(candidate), []).append(candidate)
        # Skip the body path: it matches every page, even those with a better container.
        matching_paths = (
            path
            for path in host_paths
            if path in candidates_by_path and path != _format_path(self._root)
        )
        path_candidates = candidates_by_path.get(
            next(matching_paths, None) or self.best_path(), []
        )
        best = max(path_candidates, key=_score_candidate, default=None)
        # Containers on the same path form one article if they have identical class or id names, or are unnamed sections.
        selected = {
            other
            for other in path_candidates
            if other.names == best.names and (best.names or best.tag == "section")
        }
        selected.add(best)
        for candidate in self._candidates[1:]:
            if candidate.parent.container in selected:
                selected.add(candidate)
        return "\n".join(
            text
            for element, text, _ in self._content()
            if element.container in selected
        )

    def _add_text(self, raw_text: str) -> None:
        if not self._open[-1].is_muted:
            self._runs.append(_decode_references(raw_text))
            if self._open_tags["a"]:
                self._linked_chars += len(self._runs[-1].strip())

    def _end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                self._blocks.append(
                    (
                        self._open[-1].block,
                        text,
                        min(self._linked_chars / len(text), 1.0),
                    )
                )
            self._runs, self._linked_chars = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_tag("p")
            while self._open[-1].tag in CLOSED_BY_SIBLING.get(tag, ()):
                self._end_tag(self._open[-1].tag)
        if tag == "br":
            self._runs.append(" ")
        elif tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or not _is_self_closing(attributes)
        ):
            in_article = self._open_tags["article"] + self._open_tags["main"] > 0
            element = _build_element(tag, attributes, self._open[-1], in_article)
            self._elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            element.block = element if tag in BLOCK_TAGS else element.parent.block
            element.is_muted = (
                element.parent.is_muted
                or element.is_furniture
                and tag not in BLOCK_TAGS
            )

    def _end_tag(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                break
        if tag in BLOCK_TAGS:
            self._end_block()

    def _find_candidates(self) -> Iterator[Element]:
        """Yield non-boilerplate containers. An ``article`` is extracted whole, so containers inside it are skipped."""
        wrappers = self._wrappers()
        for element in self._elements:
            parent = element.parent
            # A form, or an element with a class such as "sidebar-layout", may wrap the whole page.
            is_wrapper = element in wrappers and element.tag in CONTAINER_TAGS | {
                "form"
            }
            element.is_dropped = (
                parent.is_dropped or element.is_furniture and not is_wrapper
            )
            element.container = parent.container
            if (
                element.tag in CONTAINER_TAGS
                and not element.is_dropped
                and parent.container.tag != "article"
            ):
                path_segment = element.tag + _SERIAL_NUMBER.sub("", element.names)
                element.steps = (
                    *parent.container.steps[1 - MAX_PATH_DEPTH :],
                    path_segment,
                )
                element.container = element
                yield element

    def _wrappers(self) -> set[Element]:
        """Return the elements that clearly contain the article.

        These are ``main``, an ``article`` with a headline, a container with a headline and multiple paragraphs that
        make up most of the page's text, and all of their ancestors.
        """
        paragraph_counts = Counter()
        paragraph_chars = Counter()
        page_chars = 0
        for element, text, link_density in self._blocks:
            page_chars += len(text) * (1 - link_density)
            if element.tag == "p":
                paragraph_counts[element] += 1
                paragraph_chars[element] += len(text) * (1 - link_density)
        wrappers, headline_ancestors = set(), set()
        for element in reversed(self._elements):
            has_headline = element in headline_ancestors
            if has_headline or element.tag == "h1":
                headline_ancestors.add(element.parent)
            if element in paragraph_counts:
                paragraph_counts[element.parent] += paragraph_counts[element]
                paragraph_chars[element.parent] += paragraph_chars[element]
            is_article = has_headline and (
                element.tag == "article"
                or element.tag in CONTAINER_TAGS
                and paragraph_counts[element] > 1
                and 2 * paragraph_chars[element] > page_chars
            )
            if is_article or element.tag == "main" or element in wrappers:
                wrappers.update((element, element.parent))
        return wrappers

    def _content(self) -> Iterator[tuple[Element, str, float]]:
        """Yield non-boilerplate blocks. Link-heavy blocks outside articles, paragraphs and headings are skipped as menus."""
        for element, text, link_density in self._blocks:
            is_menu = (
                link_density > 0.6
                and element.container.tag != "article"
                and element.tag not in PARAGRAPH_TAGS
            )
            if not element.is_dropped and not is_menu:
                yield element, text, link_density

    def _score_candidates(self) -> None:
        for element, text, link_density in self._content():
            element.container.score += 1 + len(text) * (1 - link_density)
            element.container.has_headline |= element.tag == "h1"
        for candidate in reversed(self._candidates[1:]):
            candidate.parent.container.score += INHERITED_SHARE * candidate.score


def _decode_references(text: str) -> str:
    # Python refuses to parse integers with thousands of digits. Truncate to nine, which already exceeds any code point.
    return unescape(
        _LONG_NUMERIC_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
    )


def _is_self_closing(attributes: str) -> bool:
    return _SELF_CLOSING.search(attributes[-2:]) is not None


def _tokenize_html(html: str) -> Iterator[tuple[bool, str, str]]:
    """Yield (is_end_tag, tag, attributes) for tags and (False, "", text) for text, skipping comments and raw text elements."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield False, "", html[pos : match.start()]
        slash, tag, attributes = match.groups("")
        tag, pos = tag.lower(), match.end()
        if tag in RAW_TEXT_TAGS:
            if not slash and not _is_self_closing(attributes):
                pos = _RAW_END[tag].search(html, pos).start()
        elif tag:
            yield bool(slash), tag, attributes
    yield False, "", html[pos:]


def _build_element(
    tag: str, attributes: str, parent: Element, in_article: bool
) -> Element:
    """Build an element named after its classes, falling back to its id, and flag it if it is boilerplate."""
    # A header inside an article contains the headline, so it is not boilerplate.
    allowlist = {"header"} if in_article else set()
    element = Element(
        tag, parent, is_furniture=tag in BOILERPLATE_TAGS and tag not in allowlist
    )
    if attributes:
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        classes = [
            name
            for name in attr_values.get("class", "").split()
            if not _MODIFIER_CLASS_PREFIX.match(name)
        ]
        ids = attr_values.get("id", "").split()
        keywords = set(
            map(
                str.lower,
                _NAME_WORD.findall(
                    " ".join([*classes, *ids, attr_values.get("role", "")])
                ),
            )
        )
        is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", "")
        if not ARTICLE_KEYWORDS.isdisjoint(keywords):
            allowlist = {"header"}
        element.is_furniture = (
            is_hidden
            or tag in BOILERPLATE_TAGS - allowlist
            or not BOILERPLATE_KEYWORDS.isdisjoint(keywords - allowlist)
        )
        element.names = "".join(sorted(f".{name}" for name in classes or ids))
    return element


def _score_candidate(candidate: Element) -> float:
    bonus = ARTICLE_BONUS if candidate.tag == "article" else 1.0
    return candidate.score * bonus * (HEADLINE_BONUS if candidate.has_headline else 1.0)


def _format_path(candidate: Element) -> str:
    return ">".join(candidate.steps)

"""Strip HTML markup from a page, producing one line of text per block element.

All visible prose is preserved. Tags, classes, ids and roles only determine a line's weight.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# No code point needs this many digits, and `html.unescape` fails on extremely long references.
OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{20,};?")

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTAINER_TAGS = frozenset("html body main article section div td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote br caption center dd details dialog dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody
    tfoot th thead tr ul""".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th".split())

# Form controls, graphics and templates, whose content is not prose.
IGNORED_TAGS = frozenset("button label select svg template".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and words in a class, id or role, that indicate main content or boilerplate.
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_WORDS = frozenset(
    "article body content entry intro lead main post story text".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
COMMENT_WORDS = frozenset("comment comments replies reply responses thread".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo recommended related search
    share sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes such as "has-sidebar" or "tag-social" describe an element's content rather than its role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")

# Per-character weights for boilerplate, unclassified text and main content, respectively.
FURNITURE, PLAIN, CONTENT = 1, 100, 800


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its position in the DOM, text statistics and weight."""

    name: str
    attributes: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    container: "Element | None" = None
    # The outermost enclosing <article>, falling back to the enclosing <main>.
    region: "Element | None" = None
    in_link: bool = False
    is_silent: bool = False
    # Tokenized class and role names, and the tokenized id.
    names: tuple[frozenset[str], ...] = ()
    id_words: frozenset[str] = frozenset()
    first_line: int = 0
    n_lines: int = 0
    n_characters: int = 0
    has_headline: bool = False
    says_content: bool = False
    weight: int = PLAIN


@dataclass(slots=True, eq=False)
class Line:
    """A block's full text, its non-link text and its enclosing element."""

    number: int
    text: str
    unlinked: str
    element: Element


def strip_markup(page: str) -> list[Line]:
    """Return the visible lines of `page` in document order.

    Tolerates unclosed and unmatched tags, and runs in time linear in the page length.
    """
    parser, position = _LineParser(), 0
    for tag in MARKUP_PATTERN.finditer(page):
        parser.add_text(page[position : tag.start()])
        position = tag.end()
        if tag["closing"]:
            parser.close(tag["name"].lower())
        elif tag["name"]:
            parser.open(tag["name"].lower(), tag["attributes"])
    parser.add_text(page[position:])
    return parser.finish()


def _split_identifier(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)))


def _assign_weight(element: Element, page_characters: int) -> None:
    """Set an element's weight from its tag and attributes, defaulting to its parent's weight."""
    parent, names = element.parent, [*element.names]
    # A heading or section id is usually a title slug, such as "related-work", rather than a role.
    id_is_slug = (
        element.name in HEADING_TAGS
        or element.name == "section"
        and not (
            element.id_words <= BOILERPLATE_WORDS or element.id_words & COMMENT_WORDS
        )
    )
    names += [] if id_is_slug else [element.id_words]
    content_hint = any(words and words <= CONTENT_WORDS for words in names)
    boilerplate_hint = any(words & BOILERPLATE_WORDS for words in names)
    element.says_content = content_hint and not boilerplate_hint

    is_content_header = element.name == "header" and parent.weight == CONTENT
    is_boilerplate = (
        element.name in BOILERPLATE_TAGS
        and not is_content_header
        or boilerplate_hint
        and not content_hint
    )
    # An element with a headline is never classified as boilerplate by its own markup if it is in a
    # content region or contains most of the page's text.
    contains_article = element.has_headline and (
        element.region is not None or 2 * element.n_characters > page_characters
    )
    if is_boilerplate and not contains_article:
        element.weight = FURNITURE
    elif element.name in CONTENT_TAGS and element.has_headline:
        element.weight = CONTENT
    elif parent.weight == PLAIN and (
        element.says_content or element.name in CONTENT_TAGS
    ):
        element.weight = CONTENT
    else:
        element.weight = parent.weight


class _LineParser:
    """Incremental parser that tracks the stack of open elements and buffers the current line."""

    def __init__(self):
        root = Element("html")
        root.block = root
        self._stack = [root]
        self._open = Counter()
        self._elements: list[Element] = []
        self._lines: list[Line] = []
        self._parts: list[tuple[str, Element]] = []

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_silent:
            if "&" in text:
                text = html.unescape(OVERLONG_REFERENCE_PATTERN.sub("�", text))
            self._parts.append((text, self._stack[-1]))

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._end_line()
        if (
            name in VOID_TAGS
            or name not in BLOCK_TAGS
            and attributes[-2:] in ('"/', " /", "/")
        ):
            return
        block_tag = self._stack[-1].block.name
        if name in BLOCK_TAGS and (
            block_tag == "p" or block_tag == name and name in IMPLICITLY_CLOSED_TAGS
        ):
            self.close(block_tag)
        self._stack.append(self._child(name, attributes))
        self._open[name] += 1

    def close(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self._end_line()
        while self._open[name] and self._pop() != name:
            pass

    def finish(self) -> list[Line]:
        self._end_line()
        while len(self._stack) > 1:
            self._pop()
        for element in self._elements:
            _assign_weight(element, self._stack[0].n_characters)
        return self._lines

    def _child(self, name: str, attributes: str) -> Element:
        parent = self._stack[-1]
        parent_block = parent.block
        element = Element(
            name,
            attributes,
            parent,
            container=(
                parent_block
                if parent_block.name in CONTAINER_TAGS
                else parent_block.container
            ),
            region=parent.region,
            in_link=parent.in_link or name == "a" and "href" in attributes.lower(),
            is_silent=parent.is_silent or name in IGNORED_TAGS,
            first_line=len(self._lines),
        )
        element.block = element if name in BLOCK_TAGS else parent_block
        if name in CONTENT_TAGS and not self._open["article"]:
            element.region = element
        if attributes and name not in ("html", "body"):
            values = {
                key.lower(): text.strip("\"'")
                for key, text in ATTRIBUTE_PATTERN.findall(attributes)
            }
            names = MODIFIER_CLASS_PATTERN.sub(
                "", f"{values.get('class', '')} {values.get('role', '')}"
            )
            element.names = tuple(map(_split_identifier, names.split()))
            element.id_words = _split_identifier(values.get("id", ""))
            style = values.get("style", "").replace(" ", "")
            element.is_silent |= "hidden" in values or "display:none" in style
        self._elements.append(element)
        return element

    def _pop(self) -> str:
        if self._stack[-1].name in BLOCK_TAGS:
            self._end_line()
        element = self._stack.pop()
        element.n_lines = len(self._lines) - element.first_line
        element.parent.n_characters += element.n_characters
        element.parent.has_headline |= element.has_headline
        self._open[element.name] -= 1
        return element.name

    def _end_line(self) -> None:
        parts, self._parts = self._parts, []
        if text := " ".join("".join(part for part, _ in parts).split()):
            block = self._stack[-1].block
            elements = {element for part, element in parts if not part.isspace()}
            unlinked = text
            if any(element.in_link for element in elements):
                unlinked = " ".join(
                    "".join(part for part, el in parts if not el.in_link).split()
                )
            block.n_characters += len(unlinked)
            block.has_headline |= block.name == "h1"
            element = elements.pop() if len(elements) == 1 else block
            self._lines.append(Line(len(self._lines), text, unlinked, element))

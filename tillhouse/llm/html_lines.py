"""Extract the visible lines of a web page and classify each one by its markup."""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from tillhouse.llm.batches import BoundedCache

# Line labels derived from the markup: unclassified, boilerplate or article prose.
UNMARKED, FURNITURE, PROSE = "u", "f", "p"

# Elements that contain prose, and all elements that start a new line.
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body br center details dialog div dl fieldset figure footer form "
    "header hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr "
    "ul".split()
)
# Void elements, and elements implicitly closed by the next start tag of the same name.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())
# Elements whose content is never rendered as text.
_NON_TEXT_TAGS = set("audio button canvas object select svg template video".split())
# Elements, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing sidebar social sponsor sponsored subscribe toolbar topbar".split()
)
# Class, id, role and itemprop values that identify the main content or the article itself.
_CONTENT_NAME_PATTERN = re.compile(
    r"(?:main|article|post|entry|story)(?:[-_]?(?:body|content|text))?|content"
)
# Modifier classes, such as `has-sidebar`, describe a state or topic rather than the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:.*[-_])?(?:has|with|no|is|tag|category)[-_]")

# Article markup is ignored if the prose outside it exceeds both this and 3x the article's length.
_PROSE_LENGTH_THRESHOLD = 1000
_TAG_CACHE_SIZE = 50_000

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Strips leading zeros and digits beyond any code point, which would overflow the integer parser.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class _Element(NamedTuple):
    """An open element and its inherited state. `depth` is 1 in main content and 2 in an article."""

    tag: str = ""
    depth: int = 0
    furniture: bool = False
    hidden: bool = False
    link: bool = False
    block: str = ""


def extract_lines(pages: Iterable[str]) -> Iterator[tuple[list[str], str]]:
    """Yield each page's text blocks in document order, and a string with one label per line.

    Character references are decoded and whitespace is collapsed. Scripts, styles, comments and
    hidden elements are skipped. Unclosed and unmatched tags are handled as browsers commonly do.
    """
    element_cache = BoundedCache(lambda key: _child(*key), _TAG_CACHE_SIZE)
    return (_classify_blocks(_PageParser(element_cache).read(page)) for page in pages)


def _classify_blocks(blocks: list[tuple[str, _Element]]) -> tuple[list[str], str]:
    content = [(text, elem) for text, elem in blocks if not elem.furniture]
    max_depth = max((elem.depth for _, elem in content), default=0)
    inside_len = sum(len(text) for text, elem in content if elem.depth)
    outside_len = sum(
        len(text) for text, elem in content if not elem.depth and elem.block == "p"
    )
    if outside_len > max(_PROSE_LENGTH_THRESHOLD, 3 * inside_len):
        max_depth = 0
    return [text for text, _ in blocks], "".join(
        _classify_block(elem, max_depth) for _, elem in blocks
    )


def _classify_block(elem: _Element, max_depth: int) -> str:
    if elem.furniture:
        return FURNITURE
    if max_depth and elem.depth == max_depth and elem.block in _PROSE_TAGS:
        return PROSE
    is_outside_content = max_depth and not elem.depth
    return (
        FURNITURE
        if (elem.link or is_outside_content) and elem.block != "h1"
        else UNMARKED
    )


class _PageParser:
    """Single-pass HTML parser that tracks the stack of open elements."""

    def __init__(self, element_cache: Mapping[tuple[_Element, str, str], _Element]):
        self._children = element_cache
        self._stack = [_Element()]
        self._open = Counter()
        self._runs: list[tuple[str, _Element]] = []
        self._blocks: list[tuple[str, _Element]] = []

    def read(self, page: str) -> list[tuple[str, _Element]]:
        position = int(page.startswith("\ufeff"))
        for markup in _MARKUP_PATTERN.finditer(page):
            if markup.start() > position:
                self._text(page[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if tag:
                self._tag(tag.lower(), attributes, bool(closing))
        self._text(page[position:])
        self._end_line()
        return self._blocks

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))
        if not self._stack[-1].hidden:
            self._runs.append((text, self._stack[-1]))

    def _tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._close("p")
        if is_closing or (
            tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag
        ):
            self._close(tag)
        is_empty = tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/")
        if not is_closing and not is_empty:
            self._stack.append(self._children[self._stack[-1], tag, attributes])
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        remaining = self._open.get(tag, 0) - 1
        while remaining >= 0 and self._open[tag] > remaining:
            self._open[self._stack.pop().tag] -= 1

    def _end_line(self) -> None:
        """Flush buffered text as a line, which is a link or boilerplate only if all its text is."""
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        elements = [elem for text, elem in runs if text.strip()]
        if elements:
            line_elem = min(elements, key=lambda elem: (elem.furniture, elem.link))
            parts = (
                text if elem.furniture == line_elem.furniture else " "
                for text, elem in runs
            )
            self._blocks.append((" ".join("".join(parts).split()), line_elem))


def _child(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        name
        for attribute in ("class", "id", "role", "itemprop")
        if attribute in attrs and tag not in ("html", "body")
        for name in attrs[attribute].split()
        if not _MODIFIER_CLASS_PATTERN.match(name)
    ]
    hints = {
        word.lower() for name in names for word in _NAME_TOKEN_PATTERN.findall(name)
    }
    # Heading ids derive from the heading text, and syntax highlighters use classes like `comment`.
    if parent.block == "pre" or (parent.depth and tag[0] == "h" and tag in _PROSE_TAGS):
        hints.clear()
    hints = hints & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    if parent.depth == 2:
        hints.discard("header")

    is_main = tag == "main" or attrs.get("role") == "main"
    is_content = is_main or any(
        _CONTENT_NAME_PATTERN.fullmatch(name.lower()) for name in names
    )
    is_hidden = "hidden" in attrs or (
        "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )
    return _Element(
        tag=tag,
        depth=2 if tag == "article" else max(parent.depth, is_content),
        furniture=not is_main and (parent.furniture or bool(hints)),
        hidden=parent.hidden or tag in _NON_TEXT_TAGS or bool(is_hidden),
        link=parent.link or (tag == "a" and "href" in attrs),
        block=tag if tag in _BLOCK_TAGS else parent.block,
    )

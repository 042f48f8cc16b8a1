"""Extract the visible lines of a web page and classify them by their markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

UNMARKED, ARTICLE, FURNITURE = range(3)

# Block elements end a line, void elements have no content, and hidden elements render no text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_AUTO_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Keywords in tag names, classes, ids and roles that indicate boilerplate. Elements that match a
# navigation keyword may also wrap an entire page.
_AD_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_ASIDE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """aside breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies dialog footer newsletter notice pagination popup related replies reply share
    subscribe""".split()
)
_NAVIGATION_KEYWORDS = frozenset(
    "banner form header masthead menu nav navbar navigation sidebar widget".split()
)
# Keywords that indicate main content, and neutral keywords that only describe position or layout.
_CONTENT_KEYWORDS = frozenset("article content entry main page post story".split())
_LAYOUT_KEYWORDS = _CONTENT_KEYWORDS | frozenset(
    """area articles bar block bottom box buttons container inline item left links list posts
    primary reader right secondary section site slot social stories thread top unit user wrap
    wrapper""".split()
)
_KNOWN_KEYWORDS = _ASIDE_KEYWORDS | _NAVIGATION_KEYWORDS | _LAYOUT_KEYWORDS

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
# A word may end in digits, as in `ad2`. Letters between digits, as in `css-1ad3f`, do not match.
_WORD_PATTERN = re.compile("(?<![a-z0-9])([a-z]++)[0-9]*+(?![a-z])")
# Eight digits already exceed the maximum code point; thousands would hit Python's int parsing limit.
_LONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{8})[0-9]*")

# Boilerplate levels, from weakest to strongest: no signal, one keyword in a longer class or id,
# a navigation element, a full class or id match, and a tag or role match.
_PLAIN, _HINTED, _FRAME, _NAMED, _DECLARED = range(5)
# Main content containers, in order of preference.
_CONTAINER_TAGS = ("article", "main")
# Ambiguous elements nested deeper than this are classified with their ancestor to keep time linear.
_MAX_BOILERPLATE_HINTS = 16


class Line(NamedTuple):
    """One block of text.

    Attributes:
        text: The text, with character references decoded and whitespace collapsed.
        kind: `ARTICLE`, `FURNITURE` (boilerplate) or `UNMARKED`.
        box: A group id shared by lines in equivalent containers; 0 directly within the article.
        doubts: The ids of ancestors that look like boilerplate but may contain the main content,
            outermost first. Only populated for pages without an article element.
    """

    text: str
    kind: int
    box: int
    doubts: tuple[int, ...]


def extract_visible_lines(html: str) -> list[Line]:
    """Return the visible lines in document order, tolerating unclosed and unmatched tags.

    Boilerplate covers elements marked up as menus, ads, comments or similar, link-only lines outside
    the article, and everything outside a page's only article or its main element. That element and
    its ancestors are never classified as boilerplate based on a class or id.
    """
    html = _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)
    state, position = _ParserState(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        start, end = markup.span()
        if start > position:
            state.add_text(html[position:start])
        position = end
        _, closing, tag, attributes = markup.groups()
        if closing:
            state.close(tag.lower())
        elif tag:
            state.open(tag.lower(), attributes)
    state.add_text(html[position:])
    state.end_line()
    return _classify_lines(state)


@dataclass(eq=False, slots=True)
class _Block:
    """A block element.

    `size` is its character count, including descendants. `mark` is its boilerplate level, and
    `firmest` is the highest level among the element and its ancestors.
    """

    parent: _Block | None = field(repr=False)
    role: str
    names: str = ""
    mark: int = _PLAIN
    firmest: int = _PLAIN
    size: int = 0
    has_title: bool = False


class _ParserState:
    """Tracks parsed blocks, lines and the stack of open elements, where hidden ones map to None."""

    def __init__(self) -> None:
        self.blocks = [_Block(None, "")]
        self.lines: list[tuple[str, _Block, bool]] = []
        self._stack: list[tuple[str, _Block | None]] = [("", self.blocks[0])]
        self._n_open: dict[str, int] = defaultdict(int)
        self._texts: list[str] = []
        self._line_block = self.blocks[0]
        self._only_links = True

    def add_text(self, text: str) -> None:
        if block := self._stack[-1][1]:
            self._line_block = block
            self._texts.append(unescape(text))
            if not self._n_open["a"] and text.strip(" \t\r\n|"):
                self._only_links = False

    def end_line(self) -> None:
        if not self._texts:
            return
        if line := " ".join("".join(self._texts).split()):
            self.lines.append((line, self._line_block, self._only_links))
            self._line_block.size += len(line)
        self._texts, self._only_links = [], True

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._stack[-1][1]:
            self.end_line()
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        if tag in _BLOCK_TAGS and self._n_open["p"]:
            self.close("p")
        if tag in _AUTO_CLOSED_TAGS and self._stack[-1][0] == tag:
            self.close(tag)
        parent = self._stack[-1][1]
        block = parent and _resolve_block(tag, attributes, parent)
        if block and block is not parent:
            self.blocks.append(block)
        self._stack.append((tag, block))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        while self._n_open[tag]:
            open_tag, block = self._stack[-1]
            if open_tag in _BLOCK_TAGS and block:
                self.end_line()
            self._stack.pop()
            self._n_open[open_tag] -= 1
            if open_tag == tag:
                return


def _resolve_block(tag: str, attributes: str, parent: _Block) -> _Block | None:
    """Return the block that an element's text belongs to, or None if the text is hidden."""
    role, names = tag, []
    if attributes and tag not in ("html", "body"):
        attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return None
        role = (
            "article"
            if attrs.get("itemprop") == "articlebody"
            else attrs.get("role", tag)
        )
        # Ignore heading ids: they are generated from the heading text and do not indicate purpose.
        keys = ("class",) if tag[1:].isdigit() else ("class", "id")
        identifiers = _STATE_CLASS_PATTERN.sub(
            "", " ".join(attrs.get(key, "") for key in keys)
        )
        names = [
            words
            for name in identifiers.split()
            if (words := _WORD_PATTERN.findall(name))
        ]
    if tag not in _BLOCK_TAGS:
        known_names = (words for words in names if _KNOWN_KEYWORDS.issuperset(words))
        return (
            None
            if tag in _HIDDEN_TAGS or any(map(_AD_KEYWORDS.intersection, known_names))
            else parent
        )
    level = _classify_element({tag, role}, names)
    joined_names = " ".join(map("-".join, names))
    role = tag if tag in _CONTAINER_TAGS else role
    return _Block(
        parent,
        role,
        joined_names,
        level,
        max(level, parent.firmest),
        has_title=tag == "h1",
    )


def _classify_element(roles: set[str], names: list[list[str]]) -> int:
    if not _ASIDE_KEYWORDS.isdisjoint(roles):
        return _DECLARED
    level = _PLAIN if _NAVIGATION_KEYWORDS.isdisjoint(roles) else _FRAME
    is_content = any(map(_CONTENT_KEYWORDS.issuperset, names))
    for words in names:
        name_level = (
            _NAMED
            if _ASIDE_KEYWORDS.intersection(words)
            else _FRAME * any(_NAVIGATION_KEYWORDS.intersection(words))
        )
        is_full_match = _KNOWN_KEYWORDS.issuperset(words) and not is_content
        level = max(level, name_level if is_full_match else min(name_level, _HINTED))
    return level


class _BlockContext(NamedTuple):
    """State inherited by a block's contents.

    `holder` is the highest-priority enclosing role from `_CONTAINER_TAGS`.
    """

    holder: str = ""
    is_furniture: bool = False
    box: int = 0
    doubts: tuple[int, ...] = ()


def _classify_lines(state: _ParserState) -> list[Line]:
    for block in reversed(state.blocks[1:]):
        block.parent.size += block.size
        block.parent.has_title |= block.has_title
    container = _select_main_container(state.blocks)
    contexts = _build_block_contexts(state.blocks, has_holder=container is not None)
    outermost_roles = [
        block.role
        for block in state.blocks[1:]
        if contexts[block].holder != contexts[block.parent].holder
        and not contexts[block].is_furniture
    ]
    content_roles = (
        _CONTAINER_TAGS if "main" in outermost_roles else (*_CONTAINER_TAGS, "")
    )
    if (
        outermost_roles.count("article") == 1
        and container
        and container.firmest < _FRAME
    ):
        content_roles = ("article",)

    lines = []
    for text, block, only_links in state.lines:
        container_role, is_boilerplate, group_id, ambiguous_ids = contexts[block]
        is_boilerplate |= container_role not in content_roles or (
            only_links and not container_role
        )
        kind = (
            FURNITURE
            if is_boilerplate
            else ARTICLE if container_role == "article" else UNMARKED
        )
        lines.append(Line(text, kind, group_id, ambiguous_ids))
    return lines


def _select_main_container(blocks: list[_Block]) -> _Block | None:
    """Return the article or main element least likely to be boilerplate.

    Resets `mark` to `_PLAIN` on that element and its ancestors. Returns None if the best candidate
    is among comments or teasers and the page title is outside it.
    """
    candidates = [
        block
        for block in blocks
        if block.role in _CONTAINER_TAGS and block.size and block.firmest < _DECLARED
    ]
    container = ancestor = min(
        candidates,
        key=lambda block: (
            max(block.firmest, _HINTED),
            _CONTAINER_TAGS.index(block.role),
            -block.size,
        ),
        default=None,
    )
    if container and container.firmest == _NAMED and not container.has_title:
        if any(block.role == "h1" and block.firmest == _PLAIN for block in blocks):
            return None
    while ancestor:
        ancestor.mark, ancestor = _PLAIN, ancestor.parent
    return container


def _build_block_contexts(
    blocks: list[_Block], has_holder: bool
) -> dict[_Block, _BlockContext]:
    contexts = {blocks[0]: _BlockContext()}
    group_ids = {}
    for block_id, block in enumerate(blocks[1:]):
        container_role, is_boilerplate, group_id, ambiguous_ids = contexts[block.parent]
        is_article_header = (
            container_role == "article" and "header" in f"{block.role} {block.names}"
        )
        threshold = (
            _FRAME if is_article_header else _HINTED if container_role else _PLAIN
        )
        if block.mark > max(threshold, _HINTED * (block.role in _CONTAINER_TAGS)):
            may_have_content = block.mark <= (_NAMED if block.has_title else _FRAME)
            if (
                may_have_content
                and not has_holder
                and block.role not in ("header", "nav")
            ):
                ambiguous_ids = (*ambiguous_ids, block_id)[:_MAX_BOILERPLATE_HINTS]
            else:
                is_boilerplate = True
        if block.role in _CONTAINER_TAGS and container_role != "article":
            container_role, group_id = block.role, 0
        elif block.names or block.role in ("div", "section"):
            group_id = group_ids.setdefault(
                (group_id, block.role, block.names), len(group_ids) + 1
            )
        contexts[block] = _BlockContext(
            container_role, is_boilerplate, group_id, ambiguous_ids
        )
    return contexts

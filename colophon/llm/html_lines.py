"""Convert standard library HTML parser events into text lines without building a DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_STRUCTURAL_TAGS = frozenset(
    "address details dl fieldset figure hgroup ol table tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | _BOILERPLATE_TAGS | _STRUCTURAL_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate ads and other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright dialog foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup related replies reply search share sidebar "
    "signup social subscribe toolbar topbar widget".split()
)
# Class names that describe an element's state or topic rather than its role.
_QUALIFIER_PATTERN = re.compile(r"\S*\b(?:category|has|no|tag|with)[-_]\S+")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# The decoder raises on references with thousands of digits; eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Block:
    """A block-level element spanning lines ``first`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    parent: "Block | None"
    first: int
    stop: int = 0
    style: str = ""
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False

    @property
    def look(self) -> tuple[str, str]:
        """The (tag, CSS class) signature used to match similar blocks."""
        return self.tag, self.style


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with the tag count since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Block


def _tokenize_names(names: str) -> set[str]:
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))
    }


class Page(HTMLParser):
    """A parsed HTML page, exposing its visible ``lines`` and its ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block("body", None, 0)]
        self._block = self.blocks[0]
        self._open: list[tuple[str, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = self._silenced = 0
        self.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        self.close()
        while self._open:
            self._close_innermost()
        self._end_line()
        self.blocks[0].stop = len(self.lines)

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.lines.append(Line(text, link_chars, self._tags, self._block))
                self._tags = 0
            self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        tag, hidden = self._open.pop()
        self._open_counts[tag] -= 1
        self._silenced -= hidden
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._block.stop = len(self.lines)
            self._block = self._block.parent
        return tag

    def _close(self, tag: str) -> None:
        while self._close_innermost() != tag:
            pass

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_line()
            return
        attr_map = {name: value or "" for name, value in attrs}
        names = [attr_map[name] for name in ("class", "id", "role") if name in attr_map]
        words = _tokenize_names(" ".join(names)) if names else set()
        hidden = (
            "hidden" in attr_map
            or "style" in attr_map
            and _HIDDEN_STYLE_PATTERN.search(attr_map["style"])
        )
        if tag in _BLOCK_TAGS:
            while not self._silenced and self._block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._block.tag)
            self._end_line()
            self._block = Block(
                tag,
                self._block,
                len(self.lines),
                style=attr_map.get("class", ""),
                is_furniture=tag in _BOILERPLATE_TAGS
                or bool(words & _BOILERPLATE_WORDS),
                is_header=tag == "header" or words & _BOILERPLATE_WORDS == {"header"},
                is_article=tag == "article"
                or attr_map.get("itemprop") == "articleBody",
            )
            self.blocks.append(self._block)
        else:
            hidden = hidden or tag in _IGNORED_TAGS or words & _ADVERT_WORDS
        self._open.append((tag, bool(hidden)))
        self._open_counts[tag] += 1
        self._silenced += bool(hidden)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._silenced:
            self._pieces.append(data)
            if self._open_counts["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises if malformed."""
        return self.parse_bogus_comment(i, report)

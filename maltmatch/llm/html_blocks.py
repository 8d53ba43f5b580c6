"""Splitting a web page into text blocks, tolerating malformed HTML."""

import functools
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# A tag, comment or declaration. Each may also end at the end of input, so no match fails after a
# long scan: the standard library's parser takes minutes on a few thousand unclosed attributes.
_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!(?=--).*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Truncate to eight digits: that is already an invalid code point, and thousands would overflow the
# integer conversion.
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Elements that start a new text block, that have no content, and whose content is never rendered.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Layout boxes. A section also holds paragraphs, but it structures the text rather than the page.
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav td".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Boilerplate hints: the element's tag, or a word in its class, id or role.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot"
    " footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo rail recommended related replies reply respond share sidebar signup social"
    " sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
_ARTICLE_TAGS = ("article", "main")
_ARTICLE_NAME = re.compile(
    r"(article|entry|post|story|main)[-_]?(body|content|text)?|content"
)
# A class such as "has-sidebar" describes the layout around an element, not the element.
_MODIFIER = re.compile(r"(has|with|no|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element:
    """An HTML element, with hints about its text derived from itself and its ancestors.

    ``furniture`` is a boilerplate score from 0 to 1, based on its own tag, class, id and role.
    ``furniture_depth`` sums that score over it and its ancestors. ``style`` is its tag and class.
    """

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.parent = parent
        self.style = (tag, attrs.get("class", ""))
        names = (
            " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
            if attrs
            else ""
        )
        self.furniture, self.marks_article = _compute_element_hints(tag, names)
        self.furniture_depth = self.furniture
        self.is_box = tag in _CONTAINER_TAGS
        self.n_blocks = 0
        self.link = tag == "a" and "href" in attrs
        self.unshown = tag in _NON_RENDERED_TAGS or "hidden" in attrs
        self.unshown |= bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        self._block = self._box = self._container = None
        if parent:
            self.furniture_depth += parent.furniture_depth
            self.link |= parent.link
            self.unshown |= parent.unshown
            self._block = None if tag in _BLOCK_TAGS else parent.block
            self._box = None if self.is_box else parent.box
            self._container = (
                None if self.is_box or tag == "section" else parent.container
            )

    @property
    def block(self) -> "Element":
        """The nearest block-level element, which may be this one."""
        return self._block or self

    @property
    def box(self) -> "Element":
        """The nearest layout box, which may be this one."""
        return self._box or self

    @property
    def container(self) -> "Element":
        """The nearest layout box or section, which may be this one."""
        return self._container or self

    def ancestry(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@functools.lru_cache(maxsize=4096)
def _compute_element_hints(tag: str, names: str) -> tuple[float, bool]:
    """Return the element's boilerplate score and whether it marks an article.

    The score is 1 for a boilerplate tag, else the highest share of boilerplate words in any name.
    """
    own_names = (
        []
        if tag in ("html", "body")
        else [n for n in names.split() if not _MODIFIER.match(n)]
    )
    tokenized = filter(None, map(_NAME_WORD.findall, own_names))
    shares = [
        sum(w.lower() in _BOILERPLATE_WORDS for w in words) / len(words)
        for words in tokenized
    ]
    has_article_name = any(_ARTICLE_NAME.fullmatch(name.lower()) for name in own_names)
    return (
        max([float(tag in _BOILERPLATE_TAGS), *shares]),
        has_article_name or tag in _ARTICLE_TAGS,
    )


class Block(NamedTuple):
    """A run of text between block-level tags, inside the block-level ``element``.

    ``link_density`` is the share of its visible characters that are in links, and ``holder`` is the
    innermost element around its longest text fragment.
    """

    text: str
    words: int
    link_density: float
    element: Element
    holder: Element

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)


def split_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in page order, with references decoded and whitespace collapsed.

    A single ``<br>`` counts as whitespace, and two in a row end a block.
    """
    parser, position = _BlockParser(), 0
    html = _NUMERIC_REFERENCE.sub(r"&#\1", html)
    while markup := _MARKUP.search(html, position):
        parser.text(unescape(html[position : markup.start()]))
        closing, tag, attr_text = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if tag and not closing:
            attrs = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attr_text)
            }
            parser.start_tag(tag, attrs)
        if closing or attr_text == "/" or attr_text.endswith((" /", '"/', "'/")):
            parser.end_tag(tag)
        elif tag in _RAW_TEXT_END:
            position = _RAW_TEXT_END[tag].search(html, position).start()
    parser.text(unescape(html[position:]))
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self._blocks: list[Block] = []
        self._open = Element("", {}, None)
        self._open_tags = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._after_break = False

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "br" and not self._after_break:
            self.text(" ")
            self._after_break = True
        elif tag == "br" or tag in _BLOCK_TAGS:
            self._end_block()
            if tag in _IMPLICITLY_CLOSED_BY.get(self._open.block.tag, ()):
                self._close(self._open.block.tag)
        if tag not in _VOID_TAGS:
            self._open = Element(tag, attrs, self._open)
            self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            if tag in _BLOCK_TAGS:
                self._end_block()
            self._close(tag)

    def text(self, data: str) -> None:
        if data and not self._open.unshown:
            self._pieces.append((data, self._open))
            self._after_break &= data.isspace()

    def finish(self) -> list[Block]:
        self._end_block()
        while self._open.parent:
            self._close(self._open.tag)
        return self._blocks

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        words = "".join(data for data, _ in fragments).split()
        if not words:
            return
        sizes = [(len(data.strip()), element) for data, element in fragments]
        link_density = sum(n for n, element in sizes if element.link) / sum(
            n for n, _ in sizes
        )
        _, holder = max(sizes, key=lambda item: item[0])
        holder.block.n_blocks += 1
        self._blocks.append(
            Block(" ".join(words), len(words), link_density, holder.block, holder)
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        while True:
            closed, self._open = self._open, self._open.parent
            self._open.n_blocks += closed.n_blocks
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

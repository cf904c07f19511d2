"""Split a web page into text blocks, tolerating malformed HTML as a browser does."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block elements end the preceding text block. Void elements never have content.
_BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))

# Elements, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    """aside audio button canvas dialog footer label menu nav noscript object select svg template
    video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?: -?> | .*?(?:--!?>|\Z) )
          | (script|style|title|textarea|iframe)(?=[\s/>]){_ATTRIBUTES}
                (?: (?<=/)> | .*?(?:</\1\s*>|\Z) )
          | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
          | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

OUTSIDE, IN_MAIN, IN_ARTICLE = range(3)


class ElementContext(NamedTuple):
    """Parsing context of an open element, including state inherited from its ancestors.

    Elements are identified by sequence number. `path` lists the enclosing block elements, outermost
    first. `furniture` is the innermost boilerplate element and `article` the innermost article;
    each is 0 if there is none.
    """

    tag: str = ""
    block_tag: str = ""
    path: tuple[int, ...] = ()
    region: int = OUTSIDE
    furniture: int = 0
    article: int = 0
    in_form: bool = False
    in_link: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    text: str
    link_chars: int
    place: ElementContext

    @property
    def plain_chars(self) -> int:
        return max(len(self.text) - self.link_chars, 0)


def split_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = iter(_MARKUP.split(html.removeprefix("\ufeff")))
    parser.add_text(next(parts))
    for _, slash, tag, attributes, text in zip(
        parts, parts, parts, parts, parts, strict=True
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    # Browsers also limit nesting to about this depth. Deeper elements are treated as siblings.
    _DEEPEST_PATH = 256

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [ElementContext()]
        self._open_blocks = [0]
        self._open_tags: Counter[str] = Counter()
        self._elements = 0
        self._texts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        context = self._open[-1]
        if context.furniture != self._block_place().furniture:
            return
        text = unescape(text)
        self._texts.append(text)
        self._link_chars += len(text.strip()) if context.in_link else 0
        self._after_break = self._after_break and text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_ELEMENTS
        if is_block or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._texts.append(" ")
            self._after_break = True
        if tag == "a" and self._open[-1].tag == "a":
            self.close("a")
        while is_block and (last := self._open[-1].block_tag) in (
            "p",
            *_CLOSED_BY.get(tag, ()),
        ):
            self.close(last)
        if tag not in _VOID_ELEMENTS and (
            is_block or tag == "a" or attributes[-1:] != "/"
        ):
            self._push(tag, attributes, is_block)

    def close(self, tag: str) -> None:
        """Close an element and its descendants, unless it is inline and contains an open block."""
        if tag in _BLOCK_ELEMENTS:
            self.end_block()
        if not self._open_tags[tag]:
            return
        depth = len(self._open) - 1
        while self._open[depth].tag != tag:
            if depth == self._open_blocks[-1] and tag not in _BLOCK_ELEMENTS:
                return
            depth -= 1
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1
        while self._open_blocks[-1] >= depth:
            self._open_blocks.pop()

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(Block(text, self._link_chars, self._block_place()))
        self._texts, self._link_chars, self._after_break = [], 0, False

    def _block_place(self) -> ElementContext:
        return self._open[self._open_blocks[-1]]

    def _push(self, tag: str, attributes: str, is_block: bool) -> None:
        _, block_tag, path, region, boilerplate, article, in_form, in_link = self._open[
            -1
        ]
        in_code = not is_block and bool(
            self._open_tags["pre"] or self._open_tags["code"]
        )
        element_region, is_boilerplate, is_header = _classify_element(
            tag, attributes, in_code
        )
        self._elements += 1
        if tag == "article":
            article = self._elements
        if is_block:
            self._open_blocks.append(len(self._open))
            block_tag = tag
            path = (*path[: self._DEEPEST_PATH], self._elements)
        if is_boilerplate or (is_header and region == OUTSIDE):
            boilerplate = self._elements
        elif element_region == IN_MAIN:
            boilerplate = 0
        # Some sites wrap the whole page in a form, so a nested article is not form content.
        in_form = tag == "form" or (in_form and element_region == OUTSIDE)
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        region = max(region, element_region)
        self._open.append(
            ElementContext(
                tag, block_tag, path, region, boilerplate, article, in_form, in_link
            )
        )
        self._open_tags[tag] += 1


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: str, in_code: bool
) -> tuple[int, bool, bool]:
    """Return the region an element opens, whether it is boilerplate and whether it is a header.

    In a code listing, classes such as "comment" are only syntax highlighting and are ignored.
    """
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if tag in ("html", "body"):
        return OUTSIDE, False, False
    if tag == "main" or attrs.get("role") == "main":
        return IN_MAIN, False, False
    # A heading's id is usually generated from its text and does not indicate its role.
    hint_attrs = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
    hints = _STATE_NAME.sub("", " ".join(attrs.get(name, "") for name in hint_attrs))
    words = set() if in_code else {word.lower() for word in _NAME_WORD.findall(hints)}
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(attrs.get("style", "")))
    )
    is_boilerplate = (
        is_hidden or tag in _BOILERPLATE_ELEMENTS or bool(words & _BOILERPLATE_WORDS)
    )
    is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
    is_header = (tag == "header" or "header" in words) and not words & {
        "article",
        "entry",
        "post",
    }
    return IN_ARTICLE if is_article else OUTSIDE, is_boilerplate, is_header

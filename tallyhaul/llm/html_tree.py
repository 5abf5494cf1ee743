"""Parse HTML into an element tree and text blocks, with content hints from element attributes."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by structural role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p li dt dd pre address caption figcaption summary".split()
)
PROSE_TAGS = PARAGRAPH_TAGS | set("blockquote ul ol dl table figure hgroup".split())
BLOCK_TAGS = PROSE_TAGS | set(
    """html body main article section div center details fieldset form thead tbody tfoot tr td th
    header footer nav aside menu dialog""".split()
)

# Open elements that each start tag implicitly closes, unless a nested list or table intervenes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
SCOPE_BOUNDARY_TAGS = {
    "li": ("ul", "ol", "menu", "table"),
    "dt": ("dl", "table"),
    "dd": ("dl", "table"),
}

# Elements whose text is not rendered as page content.
INVISIBLE_TAGS = set(
    """script style title template noscript iframe object svg canvas audio video select datalist
    textarea button""".split()
)

# Tags, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = set("header footer nav aside menu dialog form".split())
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion footer gdpr header masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
CONTENT_WORDS = set("article articlebody content entry main post story".split())
COMMENT_WORDS = set("comment comments replies reply".split())

# Words that describe only position or presentation and do not change the meaning of a name.
LAYOUT_WORDS = set(
    """area bar block body bottom box button buttons container form icons inline inner item left
    links list page panel right section site slot top unit user wrap wrapper""".split()
)
_KNOWN_WORDS = BOILERPLATE_WORDS | CONTENT_WORDS | LAYOUT_WORDS
_COMPOUND_WORD_PATTERN = re.compile(
    "".join(
        f"({'|'.join(sorted(words))})" for words in (BOILERPLATE_WORDS, LAYOUT_WORDS)
    )
)

# Modifier classes, such as `has-sidebar`, that describe an element rather than identify it.
QUALIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:(?:has|with|without|no|tag|category)[-_]\S*"
    r"|comments[-_](?:open|closed|enabled|disabled))"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class NameHints(NamedTuple):
    """Content and boilerplate hints derived from the `words` in an element's class, id and role.

    `plainly_furniture` is set if a name unambiguously indicates boilerplate, such as `share-bar`.
    By contrast, `market-share` may refer to the element's topic.
    """

    words: frozenset[str] = frozenset()
    content: bool = False
    furniture: bool = False
    plainly_furniture: bool = False


EMPTY_NAME_HINTS = NameHints()


@dataclass(eq=False)
class Element:
    """An HTML element. Fields from `opening` onward are populated during scoring."""

    tag: str
    parent: "Element | None" = None
    names: NameHints = EMPTY_NAME_HINTS
    dropped: bool = False
    in_link: bool = False
    target: str | None = None
    opening: "Block | None" = None
    holds_headline: bool = False
    in_thread: bool = False
    kept: bool = False
    posts: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    outward_links: int = 0
    weight: float = 1.0
    points: float = 0.0
    own_points: float = 0.0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent

    @property
    def is_article(self) -> bool:
        return self.tag in ("article", "main")

    @property
    def is_content(self) -> bool:
        return self.is_article or self.names.content

    @property
    def is_furniture(self) -> bool:
        return self.tag in BOILERPLATE_TAGS or self.names.furniture

    @property
    def opening_tag(self) -> str | None:
        return self.opening and self.opening.owner.tag

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


@dataclass
class Block:
    """A contiguous run of text, stored as fragments paired with their innermost element."""

    owner: Element
    pieces: list[tuple[Element, str]] = field(default_factory=list)
    text: str = ""


class Page(HTMLParser):
    """A page's elements (in preorder) and text blocks, parsed iteratively to support any depth."""

    def __init__(self, html: str):
        super().__init__()
        root = Element("html")
        self.elements, self.blocks = [root], [Block(root)]
        self._open, self._open_blocks = [root], [root]
        self._depths = defaultdict(lambda: [0])
        self.feed(_sanitize_html(html))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "hr"):
            self._break()
        if tag in VOID_TAGS:
            return
        if tag == "a":
            self.handle_endtag(tag)
        if tag in BLOCK_TAGS and self._open_blocks[-1].tag == "p":
            self.handle_endtag("p")
        for end_tag in IMPLIED_END_TAGS.get(tag, ()):
            scope_depth = max(
                self._depths[boundary][-1]
                for boundary in SCOPE_BOUNDARY_TAGS.get(tag, ["table"])
            )
            if self._depths[end_tag][-1] > scope_depth:
                self.handle_endtag(end_tag)

        attributes = {name: value or "" for name, value in attrs}
        parent = self._open[-1]
        if tag in HEADING_TAGS:
            # Ignore heading ids, which are slugs of the heading text (e.g. `related-work`).
            attributes.pop("id", None)
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element = Element(
            tag,
            parent,
            (
                _parse_name_hints(attributes)
                if attributes and not self._depths["pre"][-1]
                else EMPTY_NAME_HINTS
            ),
            dropped=parent.dropped or is_hidden or tag in INVISIBLE_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            target=attributes.get("href") if tag == "a" else None,
        )
        self.elements.append(element)
        self._open.append(element)
        self._depths[tag].append(len(self._open))
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)
            self._break()

    def handle_endtag(self, tag):
        if not self._depths[tag][-1]:
            if tag in ("br", "p"):
                self._break()
            return
        while True:
            closed = self._open.pop()
            self._depths[closed.tag].pop()
            if closed.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self._break()
            if closed.tag == tag:
                return

    def handle_data(self, data):
        self.blocks[-1].pieces.append((self._open[-1], data))

    def _break(self):
        self.blocks.append(Block(self._open_blocks[-1]))


def _sanitize_html(html: str) -> str:
    """Rewrite marked sections and overlong numeric character references, which break HTMLParser."""
    escaped = html.replace("<![", "<!?[")
    return re.sub(
        r"&#(\d{10,})", lambda match: f"&#0{match[1].lstrip('0')[:8]}", escaped
    )


def _parse_name_hints(attributes: dict[str, str]) -> NameHints:
    raw_names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    normalized = QUALIFIER_PATTERN.sub(
        "", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", raw_names).lower()
    )
    names = [set(_split_name(name)) for name in normalized.split()]
    words = frozenset().union(*names)
    is_unambiguous = words & COMMENT_WORDS or any(
        n & BOILERPLATE_WORDS and n <= _KNOWN_WORDS for n in names
    )
    return NameHints(
        words,
        bool(words & CONTENT_WORDS),
        bool(words & BOILERPLATE_WORDS),
        bool(is_unambiguous),
    )


def _split_name(name: str) -> Iterator[str]:
    """Tokenize a name into words, splitting compounds such as `commentlist`."""
    for word in re.findall("[a-z0-9]+", name):
        word = re.sub(r"(?<=[a-z])\d$", "", word)
        compound_match = _COMPOUND_WORD_PATTERN.fullmatch(word)
        yield from compound_match.groups() if compound_match else [word]

"""Parse HTML into lines of visible text, each annotated with features of its markup.

Parsing is single-pass, runs in linear time and never fails on malformed markup. Unclosed elements are closed with their
parent, and unmatched end tags are ignored.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements whose content is not markup and is never shown as text.
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements without content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that wrap the whole page, so their classes don't describe any specific section.
ROOT_TAGS = frozenset("body head html".split())
# Layout containers.
CONTAINER_TAGS = frozenset("article div main section td".split())
# Elements that contain prose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Boilerplate (page chrome) and controls, which are never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer menu nav object select svg template video".split()
)
# Elements that begin and end a line.
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr legend
    main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
# Tokens in classes, ids and roles that mark the same kind of elements as BOILERPLATE_TAGS.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    """.split()
)
# Tokens that only describe an element's shape or position, such as "bar" in "cookie-bar".
LAYOUT_NAMES = frozenset(
    """area bar block body bottom box button buttons container icons inner item items left links list main outer panel
    posts right section site slot top widget wrap wrapper""".split()
)
# Classes and ids that mark a header.
HEADER_NAMES = frozenset("header site-header".split())
# Class prefixes that describe what a wrapper contains rather than what it is, as in "has-sidebar".
STATE_NAMES = frozenset("category has is no tag with without".split())
# Start tags that implicitly close an open sibling.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

MIN_PROSE_CHARS = 80

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--.*?(?:(?<=--)>|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART_PATTERN = re.compile("[a-z]+")
# A character reference with eight significant digits is already invalid, so further digits can be truncated.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    text: str
    is_prose: (
        bool  # inside a prose tag or at least MIN_PROSE_CHARS long, and not a link line
    )
    is_link: bool  # mostly link text, and not a paragraph or title
    is_title: bool
    in_chrome: bool
    in_main: bool
    article: int  # 1-based index of the enclosing article, or 0 if there is none
    is_suspect: (
        bool  # inside an element whose class, id or role may indicate boilerplate
    )
    joined_at: int  # number of ancestor containers shared with the previous line


class _Element(NamedTuple):
    """An open element and the state inherited from its ancestors."""

    tag: str = ""
    depth: int = 0
    prose_tag: str = ""
    in_link: bool = False
    in_chrome: bool = False
    chrome_names: int = 0
    is_suspect: bool = False
    in_header: bool = False
    in_main: bool = False
    article: int = 0


def extract_text_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed."""
    reader = _read(html, tolerated_names=0)
    # Some sites wrap everything in a form, or in an element that is named after its sidebar.
    content_lines = [line for line in reader.lines if not line.in_chrome]
    has_article = any(line.is_title and line.article for line in reader.lines)
    is_article_dropped = has_article and not any(line.article for line in content_lines)
    wrapper_count = reader.names_around_title or reader.names_around_article
    if wrapper_count and (
        is_article_dropped
        or not any(
            line.is_prose or line.article or line.in_main for line in content_lines
        )
    ):
        reader = _read(html, tolerated_names=wrapper_count)
    return reader.lines


def _read(html: str, tolerated_names: int) -> "_Reader":
    reader, position = _Reader(tolerated_names), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            reader.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            reader.end(tag)
        elif tag in RAW_TAGS:
            position = _RAW_END_TAG_PATTERNS[tag].search(html, position).end()
        else:
            reader.start(tag, attributes)
    reader.text(html[position:])
    reader.end_line()
    return reader


class _Reader:
    """Tracks open elements. Text with more than ``tolerated_names`` boilerplate-named ancestors is boilerplate."""

    def __init__(self, tolerated_names: int):
        self.tolerated_names = tolerated_names
        self.names_around_title = self.names_around_article = self.articles = (
            self.least_depth
        ) = 0
        self.lines: list[Line] = []
        self.pieces: list[tuple[str, _Element]] = []
        self.stack = [_Element()]
        self.open_tags = Counter()

    def text(self, raw: str) -> None:
        decoded = (
            unescape(_OVERLONG_REFERENCE_PATTERN.sub(r"&#\1", raw))
            if "&" in raw
            else raw
        )
        self.pieces.append((decoded, self.stack[-1]))

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self.end("p")
            if self.stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self.end(self.stack[-1].tag)
        if (
            tag not in VOID_TAGS
            and tag not in ROOT_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            self.stack.append(
                _create_child_element(
                    self.stack[-1], tag, attributes, self.articles + 1
                )
            )
            if not self.articles and self.stack[-1].article:
                self.names_around_article = self.stack[-1].chrome_names
            self.articles = max(self.articles, self.stack[-1].article)
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        open_count = self.open_tags.get(tag)
        while open_count and self.open_tags[tag] == open_count:
            self.open_tags[self.stack.pop().tag] -= 1
        self.least_depth = min(self.least_depth, self.stack[-1].depth)

    def end_line(self) -> None:
        if not self.pieces:
            return
        fragments, self.pieces = self.pieces, []
        content = [
            (text, element)
            for text, element in fragments
            if not self._is_chrome(element)
        ]
        if len(content) < len(fragments) and any(text.strip() for text, _ in content):
            fragments = content
        if text := " ".join("".join([text for text, _ in fragments]).split()):
            self._add_line(text, fragments)

    def _add_line(self, text: str, fragments: list[tuple[str, _Element]]) -> None:
        parent = next(element for fragment, element in fragments if fragment.strip())
        link_chars = sum(
            [len(fragment) for fragment, element in fragments if element.in_link]
        )
        is_link = 2 * link_chars > len(text) and parent.prose_tag not in ("p", "h1")
        is_prose = not is_link and (
            bool(parent.prose_tag) or len(text) >= MIN_PROSE_CHARS
        )
        is_title = parent.prose_tag == "h1"
        context = (
            self._is_chrome(parent),
            parent.in_main,
            parent.article,
            parent.is_suspect,
            self.least_depth,
        )
        self.lines.append(Line(text, is_prose, is_link, is_title, *context))
        self.least_depth = self.stack[-1].depth
        if is_title:
            self.names_around_title = parent.chrome_names

    def _is_chrome(self, element: _Element) -> bool:
        """Check for boilerplate. In a header, only article or main headings and article lead paragraphs are content."""
        is_heading = element.prose_tag in HEADING_TAGS and (
            element.article or element.in_main
        )
        if (
            element.in_header
            and not is_heading
            and not (element.prose_tag == "p" and element.article)
        ):
            return True
        return element.in_chrome or element.chrome_names > self.tolerated_names


def _create_child_element(
    parent: _Element, tag: str, attributes: str, next_article: int
) -> _Element:
    attrs = (
        {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        if attributes
        else {}
    )
    # Ignore heading ids, which are generated from the text, and names in code blocks, which are for syntax highlighting.
    name_attrs = (
        ("class", "role")
        if tag in HEADING_TAGS
        else () if parent.prose_tag == "pre" else ("class", "id", "role")
    )
    names = (
        " ".join([attrs.get(attribute, "") for attribute in name_attrs]).split()
        if attrs
        else []
    )
    is_article = tag == "article" or attrs.get("itemprop") == "articlebody"
    is_main = tag == "main" or attrs.get("role") == "main"
    is_hidden = "hidden" in attrs or (
        "style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    )
    # Treat a nested article as a comment on the outer one.
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or is_hidden
        or (tag == "article" and parent.article > 0)
    )
    # A name with unrelated tokens, such as "share-price", is too ambiguous to exclude an article, its parts or its wrappers.
    hints = [
        tokens
        for tokens in map(_NAME_PART_PATTERN.findall, names)
        if _has_boilerplate_hint(tokens)
    ]
    has_strong_hint = tag == "form" or any(
        set(tokens) <= BOILERPLATE_NAMES | LAYOUT_NAMES for tokens in hints
    )
    is_content_root = is_main or is_article and not parent.article
    return _Element(
        tag,
        depth=parent.depth + (tag in CONTAINER_TAGS),
        prose_tag=tag if tag in PROSE_TAGS else parent.prose_tag,
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        in_chrome=parent.in_chrome or is_boilerplate,
        chrome_names=0 if is_main else parent.chrome_names + has_strong_hint,
        is_suspect=not is_content_root
        and (parent.is_suspect or bool(hints) and not has_strong_hint),
        in_header=parent.in_header
        or tag == "header"
        or not HEADER_NAMES.isdisjoint(names),
        in_main=parent.in_main or is_main,
        article=parent.article or next_article * is_article,
    )


def _has_boilerplate_hint(tokens: list[str]) -> bool:
    return not BOILERPLATE_NAMES.isdisjoint(tokens) and tokens[0] not in STATE_NAMES

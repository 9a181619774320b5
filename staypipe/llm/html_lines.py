"""Extract text lines from an HTML page, one per block, each with a role inferred from the markup."""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from enum import IntEnum


class LineRole(IntEnum):
    FURNITURE = 0
    """Boilerplate: marked up as a menu, footer, ad, form or similar; outside the main content; or only links."""
    UNDECLARED = 1
    TITLE = 2
    PROSE = 3
    """A paragraph, heading or similar inside an ``article`` element."""


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags by category.
_VOID_TAGS = _name_set("area base br col embed hr img input link meta source track wbr")
_RAW_TEXT_TAGS = _name_set("script style title textarea noscript iframe")
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _name_set(
    "p li dt dd blockquote pre td th caption figcaption"
)
_BOILERPLATE_TAGS = _name_set(
    "nav menu header footer aside form dialog select button label template svg"
)
_CONTAINER_TAGS = _name_set("""
    html body main article section div center address details summary fieldset figure hgroup hr
    nav menu header footer aside form dialog ul ol dl table thead tbody tfoot tr
""")
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = _name_set("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo
    sidebar complementary widget related share social ad ads advert advertisement sponsor sponsored promo
    cookie cookies consent notice popup modal newsletter subscribe comment comments reply replies
""")
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

# Each alternative also matches markup left unterminated at the end of the page, so it is never scanned twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<closes>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_RAW_END = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_WORD_CHARACTER = re.compile(r"\w")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Fraction of the text above which an ``article`` element is treated as the main content rather than a teaser.
_MIN_ARTICLE_TEXT_RATIO = 0.2

# Otherwise, the main content is the innermost element containing the title and this fraction of the remaining text.
_MIN_MAIN_CONTENT_RATIO = 0.6


@dataclass(eq=False, slots=True)
class _Element:
    """A node in a simplified DOM tree. Siblings with the same tag and attributes share one node."""

    name: str = ""
    parent: "_Element | None" = None
    in_furniture: bool = False
    in_article: bool = False
    in_prose: bool = False
    in_title: bool = False
    in_link: bool = False
    children: dict[tuple[str, str], "_Element"] = field(default_factory=dict)

    def child(self, name: str, attributes: str) -> "_Element":
        if (name, attributes) not in self.children:
            self.children[name, attributes] = _Element(
                name,
                self,
                # Some sites wrap the whole page in a form, or in a container named after its sidebar.
                in_furniture=name not in ("html", "body", "main")
                and (
                    self.in_furniture
                    or _is_boilerplate(name, attributes, self.in_article)
                ),
                in_article=self.in_article or name == "article",
                in_prose=self.in_prose or (self.in_article and name in _PROSE_TAGS),
                in_title=self.in_title or name == "h1",
                in_link=self.in_link or (name == "a" and "name=" not in attributes),
            )
        return self.children[name, attributes]

    def role(self, near_article: bool) -> LineRole:
        if self.in_furniture:
            return LineRole.FURNITURE
        if self.in_prose or self.in_title:
            return LineRole.PROSE if self.in_prose else LineRole.TITLE
        return (
            LineRole.UNDECLARED
            if near_article and not self.in_link
            else LineRole.FURNITURE
        )


# A text fragment and its enclosing element.
_TextFragment = tuple[str, _Element]


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    # Treat a nested article as a user comment.
    if name == "article" and in_article:
        return True
    attrs = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    # A heading's id is generated from its text, so it says nothing about its role in the layout.
    keys = ("class", "role") if name in _HEADING_TAGS else ("class", "role", "id")
    tokens = (
        token
        for key in keys
        for token in attrs.get(key, "").split()
        if not token.startswith(_STATE_PREFIXES)
    )
    matches = ({name} & _BOILERPLATE_TAGS) | _BOILERPLATE_KEYWORDS.intersection(
        re.findall("[a-z0-9]+", " ".join(tokens))
    )
    # A header inside an article contains its title, so it is not boilerplate.
    return bool(matches - {"header"} if in_article else matches)


def _tokenize_html(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield (preceding text, markup) pairs, then the trailing text. Skip raw text content such as scripts."""
    position = 0
    while markup := _MARKUP.search(page, position):
        yield page[position : markup.start()], markup
        position = markup.end()
        if (
            markup["name"]
            and not markup["closes"]
            and (end_pattern := _RAW_END.get(markup["name"].lower()))
        ):
            position = end_pattern.search(page, position).start()
    yield page[position:], None


class _OpenElementStack:
    """Stack of currently open elements that tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end("p")
        while self.innermost.name in _IMPLIED_END_TAGS.get(name, ()):
            self.end(self.innermost.name)
        if name not in _VOID_TAGS and not (
            attributes.endswith("/") and name not in _BLOCK_TAGS
        ):
            self._stack.append(self.innermost.child(name, attributes))
            self._open[name] += 1

    def end(self, name: str) -> None:
        remaining = self._open[name] - 1
        while self._open[name] > remaining >= 0:
            self._open[self._stack.pop().name] -= 1


def _blocks(page: str) -> Iterator[list[_TextFragment]]:
    """Yield the decoded text fragments between consecutive block boundaries."""
    fragments, stack = [], _OpenElementStack()
    for text, markup in _tokenize_html(page):
        name = (markup["name"] or "").lower() if markup else "html"
        if text or name == "br":
            decoded = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
            fragments.append((decoded + " " * (name == "br"), stack.innermost))
        if fragments and name in _BLOCK_TAGS:
            yield fragments
            fragments = []
        if markup and markup["closes"]:
            stack.end(name)
        elif markup and name:
            stack.start(name, markup["attributes"])


def _find_main_content(
    title: _Element, text_lengths: Counter[_Element]
) -> set[_Element]:
    """Return the elements of the smallest subtree that contains ``title`` and enough of the page's text."""
    subtree = set()
    length = 0
    ancestor = title
    threshold = _MIN_MAIN_CONTENT_RATIO * text_lengths.total()
    while ancestor and length <= threshold:
        queue = [ancestor]
        for element in queue:
            subtree.add(element)
            length += text_lengths[element]
            queue.extend(
                child for child in element.children.values() if child not in subtree
            )
        ancestor = ancestor.parent
    return subtree


def _build_article_predicate(
    blocks: list[list[_TextFragment]],
) -> Callable[[_Element], bool]:
    """Return a predicate that checks whether an element may contain article content."""
    content = [
        (text.strip(), element)
        for block in blocks
        for text, element in block
        if not element.in_furniture
    ]
    titles = [element for text, element in content if text and element.in_title]
    lengths = Counter()
    for text, element in content:
        lengths[element] += (
            0
            if element.in_title or element.role(near_article=True) is LineRole.FURNITURE
            else len(text)
        )
    article_length = sum(
        length for element, length in lengths.items() if element.in_article
    )
    if (
        any(title.in_article for title in titles)
        or article_length > _MIN_ARTICLE_TEXT_RATIO * lengths.total()
    ):
        return lambda element: element.in_article
    return (
        _find_main_content(titles[-1], lengths).__contains__
        if titles
        else lambda element: True
    )


def extract_text_lines(page: str) -> list[tuple[str, LineRole]]:
    """Return (text, role) for each non-empty block, in document order.

    Character references are decoded, and whitespace (including ``br``) is collapsed and trimmed. Inline boilerplate,
    such as a button, is removed from blocks that contain other content.
    """
    lines, blocks = [], list(_blocks(page))
    in_main_content = _build_article_predicate(blocks)
    for block in blocks:
        non_blank = [fragment for fragment in block if fragment[0].strip()]
        # Ignore punctuation-only fragments, so separators between menu links do not count as content.
        word_fragments = [
            fragment for fragment in non_blank if _WORD_CHARACTER.search(fragment[0])
        ] or non_blank
        if word_fragments:
            role = max(
                element.role(in_main_content(element)) for _, element in word_fragments
            )
            texts = (
                text
                for text, element in block
                if role is LineRole.FURNITURE or not element.in_furniture
            )
            lines.append((" ".join("".join(texts).split()), role))
    return lines

"""Split an HTML page into blocks of visible text, each annotated with its DOM context.

The parser tolerates malformed markup, including missing or unmatched end tags and truncated
pages. It runs in time linear in the page length, regardless of nesting depth.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by role.
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rb ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist label noscript object rp rt select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_ROOT_TAGS = {"html", "head", "body"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "option": {"option"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in a class, id or role. Layout keywords also appear on full-page wrappers, so a nested article overrides them.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising alert breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog disqus gdpr modal newsletter notice pager pagination popup
    promo recommended related replies reply share sharing signup social sponsor sponsored subscribe""".split()
)
_LAYOUT_KEYWORDS = set(
    "banner footer header masthead menu nav navbar navigation side sidebar toolbar widget".split()
)
_ARTICLE_KEYWORDS = set("article articlebody content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|iframe)(?=[\s>])[^>]*+(?:(?<=/)>|.*?(?:</(?P=raw)[^>]*+>?|\Z))
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class DomContext(NamedTuple):
    """The DOM position of a text node: its enclosing block element and the state inherited from its ancestors.

    ``region`` is ``page``, ``hinted`` (has article keywords), ``article``, ``layout`` or ``furniture`` (boilerplate).
    """

    tag: str = "body"
    parent: int = 0
    number: int = 0
    depth: int = 0
    region: str = "page"
    in_link: bool = False
    is_hidden: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A block of visible text. ``distance`` is the path length from the previous block in the block element tree."""

    text: str
    link_share: float
    place: DomContext
    distance: int


def split_blocks(page: str) -> list[Block]:
    """Return the page's blocks in document order, with character references decoded and whitespace collapsed."""
    blocks, fragments, link_chars = [], [], 0
    block_context = DomContext()
    prev_depth = 0
    min_depth = 0
    for text, context in _iter_visible_text(page):
        if text is not None:
            fragments.append(text)
            block_context = context
            link_chars = link_chars + context.in_link * len(text.strip())
            continue
        if block_text := " ".join("".join(fragments).split()):
            distance = prev_depth + block_context.depth - 2 * min_depth
            blocks.append(
                Block(
                    block_text,
                    min(1.0, link_chars / len(block_text)),
                    block_context,
                    distance,
                )
            )
            prev_depth = min_depth = block_context.depth
        fragments = []
        link_chars = 0
        min_depth = min(min_depth, context.depth)
    return blocks


def _iter_visible_text(page: str) -> Iterator[tuple[str | None, DomContext]]:
    """Yield each visible text fragment with its DOM context. A text of None marks a block boundary."""
    stack = [("", DomContext())]
    open_counts = Counter()
    offset = 0

    def close_tag(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = stack.pop()
            open_counts[closed_tag] -= 1

    for match in _MARKUP.finditer(page + "<!>"):
        prev_context = stack[-1][1]
        if match.start() > offset and not prev_context.is_hidden:
            yield _decode_char_refs(page[offset : match.start()]), prev_context
        offset, tag = match.end(), (match["name"] or "").lower()
        if not tag or tag in _ROOT_TAGS:
            continue
        if tag == "br":
            yield " ", prev_context
            continue

        if match["slash"]:
            if open_counts[tag]:
                close_tag(tag)
        elif tag not in _VOID_TAGS and not (
            match["attributes"].endswith("/") and tag != "a"
        ):
            if tag in _IMPLICITLY_CLOSED_BY.get(prev_context.tag, ()) or (
                prev_context.tag == "p" and tag not in _INLINE_TAGS | _HIDDEN_TAGS
            ):
                close_tag(prev_context.tag)
                yield None, stack[-1][1]
            stack.append(
                (
                    tag,
                    _build_child_context(
                        stack[-1][1], tag, match["attributes"], match.end()
                    ),
                )
            )
            open_counts[tag] += 1
        if tag not in _INLINE_TAGS or stack[-1][1][:5] != prev_context[:5]:
            yield None, stack[-1][1]
    yield None, DomContext()


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating long numeric ones first to stay within Python's int parsing limit."""
    return html.unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _build_child_context(
    parent: DomContext, tag: str, attribute_text: str, element_id: int
) -> DomContext:
    attributes = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(attribute_text.lower())
    }
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
    is_hidden = (
        parent.is_hidden
        or is_hidden
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )
    labels = " ".join(
        attributes[key]
        for key in ("class", "id", "role", "itemprop")
        if key in attributes
    )
    # Heading IDs just repeat the heading text, and classes inside <pre> are only for syntax highlighting.
    keywords = (
        set()
        if tag in HEADING_TAGS or parent.tag == "pre"
        else set(re.findall("[a-z]+", _STATE_CLASS.sub("", labels)))
    )
    block_fields = (
        parent[:4]
        if tag in _INLINE_TAGS
        else (tag, parent.number, element_id, parent.depth + 1)
    )
    in_link = (parent.in_link and tag in _INLINE_TAGS) or (
        tag == "a" and "href" in attributes
    )
    return DomContext(
        *block_fields,
        _classify_region(parent.region, tag, keywords),
        in_link,
        is_hidden,
    )


def _classify_region(parent_region: str, tag: str, keywords: set[str]) -> str:
    if tag == "main":
        return "article"
    if (
        parent_region == "furniture"
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
    ):
        return "furniture"
    if (
        tag == "article"
        or keywords & {"articlebody"}
        or (parent_region == "page" and keywords == {"main"})
    ):
        return "article"
    is_article_header = parent_region == "article" and (
        tag == "header" or keywords & _LAYOUT_KEYWORDS == {"header"}
    )
    if not is_article_header and (
        tag in ("header", "form") or keywords & _LAYOUT_KEYWORDS
    ):
        return "layout"
    return (
        "hinted"
        if parent_region == "page" and keywords & _ARTICLE_KEYWORDS
        else parent_region
    )

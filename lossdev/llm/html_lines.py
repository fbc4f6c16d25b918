"""Split an HTML page into text lines, one per block, and classify each from its markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Matches comments, non-text elements, tags and declarations. Unclosed markup extends to the end of the page.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Eight digits already exceed any code point, and Python refuses to parse integers with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML elements, grouped by their effect on text structure.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
CONTAINER_TAGS = set(
    "address article aside body center details dialog div dl fieldset figure footer form header hr main menu nav ol "
    "section summary table tr ul".split()
)
# Maps each start tag to the elements with optional end tags that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Elements, roles, and id or class keywords that mark boilerplate.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sidebar social sponsor sponsored subscribe".split()
)
# Class name prefixes that describe a wrapper's state, as in has-sidebar.
STATE_WORDS = {"category", "has", "no", "tag", "with"}


class TagContext(NamedTuple):
    tag: str = ""
    furniture: bool = False
    in_article: bool = False
    prose: bool = False
    link: bool = False
    code: bool = False


class Line(NamedTuple):
    """A text line. ``excluded`` is set if the markup identifies it as boilerplate, and ``certain`` if as main text."""

    text: str
    excluded: bool
    certain: bool


def _is_boilerplate(tag: str, attributes: dict[str, str], parent: TagContext) -> bool:
    """Check for boilerplate markers, ignoring prose element ids and names inside code (used for syntax highlighting)."""
    if tag in BOILERPLATE_TAGS and not (tag == "header" and parent.in_article):
        return True
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    marker_attributes = (
        ()
        if parent.code
        else ("class", "role") if tag in PROSE_TAGS else ("class", "id", "role")
    )
    words = (
        re.split("[-_]", name)
        for attribute in marker_attributes
        for name in attributes.get(attribute, "").split()
    )
    return any(
        parts[0] not in STATE_WORDS and not BOILERPLATE_WORDS.isdisjoint(parts)
        for parts in words
    )


def _enter_tag(parent: TagContext, tag: str, attribute_text: str) -> TagContext:
    attributes = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    is_main = (
        tag == "main"
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articlebody"
    )
    is_wrapper = is_main or tag in ("html", "body")
    is_boilerplate = not is_wrapper and (
        parent.furniture or _is_boilerplate(tag, attributes, parent)
    )
    is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
    is_prose = (
        (tag in PROSE_TAGS and "class" not in attributes or tag == "article")
        if is_block
        else parent.prose
    )
    in_article = parent.in_article or is_main or tag == "article"
    return TagContext(
        tag,
        is_boilerplate,
        in_article,
        is_prose,
        parent.link or tag == "a",
        parent.code or tag in ("code", "pre"),
    )


def extract_text_lines(page: str) -> list[Line]:
    """Return the page's blocks in order, with character references decoded and whitespace collapsed. Accepts any string.

    A line is ``excluded`` if it is marked as boilerplate, lies outside a marked article, or contains only links. It is
    ``certain`` if it is a plain paragraph, heading or item in a marked article.
    """
    stack, open_tags, has_article = [TagContext()], Counter(), False
    blocks: list[list[tuple[str, TagContext]]] = [[]]

    def append_text(text: str) -> None:
        if text:
            blocks[-1].append((html.unescape(text), stack[-1]))

    def close_tag(tag: str) -> None:
        remaining = open_tags[tag] - 1
        while open_tags[tag] > remaining >= 0:
            open_tags[stack.pop().tag] -= 1

    page, position = LONG_CHAR_REF_PATTERN.sub(r"&#\1", page), 0
    for markup in MARKUP_PATTERN.finditer(page):
        append_text(page[position : markup.start()])
        position, tag = markup.end(), (markup["tag"] or "").lower()
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            close_tag("p")
            blocks.append([])
        if tag == "br":
            append_text(" ")
        elif markup["closing"]:
            close_tag(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and not (tag == "svg" and markup["attributes"].endswith("/"))
        ):
            while stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                close_tag(stack[-1].tag)
            stack.append(_enter_tag(stack[-1], tag, markup["attributes"]))
            open_tags[tag] += 1
            has_article |= stack[-1].in_article and not stack[-1].furniture
    append_text(page[position:])
    lines = (_build_line(block, has_article) for block in blocks if block)
    return [line for line in lines if line.text]


def _build_line(block: list[tuple[str, TagContext]], has_article: bool) -> Line:
    content = [
        context
        for text, context in block
        if not context.furniture and not text.isspace()
    ]
    text = " ".join(
        "".join(
            text for text, context in block if not (content and context.furniture)
        ).split()
    )
    is_main_text = any(context.in_article and context.prose for context in content)
    outside_article = has_article and not any(context.in_article for context in content)
    return Line(
        text,
        not is_main_text
        and (outside_article or all(context.link for context in content)),
        is_main_text,
    )

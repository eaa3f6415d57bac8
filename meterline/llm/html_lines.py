"""Extract the text lines of a web page and label each one based on its markup."""

import math
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line labels derived from markup: unclassified, boilerplate and article body text.
UNMARKED, FURNITURE, PROSE = range(3)

# HTML tag categories: void, not rendered as text, inline, prose and boilerplate.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_PROSE_TAGS = set(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split()
)
_BOILERPLATE_TAGS = set("aside button dialog footer header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Classes with these prefixes describe an element's features or topic, not its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_TAG_START = re.compile("<[A-Za-z/!]")
_IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "p", "td", "th", "tr"}


class _Element(NamedTuple):
    """An open element and the flags it inherits from its ancestors.

    ``box`` is the ID of the nearest container: an element that is neither inline nor plain prose.
    """

    tag: str
    box: int
    article: bool
    furniture: bool
    form: bool
    unseen: bool
    link: bool


class _Line(NamedTuple):
    text: str
    within: _Element
    only_links: bool
    headline: bool


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[_Line] = []
        self._open = [_Element("", 0, False, False, False, False, False)]
        self._open_tags = Counter()
        self._count = 0
        # Maps each closed container's ID to the ID of the last element inside it.
        self.box_ends: dict[int, int] = {}
        self._pieces: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE_TAGS:
            self.end_line()
            open_tag = self._open[-1].tag
            if tag not in _VOID_TAGS and (
                open_tag == "p" or open_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(open_tag)
        if tag in _VOID_TAGS:
            return
        self._count += 1
        parent, attrs = self._open[-1], dict(attrs)
        attr_values = (
            " ".join(attrs.get(key) or "" for key in ("class", "id", "role"))
            if attrs
            else ""
        )
        is_article = tag in ("article", "main") or attrs.get("role") in (
            "article",
            "main",
        )
        is_boilerplate = _is_boilerplate(tag, attr_values, parent.article)
        is_hidden = "hidden" in attrs or "display:none" in (
            attrs.get("style") or ""
        ).replace(" ", "")
        is_plain = tag in _INLINE_TAGS or tag in _PROSE_TAGS and not attrs.get("class")
        element = _Element(
            tag,
            parent.box if is_plain else self._count,
            parent.article or is_article,
            parent.furniture and tag != "main" or is_boilerplate,
            # Some sites wrap the whole page in a form.
            parent.form and not is_article or tag == "form",
            parent.unseen
            or is_hidden
            or tag in _HIDDEN_TAGS
            or is_boilerplate
            and tag in _INLINE_TAGS,
            parent.link or tag == "a" and "href" in attrs,
        )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag not in _INLINE_TAGS:
            self.end_line()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.box != self._open[-1].box:
                self.box_ends[closed.box] = self._count

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))

    def end_line(self):
        if text_elements := [element for data, element in self._pieces if data.strip()]:
            text = " ".join("".join(data for data, _ in self._pieces).split())
            only_links = all(element.link for element in text_elements)
            self.lines.append(
                _Line(text, text_elements[0], only_links, self._open_tags["h1"] > 0)
            )
        self._pieces = []


def _is_boilerplate(tag: str, attr_values: str, in_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    indicators = {tag} & _BOILERPLATE_TAGS
    for value in attr_values.split():
        if not value.startswith(_MODIFIER_PREFIXES):
            words = re.findall("[A-Z]?[a-z]+|[A-Z]+", value)
            indicators |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    # A header inside an article contains its headline, so it is not boilerplate.
    return bool(indicators - {"header"} if in_article else indicators)


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """Return the visible text blocks in page order and a label for each.

    Character references are decoded and whitespace is collapsed. A line is boilerplate
    (``FURNITURE``) if its tags or class names indicate so, or if it is outside an identifiable
    article. The article is identified by its tag, or as the container with both the headline and
    the most text. Link-only lines are also boilerplate unless they are in a tagged article.
    ``PROSE`` labels the plain text in a tagged article's container with the most text.
    """
    parser = _LineParser()
    # Match browser behaviour: drop a truncated trailing tag and treat marked sections as comments.
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    parser.feed(html[: truncated_tag and truncated_tag.start()].replace("<![", "<! ["))
    parser.close()
    parser.end_line()

    def is_content(line: _Line) -> bool:
        return not (line.within.furniture or line.within.form)

    content_lines = list(filter(is_content, parser.lines))
    article_lines = [line for line in content_lines if line.within.article]
    chars_by_container = Counter()
    for line in article_lines or content_lines:
        chars_by_container[line.within.box] += len(line.text)
    body_id = max(chars_by_container, key=chars_by_container.get, default=None)
    has_headline = any(
        line.headline and line.within.box == body_id for line in content_lines
    )

    def is_outside_article(line: _Line) -> bool:
        if article_lines:
            return not line.within.article
        outside_body = (
            has_headline
            and not body_id <= line.within.box <= parser.box_ends.get(body_id, math.inf)
        )
        return outside_body or line.only_links and not line.headline

    def classify_line(line: _Line) -> int:
        if is_outside_article(line) or not is_content(line):
            return FURNITURE
        return PROSE if article_lines and line.within.box == body_id else UNMARKED

    return [line.text for line in parser.lines], [
        classify_line(line) for line in parser.lines
    ]

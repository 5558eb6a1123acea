"""Tokenize HTML into tags and text runs, each annotated with the context of its enclosing elements."""

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from typing import NamedTuple

LABEL_ATTRIBUTE = "data-content"

# HTML elements by their role in a page.
_NON_RENDERED_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas audio video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select textarea".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Open elements that a start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Keywords in a class, id or role that indicate menus, sidebars, notices, ads and comments.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
# Class names that describe a page's layout, topic or state rather than the element, such as 'has-sidebar'.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|no|without|layout|tag|category)[-_]|[-_](?:open|closed|enabled|disabled)$"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Context(NamedTuple):
    """Properties a token inherits from its enclosing elements."""

    block: str = "body"
    zone: str = (
        "plain"  # or 'link', 'furniture' (boilerplate), 'unseen' (hidden or not rendered)
    )
    landmark: int = 0  # 1 within the main part of the page, 2 within an article
    labelled: bool = False


class Token(NamedTuple):
    """A tag or the text between two tags. Non-block tags other than a, br and img are normalized to 'inline'."""

    tag: str | None
    text: str
    context: Context

    @property
    def ends_block(self) -> bool:
        """Whether this token is a boundary between text blocks."""
        return self.tag in _BLOCK_TAGS


def tokenize(html: str) -> list[Token]:
    """Return the visible tokens of a page, with character references decoded. Malformed markup is tolerated.

    Some sites wrap the whole page in a form. If a form contains an article or the page's headline,
    the page is parsed again with that form treated as a plain block.
    """
    tokenizer = _Tokenizer(html)
    return (
        _Tokenizer(html, tokenizer.wrapping_forms)
        if tokenizer.wrapping_forms
        else tokenizer
    ).tokens


class _Tokenizer(HTMLParser):
    def __init__(self, html: str, plain_forms: Container[int] = ()) -> None:
        super().__init__()
        self.tokens: list[Token] = []
        self.wrapping_forms: set[int] = set()
        self._plain_forms = plain_forms
        self._form_no = 0
        self._open: list[tuple[str, Context]] = [("", Context())]
        self._open_count: Counter[str] = Counter()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _BLOCK_TAGS and (block := self._open[-1][1].block) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(block)
        parent = self._open[-1][1]
        child = _build_child_context(
            self._acts_as(tag, parent),
            {name: value or "" for name, value in attrs},
            parent,
        )
        self._add_tag(tag, child, parent)
        if tag not in _VOID_TAGS:
            self._open.append((tag, child))
            self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_count[tag]:
            closed_tag, child = self._open.pop()
            self._open_count[closed_tag] -= 1
            if closed_tag == tag or closed_tag in _BLOCK_TAGS:
                self._add_tag(closed_tag, child, self._open[-1][1])
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if (context := self._open[-1][1]).zone != "unseen":
            self.tokens.append(Token(None, data, context))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; some versions of the base class raise on it."""
        return self.parse_bogus_comment(i, report)

    def _acts_as(self, tag: str, parent: Context) -> str:
        """Return the effective tag name, numbering outermost forms and recording those that wrap page content."""
        if self._open_count["form"]:
            if tag in ("article", "h1") and parent.landmark < 2:
                self.wrapping_forms.add(self._form_no)
        elif tag == "form":
            self._form_no += 1
            if self._form_no in self._plain_forms:
                return "div"
        return tag

    def _add_tag(self, tag: str, child: Context, parent: Context) -> None:
        if child.zone != "unseen":
            name = tag if tag in _BLOCK_TAGS or tag in ("a", "br", "img") else "inline"
            context = Context(child.block, child.zone, parent.landmark, parent.labelled)
            self.tokens.append(Token(name, " " if tag == "br" else "", context))


def _build_child_context(
    tag: str, attributes: dict[str, str], parent: Context
) -> Context:
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    if parent.zone == "unseen" or tag in _NON_RENDERED_TAGS or _is_hidden(attributes):
        zone = "unseen"
    elif is_main or tag in ("html", "body"):
        zone = "plain"
    elif parent.zone == "furniture" or _is_boilerplate(
        tag, attributes, in_article=parent.landmark == 2
    ):
        zone = "furniture"
    else:
        zone = "link" if tag == "a" else parent.zone
    landmark = max(parent.landmark, 2 * is_article, is_main)
    labelled = parent.labelled or LABEL_ATTRIBUTE in attributes
    return Context(
        tag if tag in _BLOCK_TAGS else parent.block, zone, landmark, labelled
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether the tag, class, id or role marks the element as boilerplate.

    A header inside an article is exempt because it holds the headline.
    """
    hints = {tag} & _BOILERPLATE_TAGS
    for attribute in attributes.keys() & {"class", "id", "role"}:
        for name in attributes[attribute].lower().split():
            if not _MODIFIER_CLASS_PATTERN.search(name):
                hints |= _BOILERPLATE_KEYWORDS.intersection(re.findall("[a-z]+", name))
    return bool(hints - {"header"} if in_article else hints)

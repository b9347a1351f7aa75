"""Tokenize HTML, including malformed markup, into a balanced stream of block tags and text tokens."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_TOKEN, END_TOKEN = "#", "/"

# Label suffix for elements whose tag, class, id or role identifies them as boilerplate.
BOILERPLATE_MARKER = "!"

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)

# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Deeper elements still separate blocks, but only boilerplate and landmark elements emit tokens.
_MAX_DEPTH = 60
_LANDMARK_TAGS = ("article", "h1", "main")

# Maximum token nesting depth, which bounds all recursion over a page. A deeper element splits its
# parent and is emitted as a sibling, so its label is preserved.
_MAX_TOKEN_DEPTH = 80

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1[^>]*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|[!?][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none"""
)

# Python rejects integer strings with thousands of digits; a valid code point has at most seven.
_PADDED_NUMBER, _HUGE_NUMBER = re.compile("&#0+(?=[0-9])"), re.compile("&#[0-9]{8,};?")


@dataclass
class Page:
    """A tokenized page: start labels, ``END_TOKEN`` and ``TEXT_TOKEN`` in document order.

    For each text token, ``texts`` has the consecutive blocks within one element, one per line, and
    ``linked`` has the number of characters inside links.
    """

    tokens: list[str] = field(default_factory=list)
    texts: list[list[str]] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


def read_page(source: str) -> Page:
    """Parse HTML, flattening inline tags and dropping scripts, styles and hidden elements."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(source):
        if markup.start() > position:
            parser.add_text(source[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(source[position:])
    return parser.finish()


class _PageParser:
    """HTML parser that repairs nesting like a browser, adding implied end tags and ignoring unmatched ones."""

    def __init__(self):
        self._page = Page()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._stack: list[str] = []
        self._labelled: list[tuple[int, str]] = []
        self._open_tags = Counter()
        self._hidden_from: int | None = None

    def add_text(self, text: str) -> None:
        if self._hidden_from is None:
            if "&" in text:
                text = html.unescape(
                    _HUGE_NUMBER.sub("\ufffd", _PADDED_NUMBER.sub("&#", text))
                )
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._stack and self._stack[-1] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop()
        elif tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return

        if self._hidden_from is not None:
            self._push(tag)
        elif tag in _NON_CONTENT_TAGS or _is_hidden(attributes):
            self._hidden_from = len(self._stack)
            self._push(tag)
        elif tag in _BLOCK_TAGS:
            label = _build_label(tag, attributes)
            if (
                len(self._stack) < _MAX_DEPTH
                or tag in _LANDMARK_TAGS
                or label.endswith(BOILERPLATE_MARKER)
            ):
                self._start_label(label)
            self._push(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def finish(self) -> Page:
        self._end_block()
        while self._stack:
            self._pop()
        return self._page

    def _push(self, tag: str) -> None:
        self._stack.append(tag)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._stack.pop()
        self._open_tags[tag] -= 1
        if self._hidden_from is None:
            self._end_block()
            if self._labelled and self._labelled[-1][0] == len(self._stack):
                self._end_label()
        elif self._hidden_from == len(self._stack):
            self._hidden_from = None
        return tag

    def _start_label(self, label: str) -> None:
        if len(self._labelled) >= _MAX_TOKEN_DEPTH:
            self._page.tokens.append(END_TOKEN)
        self._page.tokens.append(label)
        self._labelled.append((len(self._stack), label))

    def _end_label(self) -> None:
        self._labelled.pop()
        self._page.tokens.append(END_TOKEN)
        if len(self._labelled) >= _MAX_TOKEN_DEPTH:
            self._page.tokens.append(self._labelled[-1][1])

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if block := " ".join("".join(self._pieces).split()):
            if self._page.tokens[-1:] != [TEXT_TOKEN]:
                self._page.tokens.append(TEXT_TOKEN)
                self._page.texts.append([])
                self._page.linked.append(0)
            self._page.texts[-1].append(block)
            self._page.linked[-1] += min(self._linked, len(block))
        self._pieces, self._linked = [], 0


def _is_hidden(attributes: str) -> bool:
    return ("hidden" in attributes or "none" in attributes) and bool(
        _HIDDEN.search(attributes)
    )


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and the words of its first class, id or role name.

    Digits and later names are omitted because they vary between pages. Names on headings and
    ``body`` are ignored because they describe the topic rather than the element's role.
    """
    names = ""
    if attributes and tag != "body" and not tag[-1].isdigit():
        names = " ".join(
            "".join(value) for value in _NAME_ATTRIBUTES.findall(attributes)
        )
    words = [
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    ]
    is_boilerplate = tag in _BOILERPLATE_TAGS or any(
        map(_BOILERPLATE_NAMES.intersection, words)
    )
    return (
        ".".join([tag, *(words[0][:4] if words else ())])
        + BOILERPLATE_MARKER * is_boilerplate
    )

"""Parse possibly malformed HTML into a well-nested sequence of tokens.

A token's key is a hash of its block element path and, for text blocks, of the text itself. Equal
keys on two pages therefore identify the same content at the same DOM path.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import xxhash

# Token kinds. A leaf is an element that contains text, such as a paragraph, and has no end token.
OPEN, CLOSE, LEAF, TEXT = range(4)

# Token bit flags derived from the markup. FURNITURE marks boilerplate.
FURNITURE, IN_ARTICLE, ARTICLE, MAIN, REGION, UNNAMED, HEADLINE = (
    1 << n for n in range(7)
)
# _SURE marks definite boilerplate. An element matched only by keyword may still wrap the article.
_SURE, _IN_LINK = 1 << 7, 1 << 8
_INHERITED_FLAGS = FURNITURE | IN_ARTICLE | _SURE | _IN_LINK
_TAG_FLAGS = {
    "a": _IN_LINK,
    "article": ARTICLE | IN_ARTICLE,
    "h1": HEADLINE,
    "main": MAIN | IN_ARTICLE,
}

_REGION_TAGS = frozenset("article center div main section td".split())
_CONTAINER_TAGS = _REGION_TAGS | frozenset(
    "aside blockquote details dialog dl fieldset figure footer form header hgroup menu nav ol "
    "table tbody tfoot thead tr ul".split()
)
_PARAGRAPH_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_LEAF_TAGS = _PARAGRAPH_TAGS | frozenset(
    "address caption dd dt figcaption li pre summary th".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

# Boilerplate elements, and keywords in a tag, class, id or role that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer form menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sharing sidebar "
    "sponsor sponsored subscribe".split()
)
_HEADER_NAMES = frozenset(("header", "masthead", "site-header"))

_MARKUP = re.compile(
    r"<(?:(script|style|title|textarea|noscript|iframe)(?![\w-])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"(?:has|no|with)[-_]\S+|[A-Za-z][a-z]*")
_DIGITS = re.compile(r"[0-9]+")
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    kind: int
    key: int
    flags: int
    text: str = ""


@dataclass(slots=True)
class _Element:
    name: str
    key: int
    flags: int


def tokenize(page: str) -> list[Token]:
    """Tokenize an HTML page, wrapping the result in root OPEN and CLOSE tokens.

    Scripts, styles and comments are dropped. Missing end tags are inferred and unmatched ones are
    ignored. Within a text block, character references are decoded and whitespace is collapsed.
    A single ``<br>`` counts as whitespace, and two in a row end the block.
    """
    tokenizer = _HtmlTokenizer()
    parts = _MARKUP.split(page.removeprefix("\ufeff"))
    tokenizer.add_text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end_tag:
            tokenizer.end(tag.lower())
        elif tag:
            tokenizer.start(tag.lower(), attributes)
        if text:
            tokenizer.add_text(text)
    return tokenizer.finish()


def _hash_path(label: str, parent_key: int) -> int:
    # Leave two bits of headroom so callers can add an occurrence index to the key.
    return xxhash.xxh3_64_intdigest(label.encode(), parent_key) >> 2


class _HtmlTokenizer:
    def __init__(self) -> None:
        self._open = [_Element("", 0, REGION)]
        self._open_names = Counter()
        self._tokens = [Token(OPEN, 0, REGION)]
        self._parts: list[str] = []
        self._blocks = [self._open[0]]
        self._is_all_links = True
        self._follows_break = False

    def add_text(self, text: str) -> None:
        flags = self._open[-1].flags
        if flags & FURNITURE and not self._blocks[-1].flags & FURNITURE:
            return
        if "&" in text:
            text = html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        self._parts.append(text)
        if text and not text.isspace():
            self._follows_break = False
            self._is_all_links &= bool(flags & _IN_LINK)

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _LEAF_TAGS
        if tag == "br" and not self._follows_break:
            self._parts.append(" ")
            self._follows_break = True
        elif tag in ("br", "hr"):
            self._end_text()
        elif is_block:
            self._start_block(tag, attributes)
        elif tag not in _NO_CONTENT_TAGS and not (
            attributes.endswith("/") and tag != "a"
        ):
            _, flags = _classify_element(tag, attributes, self._open[-1].flags)
            self._push(_Element(tag, 0, flags))

    def end(self, tag: str) -> None:
        if self._open_names[tag] and (tag in _CONTAINER_TAGS or tag in _LEAF_TAGS):
            while self._pop().name != tag:
                pass
        elif self._open_names[tag]:
            while self._open[-1] is not self._blocks[-1] and self._pop().name != tag:
                pass
        elif tag == "p":
            self._end_text()

    def finish(self) -> list[Token]:
        while len(self._open) > 1:
            self._pop()
        self._end_text()
        return [*self._tokens, Token(CLOSE, _hash_path("/", 0), REGION)]

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        while self._blocks[-1].name in _PARAGRAPH_TAGS or self._blocks[
            -1
        ].name in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        if tag in ("h1", "main") and not self._open[-1].flags & _SURE:
            for ancestor in takewhile(
                lambda element: element.flags & FURNITURE, reversed(self._open)
            ):
                ancestor.flags &= ~FURNITURE
        label, flags = _classify_element(tag, attributes, self._open[-1].flags)
        block = _Element(tag, _hash_path(label, self._blocks[-1].key), flags)
        self._push(block)
        self._blocks.append(block)
        self._emit(OPEN if tag in _CONTAINER_TAGS else LEAF, block.key, flags)

    def _emit(self, kind: int, key: int, flags: int, text: str = "") -> None:
        self._tokens.append(Token(kind, key, flags & ~(_SURE | _IN_LINK), text))

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_names[element.name] += 1

    def _pop(self) -> _Element:
        element = self._open.pop()
        self._open_names[element.name] -= 1
        if element is self._blocks[-1]:
            self._end_text()
            self._blocks.pop()
            if element.name in _CONTAINER_TAGS:
                self._emit(CLOSE, _hash_path("/", element.key), element.flags)
        return element

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._blocks[-1]
            # Treat link-only text as a navigation menu, unless it is a paragraph or a heading.
            is_menu = self._is_all_links and block.name not in _PARAGRAPH_TAGS
            self._emit(
                TEXT,
                _hash_path(f">{text}", block.key),
                block.flags | FURNITURE * is_menu,
                text,
            )
        self._parts, self._is_all_links = [], True


def _classify_element(tag: str, attributes: str, parent_flags: int) -> tuple[str, int]:
    """Return an element's path label and flags."""
    flags, names, words = parent_flags & _INHERITED_FLAGS, [], {tag}
    if attributes:
        attr_values = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            [attr_values.get(key, "") for key in ("class", "id", "role")]
        ).split()
        words.update(
            word.lower() for name in names for word in _NAME_WORD.findall(name)
        )
        if "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", ""):
            flags |= FURNITURE | _SURE
    is_page_header = not flags & IN_ARTICLE and not _HEADER_NAMES.isdisjoint(
        [tag, *names]
    )
    if tag in _BOILERPLATE_TAGS or is_page_header:
        flags |= FURNITURE | _SURE
    if not words.isdisjoint(_BOILERPLATE_WORDS):
        flags |= FURNITURE
    if tag in _REGION_TAGS:
        flags |= REGION | (UNNAMED if not names and tag in ("div", "td") else 0)
    flags |= _TAG_FLAGS.get(tag, 0)
    return f"{tag}.{_DIGITS.sub('', names[0])}" if names else tag, flags

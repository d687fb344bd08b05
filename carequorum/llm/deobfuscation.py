"""Normalise common PII obfuscations while tracking character offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

Edit = tuple[int, int, str]

# Cyrillic and Greek letters, dashes and full stops that are homoglyphs of ASCII characters.
_LOOKALIKES = {
    **dict(zip("аеіјорсѕухԁһ", "aeijopcsyxdh")),
    **dict(zip("АВЕІЈКМНОРСЅТХ", "ABEIJKMHOPCSTX")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("。｡", "."),
}
# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# In spoken numbers, "oh" means 0, and "double" and "triple" repeat the next digit.
_DIGITS["oh"] = "0"
_REPEAT_COUNTS = {"double ": 2, "triple ": 3}
_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|point|punto)"
# Common top-level domains, excluding those that are everyday English words.
_TOP_LEVEL_DOMAIN = (
    "(?:com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|es|ch|nl|ca|au|ru|br|mx|jp|cn)"
)
_FILE_EXTENSION = "(?:css|csv|doc|exe|html|jpg|js|json|md|pdf|php|png|py|txt|xml|zip)"
_OPEN, _CLOSE = r" ?[(\[{<_] ?", r" ?[)\]}>_] ?"
# "@", "." and "+" as HTML character references and as URL escapes.
_ESCAPED_AT = "&#0{0,4}64;|&#x0{0,4}40;|&commat;|%40"
_ESCAPED_DOT = "&#0{0,4}46;|&#x0{0,4}2e;|&period;|%2e"
_ESCAPED_PLUS = "&#0{0,4}43;|&#x0{0,4}2b;|&plus;|%2b"

# The soft hyphen, zero-width spaces and joiners, direction marks and the byte order mark.
_INVISIBLE = re.compile(r"[\xad\u200b-\u200f\u2060\ufeff]+")
_DIGIT_NAME_ALTERNATION = f"(?:{'|'.join(_DIGITS)})"
_OBFUSCATED_DOT = rf"(?:{_OPEN}(?:{_DOT}|\.){_CLOSE}| {_DOT} |-{_DOT}-)"
_NUMERAL = (
    rf"\b(?:(?:{'|'.join(_REPEAT_COUNTS)})?{_DIGIT_NAME_ALTERNATION}|[0-9]{{1,4}})\b"
)
_NUMERAL_SEPARATOR = rf"(?:[ ,().-]{{1,3}}|{_OBFUSCATED_DOT})"
_DIGIT_NAME = re.compile(rf"\b{_DIGIT_NAME_ALTERNATION}\b")
_NUMERAL_AFTER = re.compile(_NUMERAL_SEPARATOR + _NUMERAL)
_NUMERAL_BEFORE = re.compile(rf"{_NUMERAL}{_NUMERAL_SEPARATOR}\Z")
_OBFUSCATED_SYMBOL = re.compile(
    rf"(?P<at>{_OPEN}(?:{_AT}|@){_CLOSE}| @ (?=[a-z])|{_ESCAPED_AT}"
    # A bare "at" is an ordinary word unless an obfuscated domain with a common TLD follows.
    rf"|(?: {_AT} |-{_AT}-)(?=(?>[a-z0-9.-]{{1,253}}?{_OBFUSCATED_DOT}){{1,9}}{_TOP_LEVEL_DOMAIN}\b))"
    rf"|(?P<dot>{_OBFUSCATED_DOT}| \. (?={_TOP_LEVEL_DOMAIN}\b)|{_ESCAPED_DOT})"
    rf"|(?P<plus>(?:\bplus |{_ESCAPED_PLUS})(?=[0-9]))"
)
_SYMBOLS_BY_NAME = {"at": "@", "dot": ".", "plus": "+"}
_CONTEXT_CHARS = 24
# Before a plain domain, a bare "at" means "@" only after a local part like jo.bloggs, jo_b or bloggs84.
_BARE_AT = re.compile(
    rf" {_AT} (?=(?:[a-z0-9-]{{1,63}}\.){{1,9}}{_TOP_LEVEL_DOMAIN}\b(?!/))"
)
_MAILBOX = re.compile(
    r"(?<![\w./@-])[a-z]+"
    rf"(?:[._](?!{_TOP_LEVEL_DOMAIN}\Z|{_FILE_EXTENSION}\Z)[a-z]+[0-9]*|[a-z]{{3}}[0-9]{{2,}})\Z"
)
_SPACED_DOMAIN = re.compile(r" @(?: [a-z0-9-])++(?: \.(?: [a-z0-9-]\b){2,}+)++")
_SPACED_MAILBOX = re.compile(r"(?<![\w'’])[a-z0-9](?: [a-z0-9._+-])*+\Z")
_MAX_MAILBOX_LENGTH = 64


def _build_homoglyph_map() -> dict[int, str]:
    """Map homoglyphs to ASCII, including full-width, styled and circled forms and non-Latin digits."""
    table = str.maketrans(_LOOKALIKES)
    for char in map(chr, range(0x80, 0x20000)):
        normalised = str(unicodedata.decimal(char, unicodedata.normalize("NFKC", char)))
        if len(normalised) == 1 and normalised.isascii():
            table[ord(char)] = normalised
    return table


_HOMOGLYPHS = _build_homoglyph_map()
_NON_LATIN = re.compile(r"[^\x00-\x7fÀ-ž]")

# Only text that matches this pattern can contain a digit or "@" after normalisation.
PII_PREFILTER_PATTERN = (
    f"[0-9@İ]|{_NON_LATIN.pattern}|(?i:(?:{_DIGIT_NAME_ALTERNATION}{_NUMERAL_SEPARATOR}|{'|'.join(_REPEAT_COUNTS)}){_DIGIT_NAME_ALTERNATION}"
    f"|{_OPEN}{_AT}| {_AT} [a-z0-9-]+[.][a-z0-9-]|{_ESCAPED_AT}|{_OBFUSCATED_DOT})"
)


class NormalisedText:
    """Text normalised by a chain of transducers, each recording an offset alignment to its input."""

    def __init__(self, source: str):
        self.text = source
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        if not source.isascii() and _NON_LATIN.search(source):
            self.text = source.translate(_HOMOGLYPHS)
            self._rewrite(
                (*match.span(), "") for match in _INVISIBLE.finditer(self.text)
            )
        lowered = _lower_preserving_length(self.text)
        for transducer in (
            _collapse_spaced_emails,
            _replace_spelled_digits,
            _replace_bare_ats,
        ):
            if self._rewrite(transducer(lowered)):
                lowered = _lower_preserving_length(self.text)
        self._rewrite(
            (*match.span(), _SYMBOLS_BY_NAME[match.lastgroup])
            for match in _OBFUSCATED_SYMBOL.finditer(lowered)
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span ``text[start:end]`` back to offsets in the source text."""
        for alignment in reversed(self._alignments):
            start = _get_source_span(alignment, start)[0]
            end = _get_source_span(alignment, end - 1)[1]
        return start, end

    def _rewrite(self, edits: Iterable[Edit]) -> bool:
        parts = []
        alignment = []
        input_pos = 0
        output_pos = 0
        for start, end, replacement in edits:
            output_pos += start - input_pos
            alignment.append((output_pos, output_pos + len(replacement), start, end))
            parts += [self.text[input_pos:start], replacement]
            input_pos = end
            output_pos = output_pos + len(replacement)
        if alignment:
            self.text = "".join([*parts, self.text[input_pos:]])
            self._alignments.append(alignment)
        return bool(alignment)


def _get_source_span(
    alignment: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    num_preceding = bisect_right(alignment, position, key=lambda edit: edit[0])
    _, output_end, start, end = (
        alignment[num_preceding - 1] if num_preceding else (0, 0, 0, 0)
    )
    if position < output_end:
        return start, end
    return end + position - output_end, end + position - output_end + 1


def _lower_preserving_length(text: str) -> str:
    # The dotted capital I is the only character that gets longer when lowercased.
    return text.replace("İ", "I").lower()


def _collapse_spaced_emails(text: str) -> Iterator[Edit]:
    """Yield edits that remove the spaces from email addresses written letter by letter."""
    last_end = 0
    for domain in _SPACED_DOMAIN.finditer(text):
        search_start = max(last_end, domain.start() - 2 * _MAX_MAILBOX_LENGTH)
        if mailbox := _SPACED_MAILBOX.search(text, search_start, domain.start()):
            last_end = domain.end()
            yield from (
                (pos, pos + 1, "") for pos in range(mailbox.start() + 1, last_end, 2)
            )


def _replace_bare_ats(text: str) -> Iterator[Edit]:
    for match in _BARE_AT.finditer(text):
        if _MAILBOX.search(
            text, max(0, match.start() - _MAX_MAILBOX_LENGTH), match.start()
        ):
            yield *match.span(), "@"


def _replace_spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert digit words next to another numeral, merging runs into one number."""
    last_end = None
    for match in _DIGIT_NAME.finditer(text):
        start, end = match.span()
        repeat_prefix = next(
            (word for word in _REPEAT_COUNTS if text.endswith(word, 0, start)), ""
        )
        start -= len(repeat_prefix)
        if (
            last_end is not None
            and start - last_end <= 2
            and text[last_end:start] in ", -"
        ):
            start = last_end
        elif not _NUMERAL_AFTER.match(text, end):
            prev_numeral = _NUMERAL_BEFORE.search(
                text, max(0, start - _CONTEXT_CHARS), start
            )
            # After a number in digits, a lone "un" is the French article and "oh" an exclamation.
            if not prev_numeral or (
                match.group() in ("un", "oh") and prev_numeral.group()[0].isdigit()
            ):
                continue
        last_end = end
        yield start, end, _DIGITS[match.group()] * _REPEAT_COUNTS.get(repeat_prefix, 1)

"""Personal data in texts, also where it is disguised, with positions in the original text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, each above the letter it stands for.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХасеіјорѕхуΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABEKMHOPCTXaceijopsxyABEZHIKMNOPTYXo",
)
# The digits 0 to 9 as words, in English, German, French and Spanish.
DIGIT_WORDS = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
DIGIT_OF_WORD = {word: str(i) for words in DIGIT_WORDS for i, word in enumerate(words.split())}
DIGIT_WORD = "(?:" + "|".join(sorted(DIGIT_OF_WORD, key=len, reverse=True)) + ")"
AT, DOT = r"(?: at | ?[(\[{<] ?(?:at|@) ?[)\]}>] ?)", r"(?: dot | ?[(\[{<] ?(?:dot|\.) ?[)\]}>] ?)"
DISGUISED_DOMAIN = re.compile(rf"[a-z0-9-]++(?:(?:{DOT}|\.)([a-z0-9-]++))+")
DISGUISED_EMAIL = re.compile(rf"({AT}|@)(?={DISGUISED_DOMAIN.pattern})")
ANOTHER_EMAIL = re.compile(rf"[a-z0-9._%+-]*+{DISGUISED_EMAIL.pattern}")
# What prose has around the word "at": top-level domains that are no English words make an address likelier, these words
# before it make a place on the web likelier.
DOMAIN_ENDINGS = frozenset("com org net edu gov info biz io de fr es uk eu ch nl pl se ru jp cn br ca au".split())
PLACE_BEFORE = re.compile(
    r"\b(?:and|or|but|now|look|looks|looked|looking|visit|found|find|see|read|more|available|hosted|online|us|it|them|is|are|was|were|page|site"
    r"|live|listed|posted|details|info|here|download|work|works|worked|working|arrive|arrived|start|starts|stay|shop)\Z"
)
DISGUISED_DOT = re.compile(DOT)
DOT_BEFORE = re.compile(rf"(?:{DOT})\Z")
LONGEST_DOT = len(" ( dot ) ")
DOT_IN_NUMBER = re.compile(rf"(?<=[0-9])(?:{DOT})(?=[0-9])")
# Digits in words, also with dots in between, and the parts of such a run.
SPELLED = re.compile(rf"\b{DIGIT_WORD}(?:(?:{DOT}|[ ,.-]+){DIGIT_WORD})*\b")
SPELLED_PART = re.compile(rf"({DIGIT_WORD})(?:({DOT}|\.(?![ ,.-]))|[ ,.-]+)?")
PLUS_BEFORE = re.compile(r"\bplus[ -]+\Z")
NUMBER_BEFORE = re.compile(rf"[0-9+](?:({DOT})|[ ().-]*)\Z")
NUMBER_AFTER = re.compile(rf"(?:({DOT})|[ ().-]+)[0-9]")
SPELLED_NUMBER = re.compile(rf"(?:[0-9]+|{DIGIT_WORD})(?:(?:{DOT}|\.)(?:[0-9]+|{DIGIT_WORD}))+")
OCTETS = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){0,3}")


class _ToAscii(dict):
    """Maps a character to the one ASCII character it is a variant of (full-width, styled, other digits), or itself."""

    def __missing__(self, point: int) -> int:
        character = chr(point)
        plain = unicodedata.normalize("NFKC", character)
        digit = unicodedata.decimal(character, None)
        self[point] = ord(plain) if len(plain) == 1 and plain.isascii() else 48 + digit if digit is not None else point
        return self[point]


TO_ASCII = _ToAscii(LOOKALIKES)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the card-number check digit of those before it."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Emails, IPv4 addresses, card and phone numbers written plainly: (kind, start, end), leftmost first by kind."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def lower_plain(text: str) -> str:
    """The text in lower-case ASCII where it has such variants, character by character."""
    plain = text if text.isascii() else text.translate(TO_ASCII)
    lowered = plain.lower()
    return lowered if len(lowered) == len(plain) else "".join(c.lower() if len(c.lower()) == 1 else c for c in plain)


def is_prose(text: str, lowered: str, at: re.Match, domain: re.Match) -> bool:
    """Whether a plain " at " before something like a domain is more likely a word of its own.

    Prose has "at 3.50", "me at jane.doe@example.com", "look at www.example.com", and sentences without a blank between
    them: "at him.He". Where the dots are disguised too, only numbers and other addresses speak against an address.
    """
    if domain[1][0].isdigit() or SPELLED_NUMBER.fullmatch(domain[0]) or ANOTHER_EMAIL.match(lowered, domain.end()):
        return True
    if DISGUISED_DOT.search(domain[0]):
        return False
    labels = text[domain.start() : domain.end()].split(".")
    return (
        domain[0].startswith("www.")
        or labels[-1].lower() not in DOMAIN_ENDINGS
        or labels[-1].istitle()
        or bool(PLACE_BEFORE.search(lowered, max(0, at.start() - 12), at.start()))
    )


def disguised_signs(text: str, lowered: str) -> Iterator[tuple[int, int, str]]:
    """Source ranges that stand for an "@" or a dot, in addresses and between digits."""
    for m in DISGUISED_EMAIL.finditer(lowered):
        domain = DISGUISED_DOMAIN.match(lowered, m.end())
        if m[1] == " at " and is_prose(text, lowered, m, domain):
            continue
        yield *m.span(1), "@"
        yield from ((*d.span(), ".") for d in DISGUISED_DOT.finditer(lowered, m.end(), domain.end()))
        start = m.start(1)
        while start:
            end = start
            while start and lowered[start - 1] in LOCAL_PART:
                start -= 1
            dot = DOT_BEFORE.search(lowered, max(0, start - LONGEST_DOT), start) if start < end else None
            if not dot or not dot.start() or lowered[dot.start() - 1] not in LOCAL_PART:
                break
            yield *dot.span(), "."
            start = dot.start()
    yield from ((*m.span(), ".") for m in DOT_IN_NUMBER.finditer(lowered))


def spelled_digits(lowered: str) -> Iterator[tuple[int, int, str]]:
    """Source ranges that stand for a digit, a plus or a dot, where digits in words follow each other or other digits."""
    for run in SPELLED.finditer(lowered):
        start, end = run.span()
        plus = PLUS_BEFORE.search(lowered, max(0, start - 8), start)
        before = NUMBER_BEFORE.search(lowered, max(0, start - LONGEST_DOT - 1), start)
        after = NUMBER_AFTER.match(lowered, end)
        parts = list(SPELLED_PART.finditer(lowered, start, end))
        if len(parts) == 1 and not (plus or before or after):
            continue
        if plus:
            yield *plus.span(), "+"
        yield from ((*m.span(1), ".") for m in (before, after) if m and m[1])
        dotted = OCTETS.fullmatch("".join(DIGIT_OF_WORD[m[1]] + "." * bool(m[2]) for m in parts))
        for m in parts:
            dot = m[2] and (dotted or m[2] != ".")
            yield m.start(), m.end(1) if dot else m.end(), DIGIT_OF_WORD[m[1]]
            if dot:
                yield *m.span(2), "."


class PlainView:
    """A text with some source ranges replaced by one character each, and where each of its characters came from."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        plain = text if text.isascii() else text.translate(TO_ASCII)
        parts, self.starts, self.sources, done, length = [], [0], [0], 0, 0
        for start, end, character in sorted(edits):
            if start < done:
                continue
            parts += [plain[done:start], character]
            length += start - done
            self.starts += [length, length + 1]
            self.sources += [start, end]
            length, done = length + 1, end
        self.text = "".join([*parts, plain[done:]]) if parts else plain

    def source_range(self, start: int, end: int) -> tuple[int, int]:
        """The source characters behind ``text[start:end]``."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        begin = self.sources[first] + start - self.starts[first]
        whole = last + 1 < len(self.sources) and self.starts[last + 1] == end
        return begin, self.sources[last + 1] if whole else self.sources[last] + end - self.starts[last]


def find_all(text: str) -> list[tuple[str, int, int, bool]]:
    """Plain identifiers, and those that show once disguises are undone: (kind, start, end, whether plain), in order.

    Signs are undone first, then digits in words too, as a word after a number need not belong to it. A disguised
    identifier is left out where another of its kind covers it. One that covers a plain one is listed beside it.
    """
    found = [(*span, True) for span in find_identifiers(text)]
    lowered = lower_plain(text)
    signs, digits = list(disguised_signs(text, lowered)), list(spelled_digits(lowered))
    for edits in [signs, signs + digits] if digits else [signs]:
        view = PlainView(text, edits)
        if view.text != text:
            found += [(kind, *view.source_range(start, end), False) for kind, start, end in find_identifiers(view.text)]
    kept, kind_before, covered = [], None, 0
    for kind, start, end, plain in sorted(found, key=lambda x: (KINDS.index(x[0]), x[1], -x[2], not x[3])):
        if kind != kind_before:
            kind_before, covered = kind, 0
        if plain or end > covered:
            kept.append((kind, start, end, plain))
        covered = max(covered, end)
    return kept


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every identifier in every whole text: doc_id and ``spans`` (kind, start, end, plain), by kind, then start.

    Positions count characters of the original text; ends are exclusive. ``plain`` marks identifiers
    written without disguise. Undone disguises are look-alike letters and digits of other scripts, digits in words
    next to other digits ("plus four nine ..."), "(at)" and " at " within an address, and "(dot)" and " dot " there and
    between digits. A plain " at " counts only where the rest looks like an address and not like prose: see ``is_prose``.
    A null or empty text has no spans.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end", "plain"), x)) for x in find_all(text)] if text else []
                for text in (value.as_py() for value in batch.column("text"))
            ]
            columns = [batch.column("doc_id"), pa.array(spans, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int, plain: boolean>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)

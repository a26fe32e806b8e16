"""Finding and masking personal data in texts, also where it is disguised.

Each text is searched twice: as it stands, and in a normalised form in which
look-alike characters, spelled-out digits and "at"/"dot" disguises are undone.
The normaliser records where every character came from, so that all results
are spans of the original text, in characters, end exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.domains import TOP_LEVEL
from ticketlens.llm.exchange import schema_of

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Letters of other scripts that look like ASCII letters.
_LOOKALIKES = dict(
    zip(
        "АВЕКМНОРСТХУЅІЈаеорсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανρ",
        "ABEKMHOPCTXYSIJaeopcyxijsdhqwABEZHIKMNOPTYXoavp",
        strict=True,
    )
)
# Those scripts, other scripts' digits, superscripts, letter-like signs and full-width forms.
_SUSPECT = re.compile(r"[²³¹Ͱ-ԯ٠-٩۰-۹०-९⁰-₉℀-⅏①-⒛！-～\U0001d400-\U0001d7ff]")

_DIGITS = {
    word: str(digit)
    for digit, words in enumerate(
        [
            "zero oh null cero",
            "one eins un uno",
            "two zwei deux dos",
            "three drei trois tres",
            "four vier quatre cuatro",
            "five fünf cinq cinco",
            "six sechs seis",
            "seven sieben sept siete",
            "eight acht huit ocho",
            "nine neun neuf nueve",
        ]
    )
    for word in words.split()
}
_WORD = "(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + ")"
_DOT_WORD = "(?:dot|punkt|point|punto)"
# The ends of addresses that are recognised when only words disguise them.
_ENDING = "(?:" + "|".join(sorted(TOP_LEVEL, key=len, reverse=True)) + ")"
_HIDDEN = "[\u00ad\u200b-\u200d\u2060\ufeff]"
_DISGUISES = re.compile(
    rf"(?P<hidden>{_HIDDEN})"
    r"|(?P<at> ?[\[({<] ?(?:at|@) ?[\])}>] ?)"
    rf"|(?P<dot> ?[\[({{<] ?(?:{_DOT_WORD}|\.) ?[\])}}>] ?)"
    rf"|(?P<plain_at> at )(?=[a-z0-9-]+(?: {_DOT_WORD} [a-z0-9-]+)*? {_DOT_WORD} {_ENDING}\b)"
    rf"|(?<=[a-z0-9])(?P<plain_dot> {_DOT_WORD} )(?=[a-z0-9])"
    rf"|\b(?P<plus>plus )(?=[0-9]|{_WORD}\b)"
    rf"|\b(?P<digits>{_WORD}(?:[ -]{_WORD})+)\b",
    re.IGNORECASE,
)
_BRACKETED = re.compile(rf"{_HIDDEN}|[\[({{<] ?(?:[aA][tT]|@|\.|[dDpP][a-zA-Z]{{2,4}}) ?[\])}}>]")
_DOTTED = re.compile(rf" {_DOT_WORD} ")


def _hints(text: str) -> bool:
    """Whether a text may hold a disguise: quick tests that miss none."""
    if _BRACKETED.search(text):
        return True
    low = text.lower()
    if _DOTTED.search(low) or "plus " in low:
        return True
    # Two spelled digits in a row.
    return b"\1\1" in bytes(map(_DIGITS.__contains__, _WORD_ENDS.split(low)))


_WORD_ENDS = re.compile(r"[^a-zü]+")
_REPLACED = {"hidden": "", "at": "@", "plain_at": "@", "dot": ".", "plain_dot": ".", "plus": "+"}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Going back from each "@" finds what a search from the left would, in
    # time that is linear in the text.
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """Personal data as written: ``(index of the kind, start, end)``, ordered."""
    found = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def _look(m: re.Match) -> str:
    char = m[0]
    plain = _LOOKALIKES.get(char) or unicodedata.normalize("NFKC", char)
    if len(plain) == 1 and not plain.isascii() and plain.isdecimal():
        plain = str(unicodedata.decimal(plain))
    return plain if len(plain) == 1 and plain.isascii() else char


def normalise(text: str) -> tuple[str, list[tuple[int, int, int]]] | None:
    """The text without disguises, and its segments ``(start in the result,
    start in the text, end in the text)``; None if nothing is disguised.
    Look-alikes are replaced one for one and don't move anything."""
    plain = text if text.isascii() else _SUSPECT.sub(_look, text)
    if not _hints(plain):
        return None if plain == text else (plain, [(0, 0, len(text))])
    parts: list[str] = []
    segments: list[tuple[int, int, int]] = []
    length = 0

    def put(piece: str, start: int, end: int) -> None:
        nonlocal length
        if piece:
            segments.append((length, start, end))
            parts.append(piece)
            length += len(piece)

    at = 0
    for m in _DISGUISES.finditer(plain):
        put(plain[at : m.start()], at, m.start())
        if m.lastgroup == "digits":
            for word in re.finditer(r"[^ -]+", m[0]):
                start = m.start() + word.start()
                put(_DIGITS[word[0].lower()], start, start + len(word[0]))
        else:
            put(_REPLACED[m.lastgroup], *m.span())
        at = m.end()
    put(plain[at:], at, len(plain))
    return "".join(parts), segments


def find_disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """What only the normalised text shows, as spans of ``text`` that reach
    beyond those already found."""
    if not (normal := normalise(text)):
        return []
    string, segments = normal
    starts = [s[0] for s in segments]

    def source(position: int) -> tuple[int, int]:
        """First and last+1 character of the text behind one of the result."""
        k = bisect_right(starts, position) - 1
        begin, first, last = segments[k]
        length = (starts[k + 1] if k + 1 < len(starts) else len(string)) - begin
        if length == last - first:
            return first + position - begin, first + position - begin + 1
        return first, last

    taken: list[tuple[int, int]] = []
    for _, a, b in sorted(plain, key=lambda s: s[1]):
        if taken and a <= taken[-1][1]:
            taken[-1] = taken[-1][0], max(b, taken[-1][1])
        else:
            taken.append((a, b))
    found = []
    for kind, a, b in find_plain(string):
        start, end = source(a)[0], source(b - 1)[1]
        k = bisect_right(taken, start, key=lambda s: s[0]) - 1
        if k < 0 or taken[k][1] < end:
            found.append((kind, start, end))
    return found


def find_all(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    plain = find_plain(text)
    return plain, find_disguised(text, plain)


def _search(masked: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, kinds, starts, ends, written, texts = [0], [], [], [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            plain, disguised = find_all(text)
            spans = sorted([(*s, True) for s in plain] + [(*s, False) for s in disguised])
            for kind, start, end, as_written in spans:
                kinds.append(KINDS[kind])
                starts.append(start)
                ends.append(end)
                written.append(as_written)
            offsets.append(len(kinds))
            if masked:
                texts.append(mask(text, spans))
        spans = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(written, pa.bool_())],
            names=["kind", "start", "end", "as_written"],
        )
        columns = [batch.column("doc"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)]
        if masked:
            columns.append(pa.array(texts, pa.string()))
        yield pa.RecordBatch.from_arrays(columns, names=["doc", "spans", "masked"][: len(columns)])


def mask(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with a label such as ``<EMAIL>`` in place of each span;
    overlapping spans share the label of the first."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data(docs: DataFrame, with_masked: bool = True) -> DataFrame:
    """Every document as the struct ``doc`` with its ``spans`` (kind, start,
    end, and whether the data stands there as written or disguised), ordered
    by kind and start, and the ``masked`` text. A NULL text counts as empty;
    repeated rows give repeated results; other columns may have any names."""
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns if with_masked or c != "text")).alias("doc"),
        docs["text"].cast("string").alias("text"),
    )
    spans = "array<struct<kind: string, start: long, end: long, as_written: boolean>>"
    return rows.mapInArrow(partial(_search, with_masked), schema_of(rows, "doc", f"spans {spans}" + ", masked string" * with_masked))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked; columns as in ``docs``, and
    ``n_chars``, if there, counted anew."""
    found = find_personal_data(docs)
    anew = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return found.select(*(anew.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))

"""Personal data in texts: e-mail and IP addresses, card and phone numbers, disguised ones too.

Plainly written identifiers are found in the text as it is. Disguised ones are
found in a rewritten text: look-alike characters become the ASCII ones they
stand for and invisible ones go, then spelled digits become digits and written
"at" and "dot" the characters they name. Each rewriting knows which part of its
input every part of its output came from, so that what is found is reported, and
masked, at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    """Card checksum: every second digit from the right counts double."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(int(d) for d in digits[::-2])) % 10 == 0


def find_plain(text: str) -> list[Span]:
    """(kind, start, end) of identifiers written plainly, by start; the end is exclusive."""
    found, taken = [], 0
    for match in _DOMAIN.finditer(text):
        # What stands before an @ belongs to it alone, so one look to the left replaces trying every start.
        start = match.start()
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            taken = match.end()
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


class Rewriting:
    """A text after replacements, with the way back from its places to those of the source."""

    def __init__(self, source: str, edits: Iterator[tuple[int, int, str]]):
        pieces, self._starts, self._ends = [], [0], [0]
        self._edited: list[bool] = [False]
        size = last = 0
        for start, end, text in edits:
            pieces += [source[last:start], text]
            size += start - last
            self._mark(size, start, True)
            size += len(text)
            self._mark(size, end, False)
            last = end
        self.text = "".join(pieces) + source[last:]
        self.changed = len(self._starts) > 1

    def _mark(self, place: int, source: int, edited: bool) -> None:
        self._starts.append(place)
        self._ends.append(source)
        self._edited.append(edited)

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Source span of a span of the rewritten text; a part of a replacement stands for all it replaced."""
        first = bisect_right(self._starts, start) - 1
        low = self._ends[first] if self._edited[first] else self._ends[first] + start - self._starts[first]
        last = bisect_right(self._starts, end - 1) - 1
        high = self._ends[last + 1] if self._edited[last] else self._ends[last] + end - self._starts[last]
        return low, high


# Letters of other scripts that look like the Latin ones below them.
_LOOK_ALIKE = "АВЕЅІЈКМНОРСТУХаеоѕіјрсухһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν"
_LATIN = "ABESIJKMHOPCTYXaeosijpcyxhdqwABEZHIKMNOPTYXoav"
# Characters that show nothing: soft hyphen, zero-width space and joiners, word joiner, byte order mark.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Digits 0 to 9 in English, French, German and Spanish.
_SPELLED = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {word: str(i) for line in _SPELLED for i, word in enumerate(line.split())}
_AT, _DOT = "at|arobase|arroba|klammeraffe|ät", "dot|point|punkt|punto"
# Endings by which a domain written in plain words is told from a sentence.
_ENDINGS = "com|org|net|edu|gov|info|biz|io|co|de|fr|es|uk|eu|ch|at|it|nl|us|ca"

_DIGIT_WORD = "|".join(sorted(_DIGITS, key=len, reverse=True))
_SPELLED_RUN = re.compile(rf"(?i)(?:\bplus[ -]+)?\b(?:{_DIGIT_WORD})\b(?:[ ,-]{{1,3}}(?:(?:{_DIGIT_WORD}|{_DOT})\b|[0-9]+)){{3,}}")
_RUN_WORDS = {*_DIGITS, *_DOT.split("|")}
_SPELLED_PART = re.compile(rf"(?i)plus|{_DIGIT_WORD}|{_DOT}|[0-9]+")
# In brackets, "at" and "dot" are signs wherever they stand.
_BRACKETS = re.compile(rf"(?i)[\[({{<] ?(?:(?P<at>{_AT}|@)|(?:{_DOT}|\.)) ?[\])}}>] ?")
# Without them, only in "name at domain dot com": its end is looked for first, then what stands before it.
_DOMAIN_END = re.compile(rf"(?i) (?:{_DOT}) (?:{_ENDINGS})\b")
_ADDRESS = re.compile(rf"(?i)[\w.%+-]{{1,64}}(?P<at> (?:{_AT}) |@)[a-z0-9-]{{1,63}}(?:(?: (?:{_DOT}) |\.)[a-z0-9-]{{1,63}}){{0,3}}$")
_ADDRESS_CHARS = 400
_WORD_DOT = re.compile(rf"(?i) (?:{_DOT}) ")


@lru_cache(maxsize=1)
def _characters() -> dict[str, str]:
    """ASCII characters by the ones that look like them, from Unicode's own tables and the list above."""
    table = dict(zip(_LOOK_ALIKE, _LATIN)) | dict.fromkeys(_INVISIBLE, "")
    for code in range(0x80, 0x1FC00):
        char = chr(code)
        if unicodedata.category(char) == "Nd":
            table[char] = str(unicodedata.digit(char))
        elif unicodedata.decomposition(char).startswith(("<wide>", "<font>")):
            plain = unicodedata.normalize("NFKC", char)
            if len(plain) == 1 and plain.isascii():
                table[char] = plain
    return table


def _plain_characters(text: str) -> Iterator[tuple[int, int, str]]:
    if text.isascii():
        return
    table = _characters()
    held = set(text) & table.keys()
    for match in re.finditer(f"[{''.join(sorted(held))}]", text) if held else ():
        yield *match.span(), table[match[0]]


def _spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    # Looking words up is much faster than the pattern, which most texts need not be searched for.
    words = text.lower().replace("-", " ").replace(",", " ").split()
    if "xxxx" not in "".join(["x" if word in _RUN_WORDS or word.isdigit() else " " for word in words]):
        return
    for run in _SPELLED_RUN.finditer(text):
        end = run.start()
        for part in _SPELLED_PART.finditer(run[0]):
            word = part[0].lower()
            sign = "+" if word == "plus" else _DIGITS.get(word) or (word if word.isdigit() else ".")
            # What stands between two of them goes with the second.
            yield end, run.start() + part.end(), sign
            end = run.start() + part.end()


def _written_signs(text: str) -> Iterator[tuple[int, int, str]]:
    edits = [(m.start() - (text[m.start() - 1 : m.start()] == " "), m.end(), "@" if m["at"] else ".") for m in _BRACKETS.finditer(text)]
    for end in _DOMAIN_END.finditer(text):
        match = _ADDRESS.search(text, max(0, end.start() - _ADDRESS_CHARS), end.start())
        if match:
            edits.append((*match.span("at"), "@"))
            edits += [(*dot.span(), ".") for dot in _WORD_DOT.finditer(text, match.end("at"), end.end())]
    last = 0
    for start, end, sign in sorted(edits):
        if start >= last:
            yield start, end, sign
            last = end


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """(kind, start, end) of identifiers that show only after rewriting and meet no plain one."""
    layers, current = [], text
    for rewrite in (_plain_characters, _spelled_digits, _written_signs):
        layer = Rewriting(current, rewrite(current))
        if layer.changed:
            layers.append(layer)
            current = layer.text
    if not layers:
        return []
    found, last = [], 0
    taken = sorted((start, end) for _, start, end in plain)
    for kind, start, end in find_plain(current):
        for layer in reversed(layers):
            start, end = layer.origin(start, end)
        before = bisect_right(taken, (end - 1, len(text) + 1)) - 1
        meets = before >= 0 and max(e for _, e in taken[max(0, before - len(KINDS)) : before + 1]) > start
        if start >= last and not meets:
            found.append((kind, start, end))
            last = end
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))


def _find(texts: pa.Array) -> pa.Array:
    out = []
    for value in texts:
        text = value.as_py() or ""
        plain = find_plain(text)
        spans = [(span, False) for span in plain] + [(span, True) for span in find_disguised(text, plain)]
        spans.sort(key=lambda item: (item[0][1], KINDS.index(item[0][0])))
        out.append([{"kind": kind, "start": start, "end": end, "disguised": hidden} for (kind, start, end), hidden in spans])
    return pa.array(out, _SPANS)


def personal_data(text: Column | str) -> Column:
    """Identifiers in a text as structs of ``kind``, ``start``, ``end`` and ``disguised``, by start.

    Places count characters from 0, the end is exclusive. Kinds are email, ip, card and phone. Spans of
    one kind never overlap; those of different kinds may. Null and empty texts hold none.
    """
    find = F.arrow_udf(_find, "array<struct<kind: string, start: long, end: long, disguised: boolean>>")
    return find(text)


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with each identifier in the text replaced by its kind, as in ``<email>``.

    Where identifiers overlap, the one that starts first is named and all are gone. A null text stays null.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, spans in zip(texts, found):
            text, pieces, last = value.as_py(), [], 0
            for span in spans.as_py() or [] if text else []:
                if span["start"] >= last:
                    pieces += [text[last : span["start"]], f"<{span['kind']}>"]
                last = max(last, span["end"])
            out.append(text if text is None else "".join(pieces) + text[last:])
        return pa.array(out, pa.string())

    return documents.withColumn(text_column, mask(F.col(text_column), personal_data(text_column)))

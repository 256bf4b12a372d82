"""Find personal data in text with patterns, checksums and context words.

Patterns propose spans of each kind. A check confirms them: octets of addresses, the Luhn sum of
card numbers, the number of digits of phone numbers, the modulo-97 remainder of bank accounts.
Every span gets a score from its check and from telling words just before or after it. Kinds whose pattern
alone says little (national ids, phone numbers without a country code) are only reported when
such a word stands near them. Everything runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import carried

#: Code points before a span, and after it, that are searched for context words.
CONTEXT_LENGTH = 40
LEAST_SCORE = 0.5
#: Texts are cut into chunks of two to this power code points, and lists into blocks of as many items.
CHUNK_POWER, BLOCK_ITEMS = 9, 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, item_type: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` gives for each item, going through ``items`` with a position that starts at 0.

    ``step`` maps a position and an item to the next position and a value of ``item_type``. Values are
    gathered in blocks, because adding one to a list copies the list.
    """

    def fold(items: Column, at: Column, kind: str, advance: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
        def add(done: Column, item: Column) -> Column:
            at, value = advance(done["at"], item)
            return F.struct(at.alias("at"), F.array_append(done["out"], value).alias("out"))

        return F.aggregate(items, F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("out")), add)

    def add_block(done: Column, block: Column) -> Column:
        inner = fold(block, done["at"], item_type, step)
        return bound(inner, lambda own: F.struct(own["at"].alias("at"), F.array_append(done["out"], own["out"]).alias("out")))

    starts = lambda every: F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(BLOCK_ITEMS))
    blocks = bound(items, lambda every: F.transform(starts(every), lambda first: F.slice(every, first, BLOCK_ITEMS)))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{item_type}>>").alias("out"))
    return F.flatten(F.aggregate(blocks, nothing, add_block)["out"])


def chunks_of(text: Column) -> Column:
    """``text`` in chunks of equal length, so that a place in it is found without walking to it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << CHUNK_POWER}}}+"), F.lit(0))


def between(chunks: Column, start: Column, end: Column) -> Column:
    """The code points of a chunked text from ``start`` up to ``end``, which may lie behind the text."""
    first = F.shiftright(start, CHUNK_POWER)
    near = F.array_join(F.slice(chunks, first + 1, F.shiftright(end, CHUNK_POWER) - first + 1), "")
    return F.substring(near, start - F.shiftleft(first, CHUNK_POWER) + 1, end - start)


def _only_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits is a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.try_cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether a bank account number (spaces allowed) leaves 1 modulo 97, as its check digits ask."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    letters = F.split(moved, "")

    def add(total: Column, letter: Column) -> Column:
        digit = letter.rlike("[0-9]")
        value = F.when(digit, letter.try_cast("int")).otherwise(F.ascii(letter) - 55)
        return F.when(letter == "", total).otherwise((total * F.when(digit, 10).otherwise(100) + value) % 97)

    return F.aggregate(letters, F.lit(0), add) == 1


def _octets_valid(address: Column) -> Column:
    def fits(part: Column) -> Column:
        digits = F.ltrim(part, F.lit("0"))
        return (F.length(digits) < 3) | ((F.length(digits) == 3) & (digits <= "255"))

    return F.forall(F.split(address, r"\."), fits)


def _digits_between(found: Column, least: int, most: int) -> Column:
    return F.length(_only_digits(found)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how it looks, what confirms it, and how telling it is."""

    name: str
    pattern: str
    confirmed: object  # Column -> Column
    score: float
    context: str  # words that raise the score by 0.4
    extra_words: int = 0  # words at a match's end that may belong to the text behind it


# A run of characters that could start a match is entered at its first character only (or where the
# last match ended), and repetitions never give back what they took where that cannot matter. Long
# runs then cost time in proportion to their length.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        0.9,
        "mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets_valid, 0.6, "ip|address|host|server"),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda found: _digits_between(found, 12, 19) & luhn_valid(_only_digits(found)),
        0.8,
        "card|visa|credit|payment",
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: _digits_between(found, 9, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", mod97_valid, 0.9, "iban|account|bank", 3),
    Kind("national_id", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", lambda found: ~found.rlike("^(000|666|9)|-00-|-0000$"), 0.2, "ssn|social security|tax id"),
    Kind("local_phone", r"(?<![0-9)+]\x20?)\([0-9]{3}\)\x20?[0-9]{3}-[0-9]{4}\b", lambda found: F.lit(True), 0.2, "phone|call|tel|mobile|fax"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def _confirmed(kind: Kind, found: Column) -> Column:
    """The longest part of a match that passes its check: all of it, or all but its last words; else NULL."""
    if not kind.extra_words:
        return F.when(kind.confirmed(found), found)
    shorter = [F.regexp_replace(found, rf"(?:\x20[A-Z0-9]+){{{n}}}$", "") for n in range(1, kind.extra_words + 1)]
    return F.get(F.filter(F.array(found, *shorter), kind.confirmed), F.lit(0))


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind in ``text``, in order."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    pieces = F.zip_with(gaps, matches, lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))

    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + piece["gap"]
        return start + F.coalesce(F.length(piece["found"]), F.lit(0)), F.struct(start.alias("start"), piece["found"].alias("found"))

    placed = running(pieces, "struct<start:int,found:string>", place)
    checked = F.transform(placed, lambda s: F.struct(s["start"].alias("start"), _confirmed(kind, s["found"]).alias("found")))
    words = rf"(?i)\b(?:{kind.context})"

    def scored(chunks: Column, start: Column, end: Column) -> Column:
        before = between(chunks, F.greatest(start - CONTEXT_LENGTH, F.lit(0)), start)
        told = before.rlike(words) | between(chunks, end, end + CONTEXT_LENGTH).rlike(words)
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind.name).alias("kind"),
            F.least(F.lit(1.0), F.lit(kind.score) + F.when(told, 0.4).otherwise(0.0)).alias("score"),
        )

    kept = F.filter(checked, lambda s: s["found"].isNotNull())
    spans = bound(chunks_of(text), lambda chunks: F.transform(kept, lambda s: scored(chunks, s["start"], s["start"] + F.length(s["found"]))))
    if kind.name not in BASE_KINDS:
        spans = F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Spans of personal data in every whole text: doc_id, text, spans.

    ``spans`` is an array of (start, rank, end, kind, score), ordered by start and then by the
    kinds' order in ``KINDS``. Positions count code points; the end is exclusive. Spans of one kind
    never overlap, those of different kinds may. The base kinds are reported whenever their check
    passes, the others from ``LEAST_SCORE`` on. NULL text counts as empty, and repeated rows are searched each. Columns named in
    ``carry`` come along in a struct ``carried``; other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    found = docs.select("doc_id", text, *carried(carry))
    spans = F.array_sort(F.concat(*[_spans(F.col("text"), k, kind) for k, kind in enumerate(KINDS)]))
    return found.select("*", spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans share the first one's."""

    def cut(at: Column, s: Column) -> tuple[Column, Column]:
        return F.greatest(at, s["end"]), F.struct(at.alias("start"), s["start"].alias("end"), s["kind"].alias("kind"))

    cuts = F.filter(running(spans, "struct<start:int,end:int,kind:string>", cut), lambda c: c["start"] <= c["end"])
    last = F.array_max(F.transform(spans, lambda s: s["end"]))

    def joined(chunks: Column) -> Column:
        pieces = F.transform(cuts, lambda c: F.concat(between(chunks, c["start"], c["end"]), F.lit("["), F.upper(c["kind"]), F.lit("]")))
        return F.concat(F.array_join(pieces, ""), between(chunks, last, F.greatest(last, F.length(text))))

    return F.when(F.size(spans) == 0, text).otherwise(bound(chunks_of(text), joined))

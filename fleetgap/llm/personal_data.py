"""Personal data and secrets in texts: patterns propose spans, checksums and context confirm them.

Everything is expressed with built-in functions. Each kind has a pattern whose
matches are found from left to right without overlap. Numbers with check digits
(payment cards by Luhn, bank accounts by the remainder of 97) must pass them. Kinds
that look like other numbers start with a low score and count only if words
nearby, such as "phone", raise it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgap.llm.bind import bind

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,score:double>"

# Characters before a span in which context words count.
CONTEXT = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of the value pass the Luhn check."""
    digits = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int") * (2 - place % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod_97(value: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, its first four characters last."""
    compact = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``score`` is what a valid match has by itself, ``context`` a pattern of words
    that add 0.5 to it when they stand shortly before.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""


# Patterns never go back over what they have read, so long runs of one character cost no more
# than others. A match may begin where the last one ended or where its characters begin.
BASE_KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", lambda value: _between(12, 19)(value) & _luhn(value)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _between(9, 15)),
)

MORE_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda value: F.length(F.regexp_replace(value, " ", "")).between(15, 34) & _mod_97(value),
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9]|[.-][0-9])",
        lambda value: F.lit(True),
        score=0.3,
        context=r"(?i)\b(?:phone|tel|telephone|mobile|cell|fax|call|telefon|téléphone|teléfono)\b",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        score=0.3,
        context=r"(?i)\b(?:ssn|social security|tax id)\b",
    ),
    # Beginnings by which cloud, code hosting, chat and payment services mark their keys.
    Kind(
        "access_key",
        r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,}+|[rs]k_live_[A-Za-z0-9]{16,}+)(?![A-Za-z0-9])",
        lambda value: F.lit(True),
    ),
    # Other keys and passwords look like any long word, but for what is assigned to what.
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}+",
        lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
        score=0.3,
        context=r"(?i)(?:token|secret|password|passwd|pwd|api[ _-]?key|access[ _-]?key|bearer)[\"']?\s*[:=]?\s*[\"']?\z",
    ),
)


def find_spans(text: Column, kind: Kind, rank: int) -> Column:
    """The valid matches of a kind as an array of spans, in code points, ends exclusive."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    around = F.struct(matches.alias("matches"), F.split(text, kind.pattern, -1).alias("gaps"))

    def add(done: Column, between: Column, value: Column) -> Column:
        start = done["at"] + F.length(between)
        end = start + F.length(value)
        score = F.lit(kind.score)
        if kind.context:
            before = F.substring(text, F.greatest(start - CONTEXT + 1, F.lit(1)), F.least(start, F.lit(CONTEXT)))
            score = F.when(before.rlike(kind.context), kind.score + 0.5).otherwise(kind.score)
        span = F.struct(start, F.lit(rank), end, F.lit(kind.name), value, score).cast(SPAN)
        keep = kind.valid(value) & (score >= 0.5)
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    nothing = F.array().cast(f"array<{SPAN}>")
    found = bind(
        around,
        lambda x: F.aggregate(
            F.arrays_zip(x["gaps"], x["matches"]),
            F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
            lambda done, pair: F.when(pair["matches"].isNull(), done).otherwise(add(done, pair["gaps"], pair["matches"])),
            lambda done: done["spans"],
        ),
    )
    return F.when(text.rlike(kind.pattern), found).otherwise(nothing)


def find_personal_data(
    docs: DataFrame, kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, spans) of each row: kind, start, end, value and score of each span.

    Spans are ordered by start, then by the order of ``kinds``; those of different
    kinds may overlap. ``rank`` is the place of the kind. NULL and empty texts have
    none. Other columns are left out, and repeated rows each give a row.
    """
    value = F.coalesce(docs[text], F.lit(""))
    found = [find_spans(value, kind, i) for i, kind in enumerate(kinds)]
    return docs.select(docs[key], F.array_sort(F.concat(*found)).alias("spans"))

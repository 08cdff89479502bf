"""Text rules that group catalog rows: model families, manufacturers, groups.

Two independent groupings exist and must not be merged:

* the *model family* (``model_family``) collapses variants such as
  ``CL-600-2B19`` to ``CL-600``; it drives the unseen-fleet reports;
* the *model group* (``model_group``) cuts the model name to a length set by
  the normalized manufacturer, giving ``CL-6`` for the same row; it drives the
  catalog chart data.

Rules are ordered data. Callers may pass their own lists; each list is folded
into one native ``CASE WHEN`` expression (built as SQL text, one call into
the JVM), so the rules run inside whole-stage code generation instead of a
per-row Python function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class FamilyRule:
    """One model-family rule.

    ``guard`` is a regular expression searched anywhere in the model text;
    the first rule whose guard is found is the only rule applied. ``exact``
    instead requires the whole text to equal the guard. The family is then
    the text matched by ``head`` at the start of the model, or ``result`` when
    given; if ``head`` does not match, the model is kept unchanged.
    """

    guard: str
    head: str | None = None
    result: str | None = None
    exact: bool = False


# Model-family rules in priority order (case-sensitive, no trimming):
# EMB-nnn, 7n7, DC-9, the DC9-15 spelling, DHC-8 and CL-nnn.
MODEL_FAMILY_RULES = [
    FamilyRule(guard="EMB", head="EMB-[0-9]{3}"),
    FamilyRule(guard="7[0-9]7", head="7[0-9]7"),
    FamilyRule(guard="DC-9", head="DC-9", result="DC-9"),
    FamilyRule(guard="DC9-15", result="DC-9", exact=True),
    FamilyRule(guard="DHC-8", head="DHC-8", result="DHC-8"),
    FamilyRule(guard="CL-60", head="CL-[0-9]{3}"),
]


def sql_text(value: str) -> str:
    """A SQL string literal for the value."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def model_family_sql(column: str = "model", rules: list[FamilyRule] | None = None) -> str:
    """The model-family rules folded into one SQL CASE expression."""
    c = _name(column)
    rules = MODEL_FAMILY_RULES if rules is None else rules
    parts = [f"CASE WHEN {c} IS NULL THEN NULL"]
    for rule in rules:
        if rule.exact:
            found, value = f"{c} = {sql_text(rule.guard)}", sql_text(rule.result)
        else:
            found = f"{c} RLIKE {sql_text(rule.guard)}"
            if rule.head is None:
                value = sql_text(rule.result)
            else:
                start = sql_text("^(" + rule.head + ")")
                taken = sql_text(rule.result) if rule.result is not None else f"regexp_extract({c}, {start}, 1)"
                value = f"CASE WHEN {c} RLIKE {start} THEN {taken} ELSE {c} END"
        parts.append(f"WHEN {found} THEN {value}")
    parts.append(f"ELSE {c} END")
    return " ".join(parts)


def model_family(column: str = "model", rules: list[FamilyRule] | None = None) -> Column:
    """Model family of a catalog model text; NULL gives NULL."""
    return F.expr(model_family_sql(column, rules))


@dataclass(frozen=True)
class MakerRule:
    """Manufacturer spelling rule: a case-insensitive pattern and its name."""

    pattern: str
    name: str


# Canonical manufacturer names in priority order; the first match wins and
# letters are compared without regard to case. Boeing must lead the text;
# the others may appear anywhere.
MANUFACTURER_RULES = [
    MakerRule("^BOEING", "BOEING"),
    MakerRule("DOUGLAS", "DOUGLAS"),
    MakerRule("BOMBARDIER", "BOMBARDIER"),
    MakerRule("CESSNA", "CESSNA"),
    MakerRule("EMBRAER", "EMBRAER"),
    MakerRule("CANADAIR", "CANADAIR"),
    MakerRule("AIRBUS", "AIRBUS"),
]


def manufacturer_sql(column: str = "mfr", rules: list[MakerRule] | None = None) -> str:
    """The manufacturer rules folded into one SQL CASE expression."""
    c = _name(column)
    rules = MANUFACTURER_RULES if rules is None else rules
    if not rules:
        return c
    whens = " ".join(f"WHEN {c} RLIKE {sql_text('(?i)' + r.pattern)} THEN {sql_text(r.name)}" for r in rules)
    return f"CASE {whens} ELSE {c} END"


def manufacturer(column: str = "mfr", rules: list[MakerRule] | None = None) -> Column:
    """Canonical manufacturer name, or the text unchanged; NULL stays NULL."""
    return F.expr(manufacturer_sql(column, rules))


# Model-group length per normalized manufacturer. Manufacturers not listed
# (Canadair among them) get no group.
MODEL_GROUP_LENGTHS = {
    "BOEING": 3,
    "DOUGLAS": 4,
    "BOMBARDIER": 4,
    "CESSNA": 3,
    "EMBRAER": 7,
    "AIRBUS": 4,
}


def model_group(
    model: str = "model",
    mfr_norm: str = "mfr_norm",
    lengths: dict[str, int] | None = None,
) -> Column:
    """First n characters of the model, n set by the normalized manufacturer."""
    lengths = MODEL_GROUP_LENGTHS if lengths is None else lengths
    if not lengths:
        return F.lit(None).cast("string")
    whens = " ".join(
        f"WHEN {sql_text(name)} THEN substring({_name(model)}, 1, {int(n)})" for name, n in lengths.items()
    )
    return F.expr(f"CASE {_name(mfr_norm)} {whens} END")


# Registry aircraft type codes and their labels.
AIRCRAFT_TYPE_LABELS = {
    "1": "Glider",
    "2": "Balloon",
    "3": "Blimp/Dirigible",
    "4": "Fixed wing single engine",
    "5": "Fixed wing multi engine",
    "6": "Rotorcraft",
    "7": "Weight-shift-control",
    "8": "Powered Parachute",
    "9": "Gyroplane",
}

# Type codes of fixed-wing aircraft (single and multi engine).
FIXED_WING_TYPES = ["4", "5"]


def aircraft_type_label(c: str | Column = "type_aircraft") -> Column:
    """Readable label of a type code; any other text or NULL gives NULL."""
    pairs = []
    for code, label in AIRCRAFT_TYPE_LABELS.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def title_words(c: str | Column) -> Column:
    """Each space-separated word with its first letter upper case, rest lower."""
    return F.initcap(_col(c))

"""Column expressions that build county codes and county-name match keys.

All are built-in Spark expressions, so they run inside whole-stage codegen and
can serve directly as equi-join keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- county codes

def fips_compose(state: Column | str, county: Column | str) -> Column:
    """State code padded to 2 digits, then county code padded to 3.

    ``lpad`` also cuts longer text to the given width; NULL in either gives NULL.
    """
    return F.concat(F.lpad(_col(state).cast("string"), 2, "0"),
                    F.lpad(_col(county).cast("string"), 3, "0"))


def fips_pad(code: Column | str) -> Column:
    """A code that lost its leading zero, padded (or cut) to 5 characters."""
    return F.lpad(_col(code).cast("string"), 5, "0")


def whole_number_text(text: Column | str) -> Column:
    """Decimal text of a whole number written as '5001', '05001' or '5001.0'.

    Surrounding spaces are ignored; fractional, non-numeric and NULL text give NULL.
    """
    num = F.trim(_col(text)).try_cast("decimal(38,10)")
    return F.when(num == F.floor(num), num.cast("decimal(38,0)").cast("string"))


def fips_repair(code: Column | str, pad_first: bool = True) -> Column:
    """Five-character county code from an election code in mixed text forms.

    With ``pad_first`` the text is read as a whole number, written in decimal,
    left-padded to 5 digits when shorter, and then its first 2 and last 3
    characters are kept ('1001.0' gives '01001', '2938000' gives '29000').
    Without it the raw text is sliced first and padded after, as the original
    model did, so '1001' becomes '10001'.
    """
    c = _col(code)
    if not pad_first:
        return F.lpad(F.concat(F.left(c, F.lit(2)), F.right(c, F.lit(3))), 5, "0")
    digits = whole_number_text(c)
    padded = F.when(F.length(digits) < 5, F.lpad(digits, 5, "0")).otherwise(digits)
    return F.concat(F.left(padded, F.lit(2)), F.right(padded, F.lit(3)))


# ---------------------------------------------------------------- text helpers

def regexp_replace_first(text: Column, pattern: str, replacement: str,
                         ignore_case: bool = True) -> Column:
    """Replace only the first match of ``pattern``.

    Spark's ``regexp_replace`` replaces every match, so the earliest match is
    located with a lazy prefix that is put back in front of the replacement.
    ``replacement`` is literal text.
    """
    flags = "(?s" + ("i" if ignore_case else "") + ")"
    rep = "$1" + replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(text, f"{flags}^(.*?)(?:{pattern})", rep)


def strip_separators(text: Column) -> Column:
    """Remove every space, hyphen and apostrophe; periods stay."""
    return F.regexp_replace(text, "[ \\-']", "")


# ---------------------------------------------------------------- name keys

# Exact-name corrections on loan county names, applied in order, first match wins.
# Each entry is (state or None for any state, names, replacement); a replacement
# starting with '+' is appended to the name instead.
LOAN_NAME_OVERRIDES: tuple[tuple[str | None, tuple[str, ...], str], ...] = (
    ("VA", ("BRISTOL", "RADFORD", "EMPORIA", "SALEM"), "+ city"),
    ("SD", ("PINE RIDGE",), "OGLALA LAKOTA"),
    (None, ("DONA ANA",), "Doña Ana"),
)

# A leading saint abbreviation on loan names, either case, written out once.
LOAN_SAINT_PATTERN = "^(ST |SAINTE)"

# Census suffixes removed from a county name: the first one found, anywhere, any case.
CENSUS_SUFFIXES = ("County", "Parish", "City and Borough", "Borough", "Municipality",
                   "Census Area")

# Saint abbreviations on census names: the first of these, any case, is written out.
CENSUS_SAINT_PATTERN = "St\\. |Ste\\. |^St "

SAINT = "SAINT"


def apply_overrides(state: Column, name: Column,
                    overrides: Iterable[tuple[str | None, Sequence[str], str]]) -> Column:
    """Ordered exact-name corrections, some scoped to a state; first match wins."""
    expr = None
    for scope, names, replacement in overrides:
        cond = name.isin(list(names))
        if scope is not None:
            cond = (state == F.lit(scope)) & cond
        value = (F.concat(name, F.lit(replacement[1:])) if replacement.startswith("+")
                 else F.lit(replacement))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return name if expr is None else expr.otherwise(name)


def loan_name_key(state: Column | str, name: Column | str,
                  overrides=LOAN_NAME_OVERRIDES) -> Column:
    """Match key of a county name typed on a loan.

    (1) ordered overrides, (2) a leading 'ST ' or 'SAINTE' becomes 'SAINT',
    (3) spaces, hyphens and apostrophes go, (4) Unicode lower case.
    """
    s, n = _col(state), _col(name)
    fixed = apply_overrides(s, n, overrides)
    saint = F.regexp_replace(fixed, "(?i)" + LOAN_SAINT_PATTERN, SAINT)
    return F.lower(strip_separators(saint))


def census_name_key(ctyname: Column | str, suffixes=CENSUS_SUFFIXES) -> Column:
    """Match key of a census county name.

    (1) the first ' <suffix>' goes, (2) the first saint abbreviation becomes
    'SAINT', (3) spaces, hyphens and apostrophes go, (4) Unicode lower case.
    A plain ' city' stays, which keeps independent cities apart from counties.
    """
    c = _col(ctyname)
    suffix_pattern = " (?:" + "|".join(suffixes) + ")"
    no_suffix = regexp_replace_first(c, suffix_pattern, "")
    saint = regexp_replace_first(no_suffix, CENSUS_SAINT_PATTERN, SAINT)
    return F.lower(strip_separators(saint))


# ---------------------------------------------------------------- bands

# Rural-urban continuum codes grouped into three urbanicity labels.
URBANICITY_BANDS: tuple[tuple[str, tuple[int, ...]], ...] = (
    ("urban", (1, 2, 3)),
    ("suburban", (4, 5, 6, 7)),
    ("rural", (8, 9)),
)


def case_band(code: Column | str, bands=URBANICITY_BANDS) -> Column:
    """Label of the band holding ``code``; codes in no band give NULL."""
    c = _col(code)
    expr = None
    for label, codes in bands:
        cond = c.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr

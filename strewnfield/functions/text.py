"""Text column expressions: trimming, printed keys, float and percent text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 (space, tab, control characters): what a
# plain trim strips from both ends of a classification code.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def strip_control(text: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(text, _EDGE_CONTROL, "")


def trimmed_or_null(text: Column) -> Column:
    """Stripped text; NULL when nothing is left or the input is NULL."""
    stripped = strip_control(text)
    return F.when(stripped != "", stripped)


def printed_key(text: Column) -> Column:
    """Report form of a key: NULL prints as nothing, a comma forces quotes."""
    return (
        F.when(text.isNull(), F.lit(""))
        .when(text.contains(","), F.concat(F.lit('"'), text, F.lit('"')))
        .otherwise(text)
    )


def blank_if_null(text: Column) -> Column:
    """NULL prints as the empty string."""
    return F.coalesce(text, F.lit(""))


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` (a lambda binding).

    Keeps long expressions that use one intermediate several times from
    being copied into the generated code once per use.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _java_layout(sci: Column) -> Column:
    """Lay out ``d.ddde±xx`` text as Java prints a float (see float_text)."""
    lead = F.regexp_extract(sci, r"^-?([0-9])", 1)
    rest = F.regexp_replace(F.regexp_extract(sci, r"^-?[0-9]\.?([0-9]*)e", 1), "0+$", "")
    exp = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int")
    digits = F.concat(lead, rest)
    ndig = F.length(digits)
    int_part = F.when(ndig <= exp + 1, F.rpad(digits, exp + 1, F.lit("0"))).otherwise(
        F.substring(digits, F.lit(1), exp + 1)
    )
    frac_part = F.when(ndig > exp + 1, F.substring(digits, exp + 2, F.lit(1 << 20))).otherwise(F.lit("0"))
    plain_big = F.concat(int_part, F.lit("."), frac_part)
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    scientific = F.concat(
        lead, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest), F.lit("E"), exp.cast("string")
    )
    plain = F.when(exp >= 0, plain_big).otherwise(plain_small)
    # |v| in [0.001, 10^7) is exactly exponent -3 to 6 of the shortest digits.
    body = F.when((exp >= -3) & (exp <= 6), plain).otherwise(scientific)
    return F.concat(F.when(sci.startswith("-"), F.lit("-")).otherwise(F.lit("")), body)


def _shortest_scientific(a: Column) -> Column:
    """Shortest ``d.ddde±xx`` text that reads back as the positive float ``a``.

    Tries 1 to 9 significant digits. Each candidate is rounded half up by
    ``format_string``, except at an exact tie, where the even neighbour is
    taken (the truncated digits when their last digit is even).
    """
    exact = a.cast("double")
    full = F.format_string("%.16e", exact)
    digits = F.regexp_replace(
        F.concat(F.substring(full, 1, 1), F.regexp_extract(full, r"^[0-9]\.([0-9]*)e", 1)), "0+$", ""
    )
    exp_text = F.regexp_extract(full, r"(e[+-][0-9]+)$", 1)
    candidates = []
    for p in range(1, 10):
        half_up = F.format_string(f"%.{p - 1}e", exact)
        tie = (F.length(digits) == p + 1) & (F.substring(digits, p + 1, 1) == "5")
        even = F.substring(digits, p, 1).isin("0", "2", "4", "6", "8")
        truncated = F.concat(
            F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, p - 1), exp_text
        )
        candidates.append(F.when(tie & even, truncated).otherwise(half_up))
    return F.get(F.filter(F.array(*candidates), lambda c: c.try_cast("float") == a), 0)


def float_text(value: Column) -> Column:
    """Text of ``value`` rounded to a 32-bit float, in Java float notation.

    The digits are the shortest decimal that reads back as the same float,
    the closest one to the float when several qualify; the layout is plain
    with at least one fractional digit for 0.001 <= |v| < 10^7 and
    ``d.dddE±n`` otherwise, zero printing as ``0.0``.
    """

    def render(f: Column) -> Column:
        sign = F.when(f < 0, F.lit("-")).otherwise(F.lit(""))
        return (
            F.when(F.isnan(f), F.lit("NaN"))
            .when(f == F.lit(float("inf")), F.lit("Infinity"))
            .when(f == F.lit(float("-inf")), F.lit("-Infinity"))
            .when(f == 0, F.lit("0.0"))
            .otherwise(F.concat(sign, bind(_shortest_scientific(F.abs(f)), _java_layout)))
        )

    return F.when(value.isNotNull(), bind(value.cast("float"), render))


def percent_text(pct: Column, decimal_mark: str = ".") -> Column:
    """Two-decimal percentage with a ``%`` sign, rounded half away from zero."""
    text = F.format_string("%.2f", F.round(pct, 2))
    if decimal_mark != ".":
        text = F.replace(text, F.lit("."), F.lit(decimal_mark))
    return F.concat(text, F.lit("%"))

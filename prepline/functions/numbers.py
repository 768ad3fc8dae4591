"""Reading numbers written as text.

``try_cast`` alone is too lenient (it reads '1d' as 1.0), so every reader first
checks the text against an explicit shape and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional fraction or a
# fraction alone, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"
NAN_PATTERN = r"(?i)^[+-]?nan$"
# First number inside free text (leftmost, greedy).
EMBEDDED_NUMBER_PATTERN = r"[-+]?[0-9]*\.?[0-9]+"



def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _infinity(s: Column) -> Column:
    return F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))


def strict_double(c: Column, trim: bool = True) -> Column:
    """Plain decimal number or (signed) inf/infinity, else NULL."""
    s = strip_ws(c) if trim else c
    return (F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
            .when(s.rlike(INFINITY_PATTERN), _infinity(s)))


def is_strict_number(c: Column, trim: bool = True) -> Column:
    s = strip_ws(c) if trim else c
    return s.rlike(DECIMAL_PATTERN) | s.rlike(INFINITY_PATTERN)


def _float_like(s: Column) -> tuple[Column, Column]:
    """(readable, value) as a float() reading would give: decimals, inf words and
    nan words are readable; nan reads as NULL."""
    t = strip_ws(s)
    readable = t.rlike(DECIMAL_PATTERN) | t.rlike(INFINITY_PATTERN) | t.rlike(NAN_PATTERN)
    value = (F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
             .when(t.rlike(INFINITY_PATTERN), _infinity(t)))
    return readable, value


def repair_number(c: Column) -> Column:
    """Repair a number written as text; STRUCT<value DOUBLE, unparsed STRING>.

    Blank -> (NULL, NULL).  '1,000.50' drops thousands commas (first comma before
    first point); '0,75' uses the comma as the decimal point; '1..2' -> 1.2;
    inf words -> +/-infinity; '<0.3' and '>5' -> (NULL, NULL); other readable
    numbers are read; anything else keeps its text in ``unparsed``.
    """
    blank = strip_ws(c) == ""
    has_comma = F.instr(c, ",") > 0
    has_point = F.instr(c, ".") > 0
    s = (F.when(has_comma & has_point & (F.instr(c, ",") < F.instr(c, ".")), F.regexp_replace(c, ",", ""))
         .when(has_comma & ~has_point, F.regexp_replace(c, ",", "."))
         .otherwise(c))
    s = F.replace(s, F.lit(".."), F.lit("."))
    low = F.lower(s)
    readable, value = _float_like(s)
    out_value = (F.when(c.isNull() | blank, F.lit(None).cast("double"))
                 .when(low.isin("inf", "+inf", "infinity"), F.lit(float("inf")))
                 .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
                 .when(s.startswith("<") | s.startswith(">"), F.lit(None).cast("double"))
                 .when(readable, value))
    unparsed = (F.when(c.isNull() | blank, F.lit(None).cast("string"))
                .when(low.isin("inf", "+inf", "infinity", "-inf", "-infinity"), F.lit(None).cast("string"))
                .when(s.startswith("<") | s.startswith(">"), F.lit(None).cast("string"))
                .when(readable, F.lit(None).cast("string"))
                .otherwise(c))
    return F.struct(out_value.alias("value"), unparsed.alias("unparsed"))


def lenient_number(c: Column) -> Column:
    """Read a number leniently; fall back to the first number found in the text.

    Trim; blank -> NULL.  A comma with no point becomes the point ('1,234' -> 1.234);
    with both, commas are dropped when the text splits at '.' into exactly two
    parts whose second has at most 3 characters.  If the result reads as a number
    (nan -> NULL) that is the value, otherwise the first embedded number of the
    original text is used.
    """
    t = strip_ws(c)
    s1 = F.when((F.instr(t, ",") > 0) & (F.instr(t, ".") == 0), F.regexp_replace(t, ",", ".")).otherwise(t)
    parts = F.split(s1, r"\.", -1)
    s2 = F.when((F.instr(s1, ",") > 0) & (F.instr(s1, ".") > 0) & (F.size(parts) == 2)
                & (F.length(F.element_at(parts, 2)) <= 3), F.regexp_replace(s1, ",", "")).otherwise(s1)
    readable, value = _float_like(s2)
    embedded = F.regexp_substr(c, F.lit(EMBEDDED_NUMBER_PATTERN)).try_cast("double")
    return (F.when(c.isNull() | (t == ""), F.lit(None).cast("double"))
            .when(readable, value)
            .otherwise(embedded))


def extract_first(c: Column, pattern: str) -> Column:
    """First match of ``pattern`` in the text, NULL when there is none."""
    return F.regexp_substr(c, F.lit(pattern))


def decimal_places(c: Column, max_places: int = 22) -> Column:
    """Digits after the point in the shortest text that reads back as the same
    double, written without exponent, at least 1 (3.0 -> 1, 2.75 -> 2, 1e-07 -> 7).

    Tested numerically (``rint(x*10^k)/10^k == x``) so the answer does not depend on
    the JVM's double-to-text conversion; powers of ten up to 10^22 are exact.
    """
    checks = [F.when(F.rint(c * F.lit(10.0 ** k)) / F.lit(10.0 ** k) == c, F.lit(k))
              for k in range(1, max_places + 1)]
    # smaller values: digits after the point and exponent of the text, as in 1.25E-30
    text = c.cast("string")
    digits = F.length(F.regexp_replace(F.regexp_extract(text, r"\.([0-9]+)", 1), "0+$", ""))
    exponent = F.coalesce(F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    return F.when(c == F.rint(c), 1).otherwise(F.coalesce(*checks, F.greatest(digits - exponent, F.lit(1)))).cast("int")


def let(value: Column, body) -> Column:
    """Evaluate ``body`` with ``value`` bound once (a one-element ``transform``), so
    an intermediate result referenced many times is not copied into the plan."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shortest_text(c: Column) -> Column:
    """Shortest round-trip text of a double in Python's layout: at least one
    fractional digit ('3.0'), exponent form ('1e-05', '1.5e+16') below 1e-4 and
    from 1e16, 'inf', '-inf', 'nan'.

    The JVM's digits are a correct but not always shortest reading (before Java
    19), so they are rounded to shorter lengths and the shortest rounding that
    reads back as the same double is kept.  Only string and arithmetic
    functions, so the expression stays in the JVM.  Exact for doubles whose
    shortest form has up to 15 significant digits (every number read from a
    text of that length); with 16-17 digits two readings can both round-trip
    and the one chosen may differ in the last digit."""
    pattern = r"^([0-9]+)\.([0-9]+)(E(-?[0-9]+))?$"

    def parse(a):
        txt = a.cast("string")
        mant = F.regexp_extract(txt, pattern, 1)
        digits = F.concat(mant, F.regexp_extract(txt, pattern, 2))
        exp = F.coalesce(F.regexp_extract(txt, pattern, 4).try_cast("int"), F.lit(0))
        stripped = F.regexp_replace(digits, r"^0+", "")
        return F.struct(a.alias("a"), F.regexp_replace(stripped, r"0+$", "").alias("sig"),
                        (F.length(mant) + exp - (F.length(digits) - F.length(stripped))).alias("point"))

    def shortest(p):
        # value = 0.<sig> * 10^point ; candidates m * 10^e with m of k digits.  The
        # JVM digits are at most a few digits longer than the shortest reading, so
        # only the last four lengths are tried, shortest first.
        padded = F.rpad(p["sig"], 18, "0")
        n = F.length(p["sig"])
        cands = []
        for j in (3, 2, 1, 0):
            k = n - j
            m = F.substring(padded, F.lit(1), k).try_cast("bigint") + \
                (F.substring(padded, k + 1, F.lit(1)).try_cast("int") >= 5).cast("bigint")
            e = p["point"] - k
            back = F.concat(m.cast("string"), F.lit("e"), e.cast("string")).try_cast("double")
            cands.append(F.when((k >= 1) & (back == p["a"]), F.struct(m.cast("string").alias("m"), e.alias("e"))))
        return F.coalesce(*cands, F.struct(p["sig"].alias("m"), (p["point"] - n).alias("e")))

    def render(b):
        sig = F.regexp_replace(b["m"], r"0+$", "")
        point = F.length(b["m"]) + b["e"]
        return let(F.struct(sig.alias("sig"), point.alias("point")), _render)

    body = let(let(let(F.abs(c), parse), shortest), render)
    # Fast path: between 1e-3 and 1e7 the JVM writes positional digits like
    # Python, and with at most 15 significant digits they are the shortest.
    jvm = F.abs(c).cast("string")
    sig_digits = F.length(F.regexp_replace(F.regexp_replace(F.regexp_replace(jvm, r"\.", ""), r"^0+", ""), r"0+$", ""))
    plain = (F.abs(c) >= F.lit(1e-3)) & (F.abs(c) < F.lit(1e7)) & (sig_digits <= 15)
    body = F.when(F.abs(c) == 0, F.lit("0.0")).when(plain, jvm).otherwise(body)
    sign = F.when(c.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c), F.lit("nan"))
            .when(c == F.lit(float("inf")), F.lit("inf"))
            .when(c == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(F.concat(sign, body)))


def _render(s):
    """Python layout of 0.<sig> * 10^point."""
    sig, point = s["sig"], s["point"]
    n = F.length(sig)
    positional = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), sig))
                  .when(point >= n, F.concat(sig, F.repeat(F.lit("0"), point - n), F.lit(".0")))
                  .otherwise(F.concat(F.substring(sig, 1, point), F.lit("."), F.substr(sig, point + 1))))
    e10 = point - 1
    e_txt = F.abs(e10).cast("string")
    sci = F.concat(F.substring(sig, 1, 1),
                   F.when(n > 1, F.concat(F.lit("."), F.substr(sig, F.lit(2)))).otherwise(F.lit("")),
                   F.lit("e"), F.when(e10 < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.when(F.abs(e10) < 10, F.concat(F.lit("0"), e_txt)).otherwise(e_txt))
    return F.when((e10 >= -4) & (e10 < 16), positional).otherwise(sci)

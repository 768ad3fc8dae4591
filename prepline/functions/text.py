"""Text cleaning, pattern extraction/replacement, header normalisation and
identifier formatting."""

from __future__ import annotations

import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def clean_text(c: Column) -> Column:
    """NULL -> ''; trim Unicode white space; collapse inner runs to one space."""
    s = F.coalesce(c, F.lit(""))
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(s, r"(?U)\s+", " ")


def capitalize(c: Column) -> Column:
    """First character upper case, the rest lower case (not word by word)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def standardized_forms(c: Column) -> dict[str, Column]:
    clean = clean_text(c)
    return {"clean": clean, "lower": F.lower(clean), "upper": F.upper(clean), "capitalized": capitalize(clean)}


def replace_literal(c: Column, search: str, replacement: str) -> Column:
    """Every non-overlapping occurrence replaced, left to right; NULL -> ''."""
    return F.replace(F.coalesce(c, F.lit("")), F.lit(search), F.lit(replacement))


def java_pattern(pattern: str) -> str | None:
    """A regular expression as Spark's functions read it, None if they cannot.  Named groups
    may be written as in Python."""
    pattern = re.sub(r"\(\?P=(\w+)\)", r"\\k<\1>", pattern).replace("(?P<", "(?<")
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return None
    return pattern


def java_replacement(replacement: str) -> str:
    """Translate a Python-style replacement (\\1 groups) to Java's ($1), escaping '$'."""
    out = replacement.replace("$", r"\$")
    return re.sub(r"\\(\d+)", r"$\1", out)


def replace_regex(c: Column, pattern: str, replacement: str) -> Column:
    """Every match of ``pattern`` replaced; NULL -> ''.  An invalid pattern leaves the
    text unchanged (checked on the driver before the plan is built)."""
    base, readable = F.coalesce(c, F.lit("")), java_pattern(pattern)
    return base if readable is None else F.regexp_replace(base, readable, java_replacement(replacement))


def normalize_header(c: Column) -> Column:
    """Lower-case, then keep only ASCII letters and digits."""
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "")


def format_identifier(c: Column) -> Column:
    """Safe identifier: drop characters that are neither word characters (Unicode
    letters, digits, underscore) nor white space, turn each ' ' into '_', prefix
    'col_' when empty or not starting with a letter."""
    s = F.regexp_replace(c, r"(?U)[^\w\s]", "")
    s = F.replace(s, F.lit(" "), F.lit("_"))
    return F.when(s.rlike(r"^\p{L}"), s).otherwise(F.concat(F.lit("col_"), s))

"""String matching, templating and normalization. Only U+0020 counts as a space; other whitespace is kept as data."""

import unicodedata
from collections.abc import Mapping
from string import Formatter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_MODES = ("prefix", "contains", "equals")


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def text_matches(text: Column, mode: str, term: str) -> Column:
    """Match ``term`` without wildcards. Only ``equals`` mode ignores case and trailing spaces in ``text``."""
    if mode == "prefix":
        return text.startswith(term)
    if mode == "contains":
        return text.contains(term)
    if mode == "equals":
        return F.lower(F.rtrim(text)) == F.lower(F.lit(term))
    raise ValueError(f"unknown text filter {mode!r}; choose from {TEXT_MODES}")


def email_address(customer_key: Column | str) -> Column:
    """Build an email address under the reserved ``.example`` domain, so that no mail can reach a real person."""
    return F.format_string("customer-%d@customers.example", customer_key)


def render(template: str, **values: object) -> Column:
    """Fill each ``{name}`` from ``values``, falling back to the column of that name. Nulls render as empty strings."""
    pattern, columns = "", []
    for literal, name, _, _ in Formatter().parse(template):
        pattern += (literal + str(values.get(name, ""))).replace("%", "%%")
        if name is not None and name not in values:
            pattern += "%s"
            columns.append(F.expr(f"coalesce(string(`{name}`), '')"))
    return F.format_string(pattern, *columns)


def render_selected_template(
    selector: str, templates: Mapping[str, str], **values: object
) -> Column:
    """Apply :func:`render` to the template whose key matches the value of the ``selector`` column."""
    return F.coalesce(
        *[
            F.when(F.col(selector) == name, render(text, **values))
            for name, text in templates.items()
        ]
    )


def normalized_forms(text: Column | str) -> Column:
    """Return a struct of ``canonical`` (NFC, lowercase, collapsed spaces) and ``folded`` (also accent-stripped) text.

    Spark has no built-in Unicode normalization, so this is the only expression that uses a Python UDF. The UDF is
    nested so that it is pickled by value and executors do not need this package installed.
    """

    def canonicalize(value: str) -> str:
        return " ".join(
            filter(None, unicodedata.normalize("NFC", value).lower().split(" "))
        )

    def strip_accents(value: str) -> str:
        if value.isascii():
            return value
        decomposed = unicodedata.normalize("NFD", value)
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )

    @F.pandas_udf("canonical string, folded string")
    def normalize_udf(texts: pd.Series) -> pd.DataFrame:
        canonical = texts.fillna("").map(canonicalize)
        return pd.DataFrame(
            {"canonical": canonical, "folded": canonical.map(strip_accents)}
        )

    return normalize_udf(text)

"""Column expressions that the operators share."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """A text column in which null reads as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    by_letter = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        by_letter
    )


def tokenize_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """How often a regular expression matches, as a bigint."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` for counts, and 0 where there is nothing to count."""
    return part / F.greatest(whole, F.lit(1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. An expression used inside a lambda is otherwise evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """The running results of an associative ``merge`` over an array.

    The span that each element covers doubles in each of log2(n) sweeps; appending to an accumulator would copy it n
    times instead.
    """

    def sweep(so_far: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            so_far,
            lambda own, at: F.when(at < stride, own).otherwise(
                merge(so_far[at - stride], own)
            ),
        )

    def sweeps(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")), array, sweep
        )

    return let(values, sweeps)


def nest_columns(rows: DataFrame, **working: Column) -> DataFrame:
    """Put all columns into the struct ``row``, out of the way of the ``working`` columns and any that follow."""
    return rows.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in working.items()]
    )


def unnest_columns(wrapped: DataFrame, added: Mapping[str, Column]) -> DataFrame:
    """The columns that :func:`wrap` put away, then the ``added`` ones, which replace any of the same name."""
    names = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in added
    ]
    own = [F.col("row")[name].alias(name) for name in names]
    return wrapped.select(*own, *[value.alias(name) for name, value in added.items()])


def evaluate_once(value: Column) -> Column:
    """A costly value for a ``select``. Being a generator, it is not copied into later filters and projections."""
    return F.explode_outer(F.array(value))

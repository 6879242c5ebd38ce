"""Normalization of manually entered names and descriptions."""

import re
import string
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal entity suffixes to strip from supplier names.
LEGAL_SUFFIXES = ("inc", "llc", "ltd", "plc", "co")

INTEGER_DECIMAL_TYPE = "decimal(38, 0)"

# Matches a fraction whose numerator or denominator overflows INTEGER_DECIMAL_TYPE.
OVERSIZED_FRACTION_PATTERN = r"^(?=[0-9]{39}|[0-9]*/[0-9]{39})[1-9][0-9]*/[1-9][0-9]*$"


def _ascii_lower(text: Column | str) -> Column:
    """Lowercase only ASCII letters, so that characters such as the Kelvin sign are not converted to ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def supplier_key(name: Column | str) -> Column:
    """Normalize a supplier name to its lowercase ASCII letters and strip one trailing legal suffix."""
    letters = F.regexp_replace(_ascii_lower(name), "[^a-z]+", "")
    return F.regexp_replace(letters, f"({'|'.join(LEGAL_SUFFIXES)})$", "")


def parse_number(text: Column) -> Column:
    """Parse digits with at most one interior decimal point as a double; null for any other input."""
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def first_figure(text: Column | str) -> Column:
    """Extract the first sequence of digits as an integer; null if there is none or it overflows."""
    return F.regexp_extract(text, "[0-9]+", 0).try_cast("int")


def normalize_text(text: Column | str) -> Column:
    """Lowercase a description's words and numbers and join them with single spaces, leaving numbers as written."""
    return F.lower(
        F.array_join(F.regexp_extract_all(text, F.lit("[A-Za-z0-9./]+"), 0), " ")
    )


def description_tokens(text: Column | str) -> Column:
    """Tokenize a description into sorted, distinct words and numbers. 1/4, .25 and 0.250 map to the same token."""
    words = F.regexp_extract_all(_ascii_lower(text), F.lit("[a-z0-9./]+"), 0)
    return F.sort_array(F.array_distinct(F.transform(words, _canonical_token)))


def _canonical_token(word: Column) -> Column:
    """Convert a numeric token to a fraction in lowest terms, leaving other tokens unchanged.

    Fractions that still exceed 38 digits after stripping redundant zeros are left to `reduce_oversized_fractions`.
    """
    decimals = F.regexp_extract(word, r"\.([0-9]+)", 1)
    as_fraction = F.when(word.rlike("^[0-9]+/0*[1-9][0-9]*$"), word).when(
        word.rlike(r"^([0-9]*+\.)?[0-9]++$"),
        F.concat(
            F.replace(word, F.lit(".")),
            F.rpad(F.lit("/1"), F.length(decimals) + 2, "0"),
        ),
    )

    def simplify(fraction: Column) -> Column:
        parts = [
            F.ltrim(F.substring_index(fraction, "/", side), F.lit("0"))
            for side in (1, -1)
        ]
        common_zeros = F.least(
            *[F.length(part) - F.length(F.rtrim(part, F.lit("0"))) for part in parts]
        )
        numerator, denominator = (
            F.left(part, F.length(part) - common_zeros) for part in parts
        )
        reduced = F.coalesce(
            _reduce_fraction(numerator, denominator),
            F.concat(numerator, F.lit("/"), denominator),
        )
        return (
            F.when(fraction.isNull(), word)
            .when(parts[0] == "", "0/1")
            .otherwise(reduced)
        )

    return F.transform(F.array(as_fraction), simplify)[0]


def _reduce_fraction(numerator: Column, denominator: Column) -> Column:
    """Reduce two digit strings to "p/q" in lowest terms using Euclid's algorithm; null beyond 38 significant digits."""
    num = numerator.try_cast(INTEGER_DECIMAL_TYPE)
    denom = denominator.try_cast(INTEGER_DECIMAL_TYPE)
    # The algorithm terminates within five steps per digit of the smaller number, plus one to order the operands.
    steps = F.sequence(F.lit(0), F.least(F.length(denominator), F.lit(38)) * 5)
    return F.aggregate(
        steps,
        F.array(num, denom),
        lambda pair, _: F.when(pair[1] == 0, pair).otherwise(
            F.array(pair[1], pair[0] % pair[1])
        ),
        lambda pair: F.concat(
            (num / pair[0]).try_cast(INTEGER_DECIMAL_TYPE).cast("string"),
            F.lit("/"),
            (denom / pair[0]).try_cast(INTEGER_DECIMAL_TYPE).cast("string"),
        ),
    )


def reduce_oversized_fractions(tokens: list[str]) -> list[str]:
    """Reduce `description_tokens` output matching `OVERSIZED_FRACTION_PATTERN`. `Decimal` avoids int's digit limit."""

    def simplify(token: str) -> str:
        fraction = Fraction(*(int(Decimal(part)) for part in token.split("/")))
        return "/".join(str(Decimal(part)) for part in fraction.as_integer_ratio())

    return sorted(
        {
            simplify(token) if re.match(OVERSIZED_FRACTION_PATTERN, token) else token
            for token in tokens
        }
    )

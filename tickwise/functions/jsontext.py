"""Reading JSON text with column expressions.

Feeds here need the JSON type of a value, not only its text: a quoted number is not a number.
``from_json`` with variant fields keeps the type, reads only the wanted keys of the outer object
and passes over all others, however deep they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written inside a string, e.g. "62560.99000000" or " 1e-3".
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# A JSON string, a bracket, or a bare word (number, true, false, null, NaN, Infinity).
_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\]]|[^\s"{}\[\]:,]++'

_STRICT = {"allowSingleQuotes": "false"}


def read_object(text: Column, keys: tuple[str, ...] = ()) -> Column:
    """The values of ``keys`` as a struct of variants, or null when the text is not one JSON object.

    A missing key has no value.  Of a repeated key the last one counts.  Bare NaN and Infinity are numbers.
    """
    # Parsers stop at the end of the first value.  The hash behind the text is only found
    # when nothing but the object stands before it.
    end = F.xxhash64(text)
    fields = ", ".join([*(f"`{key}` variant" for key in keys), "`\u0001end` bigint"])
    whole = F.concat(F.lit("["), text, F.lit(',{"\\u0001end":'), end.cast("string"), F.lit("}]"))
    return F.aggregate(
        F.array(F.from_json(whole, f"array<struct<{fields}>>", _STRICT)),
        F.lit(None).cast(f"struct<{fields}>"),
        lambda _, items: F.when((F.size(items) == 2) & (F.get(items, F.lit(1))["\u0001end"] == end), F.get(items, F.lit(0))),
    )


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object."""
    return read_object(text).isNotNull()


def kind(value: Column) -> Column:
    """The type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (null), OBJECT<...> or
    ARRAY<...>; null when there is no value."""
    return F.schema_of_variant(value)


def is_number(kind: Column) -> Column:
    return F.coalesce(kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL"), F.lit(False))


def is_missing(kind: Column) -> Column:
    """True when the key is absent or holds JSON null."""
    return F.coalesce(kind == "VOID", F.lit(True))


def string_value(value: Column, kind: Column) -> Column:
    """The content of a JSON string, else null."""
    return F.when(kind == "STRING", value.try_cast("string"))


def integer_value(value: Column, kind: Column) -> Column:
    """A JSON integer that fits a bigint, else null."""
    return F.when(kind == "BIGINT", value.try_cast("bigint"))


def number_value(value: Column, kind: Column) -> Column:
    """A JSON number as a double, else null."""
    return F.when(is_number(kind), value.try_cast("double"))


def number_or_decimal_text(value: Column, kind: Column) -> Column:
    """Double value of a JSON number, or of a string holding a decimal number."""
    return F.coalesce(number_value(value, kind), decimal_text_value(string_value(value, kind)))


def number_as_written(text: Column, key: str) -> Column:
    """The text of the number that the outer object of a valid JSON text holds under ``key``.

    Parsers drop trailing zeros; this walks over the tokens and keeps them.  It is slow next to a
    parser, so call it only for the rows that need it.
    """
    none = F.lit(None).cast("string")

    def content(token: Column) -> Column:
        read = F.get(F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>"), F.lit(0))
        return F.when(token.contains("\\"), read).otherwise(F.substring(token, F.lit(2), F.length(token) - 2))

    def step(seen: Column, token: Column) -> Column:
        depth = seen["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        outer = (depth == 1) & (seen["depth"] == 1)
        return F.struct(
            depth.alias("depth"),
            F.when(outer & token.startswith('"'), content(token)).otherwise(seen["name"]).alias("name"),
            F.when(outer & ~token.startswith('"') & (seen["name"] == key), token).otherwise(seen["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).alias("depth"), none.alias("name"), none.alias("found"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), start, step)["found"]


def finite(x: Column) -> Column:
    """x when it is a finite double, else null (NaN compares above infinity)."""
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def decimal_text_value(text: Column) -> Column:
    """Double value of a string that holds a decimal number, else null.

    Text of any other form is extracted as an empty string, which casts to null; so ``text`` is computed only once.
    """
    return F.regexp_extract(text, DECIMAL_TEXT_PATTERN, 0).try_cast("double")


def parse_once(expr: Column) -> Column:
    """Mark an expensive parse so the optimizer evaluates it once per row.

    Without this, a filter on a column derived from a parse is pushed below
    the projection that computes it, and Catalyst copies the whole parse into
    the filter and into every consumer, so each row is parsed several times.
    A projection holding a non-deterministic expression is never looked
    through, and ``spark_partition_id() >= 0`` is always true.
    """
    return F.when(F.spark_partition_id() >= 0, expr)

"""JSON value expressions.

Response bodies and records arrive as JSON text. They are parsed once into
Spark's VARIANT type, which keeps decimals at full precision, and fields are
read from the VARIANT with explicit type checks: VARIANT casts coerce (the text
"7" reads as the number 7, 7.5 reads as 7), so every conversion below first
asks ``schema_of_variant`` what the JSON value really is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
DIGITS = r"^[0-9]+$"
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
ISO_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """Parse JSON text into VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(_col(text))


def with_parsed(df: DataFrame, text: Column | str, name: str) -> DataFrame:
    """``df`` with the VARIANT of ``text`` in column ``name``, parsed once for each row.

    A plain column would be parsed again wherever a later filter mentions it, because Spark moves filters before
    the projection; it does not move them before an explode.
    """
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() != name.lower()], F.explode(F.array(parse(text))).alias(name))


def first_char(text: Column | str) -> Column:
    """First non-white-space character of the text ('' when there is none)."""
    return F.regexp_extract(_col(text), r"^\s*(\S)", 1)


def is_object_text(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` is valid JSON whose top-level value is an object."""
    return parsed.isNotNull() & (first_char(text) == F.lit("{"))


def is_array_text(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` is valid JSON whose top-level value is an array."""
    return parsed.isNotNull() & (first_char(text) == F.lit("["))


def path_of(name: str) -> str:
    """VARIANT path selecting the top-level key ``name``."""
    if _IDENT.match(name):
        return f"$.{name}"
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field(v: Column, name: str) -> Column:
    """The value under top-level key ``name`` as VARIANT.

    SQL NULL means the key is absent (or ``v`` is not an object); a JSON null
    is a VARIANT null, see :func:`present`.
    """
    return F.try_variant_get(v, path_of(name), "variant")


def variant_type(x: Column) -> Column:
    """Spark type name of a VARIANT value, e.g. BIGINT, STRING, OBJECT<...>."""
    return F.schema_of_variant(x)


def present(x: Column) -> Column:
    """The value exists and is not JSON null."""
    return x.isNotNull() & ~F.is_variant_null(x)


def _is_integral(x: Column) -> Column:
    return variant_type(x).isin(*INTEGRAL_TYPES)


def _is_number(x: Column) -> Column:
    return _is_number_type(variant_type(x))


def _is_number_type(t: Column) -> Column:
    return t.isin(*INTEGRAL_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _is_string(x: Column) -> Column:
    return variant_type(x) == F.lit("STRING")


def _string_of(x: Column) -> Column:
    return F.try_variant_get(x, "$", "string")


def json_kind(x: Column) -> Column:
    """Kind of a JSON value: string, number, boolean, object, array; NULL for null or absent."""
    return F.when(present(x), kind_of_type(variant_type(x)))


def kind_of_type(t: Column) -> Column:
    """Kind of a JSON value, see :func:`json_kind`, from its :func:`variant_type`; NULL for NULL."""
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(_is_number_type(t), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def number_kind(raw: Column) -> Column:
    """'integer' for a number written without fraction or exponent, else 'fraction'.

    ``raw`` must be the number's JSON text as written (see
    ``pagewise.operators.records.raw_fields``): VARIANT normalises 35.0 to 35.
    """
    return F.when(raw.rlike(r"^-?[0-9]+$"), F.lit("integer")).otherwise(F.lit("fraction"))


def digit_string(x: Column) -> Column:
    """The value is a JSON string made only of ASCII digits."""
    return _is_string(x) & _string_of(x).rlike(DIGITS)


def as_bigint(x: Column) -> Column:
    """bigint from a JSON integer or a digit string, else NULL (no rounding)."""
    return (
        F.when(_is_integral(x), F.try_variant_get(x, "$", "bigint"))
        .when(digit_string(x), _string_of(x).try_cast("bigint"))
    )


def as_int(x: Column) -> Column:
    """int from a JSON integer or a digit string, else NULL (also on overflow)."""
    return (
        F.when(_is_integral(x), F.try_variant_get(x, "$", "int"))
        .when(digit_string(x), _string_of(x).try_cast("int"))
    )


def as_text(x: Column) -> Column:
    """The string of a JSON string value, unchanged; NULL for other kinds."""
    return F.when(_is_string(x), _string_of(x))


def as_bool(x: Column) -> Column:
    """Boolean of a JSON true or false, else NULL."""
    return F.when(variant_type(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def as_decimal(x: Column, precision: int = 38, scale: int = 9) -> Column:
    """Exact decimal from a JSON number or a numeric string, else NULL."""
    target = f"decimal({precision},{scale})"
    return (
        F.when(_is_number(x), F.try_variant_get(x, "$", target))
        .when(_is_string(x) & _string_of(x).rlike(NUMERIC_TEXT), _string_of(x).try_cast(target))
    )


def as_double(x: Column) -> Column:
    """double from a JSON number or a numeric string, else NULL."""
    return (
        F.when(_is_number(x), F.try_variant_get(x, "$", "double"))
        .when(_is_string(x) & _string_of(x).rlike(NUMERIC_TEXT), _string_of(x).try_cast("double"))
    )


def iso_timestamp(text: Column) -> Column:
    """Timestamp from ISO-8601 text; text without an offset is taken as UTC."""
    t = text
    return (
        F.when(t.rlike(ISO_DATE), F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp"))
        .when(t.rlike(ISO_DATETIME) & t.rlike(ISO_ZONE), t.try_cast("timestamp"))
        .when(t.rlike(ISO_DATETIME), F.concat(t, F.lit("Z")).try_cast("timestamp"))
    )


def as_timestamp(x: Column) -> Column:
    """Timestamp from a JSON string holding ISO-8601 text, else NULL."""
    # the text is asked for often, and is read from the value once
    return F.transform(F.array(as_text(x)), iso_timestamp)[0]


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def latency_ms(start: Column | str, end: Column | str) -> Column:
    """Milliseconds from ``start`` to ``end`` as double (microseconds / 1000)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / F.lit(1000.0)

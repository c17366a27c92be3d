"""Operators that turn response bodies into RECORD rows and typed tables.

Record selection follows the connector: a body object holding the key
``students`` (exact case) yields that array, even when it is empty; else the
key ``goals``; else the body itself is the data, one record for an object and
one per element for an array. Sibling fields beside the chosen array are
dropped. Records stay VARIANT until they are typed or written as text, so
numbers keep their full precision.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise.functions import json as J

RECORD_KEYS = ("students", "goals")


def _no_items() -> Column:
    return F.array().cast("array<variant>")


def _items(parsed: Column, key: str) -> Column:
    return F.coalesce(F.try_variant_get(parsed, J.path_of(key), "array<variant>"), _no_items())


def envelope_key(parsed: Column, is_object: Column, keys: Iterable[str] = RECORD_KEYS) -> Column:
    """The records key a body object holds ('students' before 'goals'), else NULL."""
    expr = None
    for key in keys:
        cond = is_object & J.field(parsed, key).isNotNull()
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr


def envelope_items(parsed: Column, is_object: Column, keys: Iterable[str] = RECORD_KEYS) -> Column:
    """Elements of the chosen records array; NULL when the body holds no records key.

    A null or non-array value under the key gives an empty array.
    """
    expr = None
    for key in keys:
        cond = is_object & J.field(parsed, key).isNotNull()
        expr = F.when(cond, _items(parsed, key)) if expr is None else expr.when(cond, _items(parsed, key))
    return expr


def passthrough_items(parsed: Column, is_object: Column, is_array: Column) -> Column:
    """The body as data: an object is one record, an array one per element."""
    return (
        F.when(is_array, F.coalesce(F.try_variant_get(parsed, "$", "array<variant>"), _no_items()))
        .when(is_object, F.array(parsed))
    )


def chosen_items(parsed: Column, is_object: Column, is_array: Column) -> Column:
    """Records of a body by the full rule: records key first, else passthrough."""
    return F.coalesce(envelope_items(parsed, is_object), passthrough_items(parsed, is_object, is_array))


def record_count(parsed: Column, is_object: Column, is_array: Column) -> Column:
    """Number of records the body yields (0 for invalid JSON or a scalar)."""
    return F.coalesce(F.size(chosen_items(parsed, is_object, is_array)), F.lit(0))


def explode_items(df: DataFrame, items: str, keep: Iterable[str]) -> DataFrame:
    """One row per element of the array column ``items``: ``pos`` (0-based) and ``item``."""
    return df.select(*keep, F.posexplode(items).alias("pos", "item"))


def record_text(item: Column) -> Column:
    """JSON text of a VARIANT record (keys sorted, numbers exact)."""
    return F.to_json(item)


# ---------------------------------------------------------------- typing


StudentFields = Callable[[Column], Column]


def student_fields(item: Column, legacy: bool = False) -> Column:
    """Typed student fields of one record; ``legacy`` also reads first_name, last_name, updated_at."""

    def pick(new: str, old: str) -> Column:
        x = J.field(item, new)
        return F.coalesce(x, J.field(item, old)) if legacy else x

    return F.struct(
        J.as_bigint(J.field(item, "id")).alias("id"),
        J.as_text(pick("firstName", "first_name")).alias("first_name"),
        J.as_text(pick("lastName", "last_name")).alias("last_name"),
        J.as_text(J.field(item, "email")).alias("email"),
        J.as_bigint(J.field(item, "institutionId")).alias("institution_id"),
        J.as_int(J.field(item, "grade")).alias("grade"),
        J.as_text(J.field(item, "status")).alias("status"),
        J.as_timestamp(pick("updatedAt", "updated_at")).alias("updated_at"),
        J.as_text(J.field(item, "externalId")).alias("external_id"),
    )


def goal_fields(item: Column, legacy: bool = False) -> Column:
    """Typed goal fields of one record; ``legacy`` also reads student_id and updated_at."""

    def pick(new: str, old: str) -> Column:
        x = J.field(item, new)
        return F.coalesce(x, J.field(item, old)) if legacy else x

    return F.struct(
        J.as_bigint(J.field(item, "id")).alias("id"),
        J.as_bigint(pick("studentId", "student_id")).alias("student_id"),
        J.as_text(J.field(item, "status")).alias("status"),
        J.as_bigint(J.field(item, "targetScore")).alias("target_score"),
        J.as_decimal(J.field(item, "currentScore")).alias("current_score"),
        J.as_timestamp(pick("updatedAt", "updated_at")).alias("updated_at"),
    )


def result_fields(item: Column) -> Column:
    """Typed assessment result fields of one record."""
    sections = J.field(item, "sections")
    return F.struct(
        J.as_bigint(J.field(item, "resultId")).alias("result_id"),
        J.as_bigint(J.field(item, "studentId")).alias("student_id"),
        J.as_text(J.field(item, "assessment")).alias("assessment"),
        J.as_double(J.field(item, "score")).alias("score"),
        J.as_timestamp(J.field(item, "takenAt")).alias("taken_at"),
        F.coalesce(F.size(F.try_variant_get(sections, "$", "array<variant>")), F.lit(0)).alias("sections"),
    )


# ---------------------------------------------------------------- declared schema


def _json_type_ok(x: Column, dtype: T.DataType) -> Column:
    """The present, non-null VARIANT value has the JSON type ``dtype`` demands."""
    t = J.variant_type(x)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return t.isin(*J.INTEGRAL_TYPES)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return t.isin(*J.INTEGRAL_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    if isinstance(dtype, T.StringType):
        return t == "STRING"
    if isinstance(dtype, T.BooleanType):
        return t == "BOOLEAN"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return (t == "STRING") & J.as_timestamp(x).isNotNull()
    if isinstance(dtype, T.ArrayType):
        elems = F.try_variant_get(x, "$", "array<variant>")
        return t.startswith("ARRAY") & F.forall(
            elems, lambda e: ~J.present(e) | _json_type_ok(e, dtype.elementType)
        )
    if isinstance(dtype, T.StructType):
        return t.startswith("OBJECT") & _struct_ok(x, dtype)
    raise TypeError(f"unsupported declared type {dtype.simpleString()}")


def _struct_ok(x: Column, schema: T.StructType) -> Column:
    ok = F.lit(True)
    for f in schema.fields:
        v = J.field(x, f.name)
        ok = ok & (~J.present(v) | _json_type_ok(v, f.dataType))
    return ok


def _typed_value(x: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return J.as_timestamp(x).cast(dtype)
    if isinstance(dtype, T.DateType):
        return J.as_timestamp(x).cast("date")
    if isinstance(dtype, T.StructType):
        return F.when(J.present(x), F.struct(*[_typed_value(J.field(x, f.name), f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        elems = F.try_variant_get(x, "$", "array<variant>")
        return F.transform(elems, lambda e: _typed_value(e, dtype.elementType))
    return F.when(J.present(x), F.try_variant_get(x, "$", dtype.simpleString()))


def apply_schema(records: DataFrame, schema: T.StructType, item: str = "item") -> tuple[DataFrame, DataFrame]:
    """Project VARIANT records onto a declared schema, without coercion.

    Returns ``(decoded, rejected)``. A record is rejected when a present,
    non-null declared field has the wrong JSON type (an integer field holding
    "123" or 1.5, a text field holding a number, a timestamp that is not
    ISO-8601 text). Absent and null fields give NULL; undeclared fields are
    dropped. Both outputs keep the other input columns; ``rejected`` carries
    the record text as ``record``.
    """
    x = F.col(item)
    keep = [c for c in records.columns if c != item]
    checked = records.withColumn("_ok", _struct_ok(x, schema))
    decoded = checked.filter("_ok").select(
        *keep, *[_typed_value(J.field(x, f.name), f.dataType).alias(f.name) for f in schema.fields]
    )
    rejected = checked.filter(~F.col("_ok")).select(*keep, record_text(x).alias("record"))
    return decoded, rejected


# ---------------------------------------------------------------- raw text and kinds


def raw_fields(text: Column) -> Column:
    """Top-level fields of a JSON object text as written: map of key to raw value text.

    String values lose their quotes, nested values stay JSON text, and numbers
    keep a fraction or exponent when one was written.
    """
    return F.from_json(text, "map<string,string>")


def field_kinds(records: DataFrame, text: str = "record", keep: Iterable[str] = ()) -> DataFrame:
    """One row per (record, top-level key): ``field``, ``kind`` and ``has_value``.

    kind is string, integer, fraction, boolean, object or array; NULL for a
    JSON null. Integer and fraction are told apart from the number's text.
    """
    keep = list(keep)
    parsed = J.with_parsed(records.select(*keep, raw_fields(F.col(text)).alias("_raw"), F.col(text).alias("_text")), "_text", "_parsed")
    values = F.try_variant_get("_parsed", "$", "map<string,variant>")
    exploded = parsed.select(*keep, "_raw", F.explode(values).alias("field", "_v"))
    # asked for once, as the kind depends on it in many places
    exploded = exploded.withColumn("_type", F.when(J.present(F.col("_v")), J.variant_type(F.col("_v"))))
    kind = J.kind_of_type(F.col("_type"))
    raw = F.element_at(F.col("_raw"), F.col("field"))
    return exploded.select(
        *keep,
        "field",
        F.when(kind == "number", J.number_kind(raw)).otherwise(kind).alias("kind"),
        F.col("_type").isNotNull().alias("has_value"),
    )


def record_texts_raw(body: Column, key: str) -> Column:
    """Elements of ``body[key]`` as JSON text written back by the JSON parser.

    Unlike VARIANT, the parser's text keeps ``35.0`` as a fraction; very long
    decimals lose digits, so use it for kinds, never for values.
    """
    return F.from_json(body, T.StructType([T.StructField(key, T.ArrayType(T.StringType()))]))[key]


# ---------------------------------------------------------------- output and union


def encode_records(df: DataFrame, columns: Iterable[str] | None = None, renames: dict[str, str] | None = None) -> DataFrame:
    """One JSON object per row, null fields written as null, timestamps as ISO-8601 UTC with microseconds."""
    cols = list(columns) if columns is not None else df.columns
    renames = renames or {}
    obj = F.struct(*[F.col(c).alias(renames.get(c, c)) for c in cols])
    opts = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        "timeZone": "UTC",
    }
    return df.select(F.to_json(obj, opts).alias("value"))


def concat_records(*batches: DataFrame) -> DataFrame:
    """UNION ALL of record batches by column name; missing columns become NULL, duplicates stay."""
    if not batches:
        raise ValueError("concat_records needs at least one batch, possibly empty")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------- RESPONSE to RECORD to typed rows


def unnest_records(responses: DataFrame, body: str = "body") -> DataFrame:
    """RECORD rows of successful responses: the records key's elements, else the body as data.

    Keeps every other input column and adds ``pos`` (0-based) and ``record``
    (JSON text, numbers at full precision). A successful body that is not
    valid JSON fails the action instead of giving no rows.
    """
    keep = [c for c in responses.columns if c not in (body, "headers", "reason")]
    v = J.parse(body)
    ok = responses.filter(F.col("status_code") < 400).withColumn("_v", v)
    ok = ok.filter(
        F.when(F.col("_v").isNull(), F.raise_error(F.lit("successful response is not valid JSON"))).otherwise(F.lit(True))
    )
    items = chosen_items(F.col("_v"), J.is_object_text(F.col(body), F.col("_v")), J.is_array_text(F.col(body), F.col("_v")))
    return ok.select(*keep, F.posexplode(items).alias("pos", "_item")).select(*keep, "pos", record_text(F.col("_item")).alias("record"))


def _kept_names(records: DataFrame, fields: Iterable[str], text: str) -> list[Column]:
    names = set(fields)
    return [F.col(c).alias("_" + c if c in names else c) for c in records.columns if c != text]


def decode_records(records: DataFrame, schema: T.StructType, mode: str = "FAILFAST", text: str = "record") -> DataFrame:
    """Typed rows of RECORD text under a declared schema, without coercion.

    ``FAILFAST`` fails the action on a record whose present field has the
    wrong JSON type; ``DROPMALFORMED`` leaves such records out (use
    :func:`apply_schema` to keep them apart). Other columns are kept, with a
    ``_`` prefix where a field has the same name.
    """
    item = J.parse(text)
    ok = _struct_ok(item, schema)
    if mode.upper() == "FAILFAST":
        checked = records.filter(F.when(~ok, F.raise_error(F.concat(F.lit("malformed record: "), F.col(text)))).otherwise(F.lit(True)))
    elif mode.upper() == "DROPMALFORMED":
        checked = records.filter(ok)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    kept = _kept_names(checked, schema.fieldNames(), text)
    return checked.select(*kept, *[_typed_value(J.field(item, f.name), f.dataType).alias(f.name) for f in schema.fields])


def infer_schema(records: DataFrame, text: str = "record") -> T.StructType:
    """One schema covering every record, inferred by Spark's JSON reader over all record texts.

    The texts are written as a text table in a new folder under the session's
    ``spark.checkpoint.dir`` (shared by the cluster) and inferred from there,
    so inference runs in the JVM on every executor and never re-reads the
    source. The folder is left for the checkpoint folder's own clean-up.
    """
    spark = records.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster before inferring a schema")
    folder = f"{base.rstrip('/')}/pagewise-inferred-{uuid.uuid4().hex}"
    records.select(F.col(text).cast("string")).write.text(folder)
    return spark.read.json(folder).schema


def infer_records(spark: Any, records: DataFrame, text: str = "record") -> DataFrame:
    """Typed rows with an inferred schema; no records gives no record columns."""
    schema = infer_schema(records, text)
    kept = _kept_names(records, schema.fieldNames(), text)
    if not schema.fields:
        return records.select(*kept)
    typed = records.select(*kept, F.from_json(F.col(text), schema).alias("_r"))
    return typed.select(*[c for c in typed.columns if c != "_r"], *[F.col("_r")[f].alias(f) for f in schema.fieldNames()])

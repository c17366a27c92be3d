"""The connector's status rules as column expressions.

A paged read takes the records of a response below 400 and moves on. A 500
whose JSON object body carries the message "token error" (any case, no
trimming) means the session token expired: log in again and repeat the page.
Any other 500 with a non-null message repeats the page. Everything else from
400 up ends the read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagewise.functions.json import (
    as_int,
    as_text,
    digit_string,
    field,
    present,
    variant_type,
)

OK = "ok"
TOKEN_EXPIRED = "token_expired"
RETRY = "retry"
FATAL = "fatal"
TOKEN_ERROR_TEXT = "token error"


def is_ok(status: Column) -> Column:
    return status < F.lit(400)


def message_of(parsed: Column) -> Column:
    """The body's top-level message as VARIANT (SQL NULL when absent)."""
    return field(parsed, "message")


def is_token_error(status: Column, is_object: Column, parsed: Column) -> Column:
    msg = message_of(parsed)
    return (
        (status == F.lit(500))
        & is_object
        & (variant_type(msg) == F.lit("STRING"))
        & (F.lower(as_text(msg)) == F.lit(TOKEN_ERROR_TEXT))
    )


def has_message(is_object: Column, parsed: Column) -> Column:
    return is_object & present(message_of(parsed))


def outcome(status: Column, is_object: Column, parsed: Column) -> Column:
    """'ok', 'token_expired', 'retry' or 'fatal' for one response."""
    return (
        F.when(is_ok(status), F.lit(OK))
        .when(is_token_error(status, is_object, parsed), F.lit(TOKEN_EXPIRED))
        .when((status == F.lit(500)) & has_message(is_object, parsed), F.lit(RETRY))
        .otherwise(F.lit(FATAL))
    )


def total_pages_int(parsed: Column) -> Column:
    """totalPages as int when it is a JSON integer or a digit string, else NULL."""
    return as_int(field(parsed, "totalPages"))


def total_pages_kind(parsed: Column) -> Column:
    """How totalPages is written: integer, digit_string, other_string, fractional, missing, other."""
    tp = field(parsed, "totalPages")
    t = variant_type(tp)
    return (
        F.when(~present(tp), F.lit("missing"))
        .when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        .when(digit_string(tp), F.lit("digit_string"))
        .when(t == "STRING", F.lit("other_string"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("fractional"))
        .otherwise(F.lit("other"))
    )


def fails_run(status: Column, page: Column, is_object: Column, parsed: Column) -> Column:
    """The response ends its read: a fatal status, or an ok paged page with an unusable totalPages."""
    fatal_status = (status >= F.lit(400)) & ~((status == F.lit(500)) & has_message(is_object, parsed))
    bad_total = is_ok(status) & page.isNotNull() & total_pages_int(parsed).isNull()
    return fatal_status | bad_total


def login_granted(status: Column, is_object: Column, parsed: Column) -> Column:
    """A login reply grants a session token: status below 400, JSON object, non-null token."""
    return is_ok(status) & is_object & present(field(parsed, "token"))


def login_failure_kind(status: Column, is_object: Column, parsed: Column) -> Column:
    """Why a login reply grants no token; NULL when it does grant one."""
    token = field(parsed, "token")
    return (
        F.when(status >= F.lit(400), F.lit("http_error"))
        .when(~is_object, F.lit("not_json"))
        .when(token.isNull(), F.lit("no_token"))
        .when(F.is_variant_null(token), F.lit("null_token"))
    )

"""Read configurations and request tables.

A read is configured by an api_endpoints row. Before any request the
configuration is checked in the connector's order (method, URL, token, then
pagination), and paging defaults are resolved. Parameterized endpoints fan
out over driving rows (institutions), one request per row, and paged runs
expand into one request per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.sources import capture as C

DEFAULT_PAGE = 1
DEFAULT_LIMIT = 500
INSTITUTION_PLACEHOLDER = "{institution_id}"


def _empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def blank(c: Column) -> Column:
    """NULL or white space only."""
    return c.isNull() | c.rlike(r"^\s*$")


def pagination_fields(pagination: Column) -> tuple[Column, Column, Column]:
    """(valid, page, limit) of pagination JSON text; page and limit default to 1 and 500.

    Valid means a JSON object whose page and limit, where present, are
    integers or digit strings.
    """
    v = J.parse(pagination)
    page, limit = J.field(v, "page"), J.field(v, "limit")
    valid = (
        J.is_object_text(pagination, v)
        & (page.isNull() | J.as_int(page).isNotNull())
        & (limit.isNull() | J.as_int(limit).isNotNull())
    )
    return (
        valid,
        F.coalesce(J.as_int(page), F.lit(DEFAULT_PAGE)),
        F.coalesce(J.as_int(limit), F.lit(DEFAULT_LIMIT)),
    )


def validate_endpoints(endpoints: DataFrame) -> DataFrame:
    """Adds config_error, paged, start_page and page_size to each configuration row.

    config_error is the first of: missing http_method, missing url, missing
    token (NULL or empty; white space counts as content), invalid pagination.
    """
    pag = F.col("pagination")
    valid, page, limit = pagination_fields(pag)
    paged = ~blank(pag)
    error = (
        F.when(_empty(F.col("http_method")), F.lit("missing http_method"))
        .when(_empty(F.col("url_template")), F.lit("missing url"))
        .when(_empty(F.col("token")), F.lit("missing token"))
        .when(paged & ~valid, F.lit("invalid pagination"))
    )
    return (
        endpoints.withColumn("config_error", error)
        .withColumn("paged", paged)
        .withColumn("start_page", F.when(paged & valid, page))
        .withColumn("page_size", F.when(paged & valid, limit))
    )


def endpoint_config_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every read configuration with its first configuration error and resolved paging."""
    eps = validate_endpoints(C.read(spark, folder, "api_endpoints"))
    return eps.select("endpoint_id", "name", "config_error", "paged", "start_page", "page_size")


def distinct_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """institutions with repeated rows once (rows sharing institution_id are copies)."""
    return C.read(spark, folder, "institutions").dropDuplicates(["institution_id"])


def parameterized_endpoints(spark: SparkSession, folder: str, driving: str = "institution_id") -> DataFrame:
    """Enabled endpoints driven by column ``driving``, validated; a small, checked broadcast."""
    eps = validate_endpoints(C.read(spark, folder, "api_endpoints")).filter(
        (F.col("parameterized_by") == driving) & F.col("enabled")
    )
    return C.broadcast_checked(eps)


def fill_template(template: Column, placeholder: str, value: Column) -> Column:
    """Replace every ``placeholder`` in ``template`` by ``value``, percent-encoded; a NULL value leaves it as written."""
    encoded = F.replace(F.url_encode(value), F.lit("+"), F.lit("%20"))
    return F.replace(template, F.lit(placeholder), F.coalesce(encoded, F.lit(placeholder)))


def build_requests(driving_rows: DataFrame, endpoints: DataFrame, driving: str = "institution_id") -> DataFrame:
    """One request per (endpoint, driving row): the endpoint's URL template filled from the row.

    The fan-out is an equi-join on the driving column's name, so each driving
    row meets only the endpoints parameterized by that column. The result can be
    passed to ``pagewise.sources.rest.fetch``.
    """
    rows = driving_rows.select(F.col(driving).alias("_value")).withColumn("parameterized_by", F.lit(driving))
    pairs = rows.join(endpoints, "parameterized_by")
    value = F.col("_value").cast("string")
    return pairs.select(
        F.concat_ws(":", F.col("endpoint_id").cast("string"), value).alias("request_id"),
        "endpoint_id",
        F.col("_value").alias(driving),
        "http_method",
        "header_json",
        "body",
        fill_template(F.col("url_template"), "{" + driving + "}", value).alias("url"),
        "config_error",
        "start_page",
        "page_size",
        "concurrency",
    )


def request_build(spark: SparkSession, folder: str) -> DataFrame:
    """One request per institution and enabled institution-parameterized endpoint."""
    requests = build_requests(distinct_institutions(spark, folder), parameterized_endpoints(spark, folder))
    return requests.drop("header_json", "concurrency")


def page_url(base: Column, limit: Column, page: Column) -> Column:
    """Base URL cut before any '#', then '&' or '?', then limit and page appended (limit first)."""
    cut = F.split_part(base, F.lit("#"), F.lit(1))
    sep = F.when(F.instr(cut, "?") > 0, F.lit("&")).otherwise(F.lit("?"))
    return F.concat(cut, sep, F.lit("limit="), limit.cast("string"), F.lit("&page="), page.cast("string"))


def expand_pages(requests: DataFrame, start: str, total: str, limit: str, url: str) -> DataFrame:
    """One row per page from ``start`` to max(start, total), with the page URL in ``url``."""
    pages = F.sequence(F.col(start), F.greatest(F.col(start), F.coalesce(F.col(total), F.col(start))))
    out = requests.withColumn("page", F.explode(pages))
    return out.withColumn(url, page_url(F.col(url), F.col(limit), F.col("page")))


def request_expand_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One request row per page of each paged run, from its start page to its first reported total."""
    from pagewise.operators import responses as P

    eps = validate_endpoints(C.read(spark, folder, "api_endpoints")).filter(
        F.col("config_error").isNull() & F.col("paged")
    ).select("endpoint_id", "url_template")
    runs = C.read(spark, folder, "fetch_runs").join(C.broadcast_checked(eps), "endpoint_id")
    _, page, limit = pagination_fields(F.col("pagination"))
    runs = runs.select(
        "run_id", "institution_id", "url_template", page.alias("S"), limit.alias("L")
    )
    pr = C.read(spark, folder, "page_responses").filter(F.col("status_code") < 400).join(
        runs.select("run_id", "S"), "run_id"
    ).filter(F.col("page") == F.col("S"))
    facts = P.response_facts(pr)
    first = facts.groupBy("run_id").agg(F.min(F.struct("requested_at", "response_id", "total_pages")).alias("f"))
    with_total = runs.join(first.select("run_id", F.col("f.total_pages").alias("T")), "run_id").filter(
        F.col("T").isNotNull()
    )
    filled = with_total.withColumn(
        "url", fill_template(F.col("url_template"), INSTITUTION_PLACEHOLDER, F.col("institution_id").cast("string"))
    )
    return expand_pages(filled, "S", "T", "L", "url").select("run_id", F.col("page").cast("int"), "url")

"""The ``paged_rest`` data source: paged, token-protected JSON APIs read on executors.

``spark.read.format("paged_rest")`` emits one RESPONSE row per HTTP response
that a read keeps: ``request_id, page, status_code, reason, headers, body``.

* Login: the configured token is exchanged for a session token with a
  bodiless POST to ``auth_url``; only that request carries the configured
  token. Planning logs in once and hands the session token to every task.
* Paging: pagination ``{}`` means paged from page 1 with 500 records per page;
  ``{"page": p, "limit": n}`` starts at page p, so earlier pages are never
  requested. ``limit`` and ``page`` are appended to the URL after ``?`` or
  ``&`` (any ``#fragment`` is cut first). The start page is always fetched and
  kept; ``totalPages`` is re-read from every successful page.
* Planning fetches the start page, reads ``totalPages`` and splits the
  remaining pages into ranges, one per input partition. A read page by page
  ends at the first page whose own total is not above it. The last range ends
  there, or reads on while the total grows. If the total shrinks so far that the read
  would have ended in an earlier range, a plain scan fails; :func:`read_rest` and
  :func:`fetch` keep exactly the pages up to that end instead.
* Status rules per response: below 400 is kept; 500 whose JSON object body
  has the message "token error" (any case, untrimmed) logs in again and
  repeats the page; 500 with any other non-null message repeats the page;
  everything else from 400 up fails the read. Repeats per page are capped by
  ``max_retries`` with exponential backoff, then the read fails.

Task retries repeat requests, so endpoints must be safe to repeat. Actions
rerun the fetch; persist or checkpoint the responses when they feed more
than one action.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pagewise.functions import json as J
from pagewise.sources.transport import Reply, Transport, open_transport

DEFAULT_PAGE = 1
DEFAULT_LIMIT = 500
DEFAULT_PARTITIONS = 4
DEFAULT_RETRIES = 3
TOKEN_ERROR_TEXT = "token error"

HEADERS_TYPE = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))
RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("headers", HEADERS_TYPE),
    T.StructField("body", T.StringType()),
])
#: The same with the page total each response reported.
FETCH_SCHEMA = T.StructType([*RESPONSE_SCHEMA.fields, T.StructField("total_pages", T.IntegerType())])


class ConfigError(ValueError):
    """A read configuration that cannot run; raised before any request."""


class ReadError(RuntimeError):
    """A read that failed: login refused, fatal response, unusable page total or retries exhausted."""


# ---------------------------------------------------------------- options


@dataclass(frozen=True)
class ReadOptions:
    url: str
    http_method: str
    token: str
    auth_url: str
    paged: bool
    start_page: int
    page_size: int
    headers: dict[str, str]
    body: str | None
    request_id: str
    max_retries: int = DEFAULT_RETRIES
    backoff_s: float = 1.0
    auth_prefix: str = "Bearer "
    num_partitions: int = DEFAULT_PARTITIONS
    transport: str = "http"
    request_log: str | None = None
    with_totals: bool = False


def _int_value(v: Any) -> int | None:
    """An int from a JSON integer or a digit string, else None."""
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.isascii() and v.isdigit():
        return int(v)
    return None


def parse_pagination(text: str | None) -> tuple[bool, int, int]:
    """(paged, start_page, page_size); blank text is unpaged. Raises ConfigError when malformed."""
    if text is None or not text.strip():
        return False, DEFAULT_PAGE, DEFAULT_LIMIT
    try:
        obj = json.loads(text)
    except ValueError as e:
        raise ConfigError("invalid pagination: not JSON") from e
    if not isinstance(obj, dict):
        raise ConfigError("invalid pagination: not a JSON object")
    out = []
    for key, default in (("page", DEFAULT_PAGE), ("limit", DEFAULT_LIMIT)):
        if key not in obj:
            out.append(default)
            continue
        v = _int_value(obj[key])
        if v is None:
            raise ConfigError(f"invalid pagination: {key} is not an integer")
        out.append(v)
    return True, out[0], out[1]


def read_options(options: dict[str, str]) -> ReadOptions:
    """Checks a configuration in order (method, URL, token, pagination) and resolves defaults.

    Data source option keys arrive lower-cased.
    """
    o = {k.lower(): v for k, v in options.items()}
    for key, name in (("httpmethod", "http_method"), ("url", "url"), ("token", "token")):
        if not o.get(key):
            raise ConfigError(f"missing {name}")
    if not o.get("auth_url"):
        raise ConfigError("missing auth_url")
    paged, page, limit = parse_pagination(o.get("pagination"))
    headers = json.loads(o["headerjson"]) if o.get("headerjson") else {}
    return ReadOptions(
        url=o["url"], http_method=o["httpmethod"].upper(), token=o["token"], auth_url=o["auth_url"],
        paged=paged, start_page=page, page_size=limit, headers={str(k): str(v) for k, v in headers.items()},
        body=o.get("body") or None, request_id=o.get("request_id") or o["url"],
        max_retries=int(o.get("max_retries", DEFAULT_RETRIES)), backoff_s=float(o.get("backoff_s", 1.0)),
        auth_prefix=o.get("auth_prefix", "Bearer "), num_partitions=int(o.get("num_partitions", DEFAULT_PARTITIONS)),
        transport=o.get("transport", "http"), request_log=o.get("request_log") or None,
        with_totals=o.get("with_totals", "").lower() == "true",
    )


def page_url(url: str, limit: int, page: int) -> str:
    """The URL cut before any '#', then '&' or '?', then ``limit`` and ``page`` (limit first)."""
    base = url.split("#", 1)[0]
    sep = "&" if "?" in base else "?"
    return f"{base}{sep}limit={limit}&page={page}"


# ---------------------------------------------------------------- response rules


def _json(body: str) -> Any:
    try:
        return json.loads(body)
    except ValueError:
        return None


def classify(reply: Reply) -> str:
    """'ok', 'token_expired', 'retry' or 'fatal' (the same rule as the SQL classifier)."""
    if reply.status < 400:
        return "ok"
    if reply.status == 500:
        obj = _json(reply.body)
        if isinstance(obj, dict) and obj.get("message") is not None:
            msg = obj["message"]
            if isinstance(msg, str) and msg.lower() == TOKEN_ERROR_TEXT:
                return "token_expired"
            return "retry"
    return "fatal"


def total_pages(reply: Reply, page: int) -> int:
    """totalPages of an ok paged body; an unusable value fails the read and names the page."""
    obj = _json(reply.body)
    if obj is None:
        raise ReadError(f"page {page}: successful response is not valid JSON")
    value = _int_value(obj.get("totalPages")) if isinstance(obj, dict) else None
    if value is None:
        raise ReadError(f"page {page}: totalPages is missing or not an integer")
    return value


class Client:
    """Login, fetch and the status rules over one transport; one instance per task."""

    def __init__(self, opts: ReadOptions, transport: Transport, session_token: str | None = None):
        self.opts = opts
        self.transport = transport
        self.session_token = session_token

    def login(self) -> str:
        headers = {"Accept": "*/*", "Authorization": f"{self.opts.auth_prefix}{self.opts.token}"}
        reply = self.transport.send("POST", self.opts.auth_url, headers, None)
        obj = _json(reply.body)
        if reply.status >= 400 or not isinstance(obj, dict) or obj.get("token") is None:
            raise ReadError(f"login refused with status {reply.status}")
        self.session_token = str(obj["token"])
        return self.session_token

    def fetch(self, url: str) -> Reply:
        """One page under the status rules: re-login on token errors, bounded repeats, fail otherwise."""
        if self.session_token is None:
            self.login()
        repeats = 0
        while True:
            headers = {"Accept": "application/json", **self.opts.headers,
                       "Authorization": f"{self.opts.auth_prefix}{self.session_token}"}
            if self.opts.body:
                headers.setdefault("Content-Type", "application/json; charset=utf-8")
            reply = self.transport.send(self.opts.http_method, url, headers, self.opts.body)
            kind = classify(reply)
            if kind == "ok":
                return reply
            if kind == "fatal":
                raise ReadError(f"{self.opts.request_id}: status {reply.status} {reply.reason}")
            if repeats >= self.opts.max_retries:
                raise ReadError(f"{self.opts.request_id}: gave up after {repeats} repeats ({kind})")
            repeats += 1
            if kind == "token_expired":
                self.login()
            else:
                time.sleep(self.opts.backoff_s * (2 ** (repeats - 1)))


def _row(request_id: str, page: int | None, reply: Reply, *total: int | None) -> tuple:
    return (request_id, page, reply.status, reply.reason, [(k, v) for k, v in reply.headers], reply.body, *total)


def pages_until_end(responses: DataFrame) -> DataFrame:
    """``responses`` without the pages that a read page by page would not have asked for; drops ``total_pages``.

    Such a read ends at the first page whose total is not above it, whatever later pages say.
    """
    ends = responses.filter(F.col("total_pages") <= F.col("page")).groupBy("request_id").agg(F.min("page").alias("_end"))
    kept = responses.join(ends, "request_id", "left").filter(F.col("_end").isNull() | (F.col("page") <= F.col("_end")))
    return kept.select([c for c in responses.columns if c != "total_pages"])


# ---------------------------------------------------------------- data source


class PageRange(InputPartition):
    """Pages ``first``..``last`` of one read, the session token, and the start reply if planning fetched it."""

    def __init__(self, first: int | None, last: int | None, token: str, open_end: bool, start: tuple | None = None):
        super().__init__((first, last))
        self.first, self.last, self.token, self.open_end, self.start = first, last, token, open_end, start


def plan_ranges(start_page: int, total: int, n: int) -> list[tuple[int, int]]:
    """Pages after the start page up to ``total``, split into at most ``n`` contiguous ranges."""
    rest = total - start_page
    if rest <= 0:
        return []
    n = max(1, min(n, rest))
    size = math.ceil(rest / n)
    return [(p, min(p + size - 1, total)) for p in range(start_page + 1, total + 1, size)]


class PagedRestReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.opts = read_options(options)

    def partitions(self) -> list[PageRange]:
        o = self.opts
        transport = open_transport(o.transport, o.request_log)
        try:
            client = Client(o, transport)
            token = client.login()
            if not o.paged:
                return [PageRange(None, None, token, False)]
            reply = client.fetch(page_url(o.url, o.page_size, o.start_page))
            total = total_pages(reply, o.start_page)
            start = self._response(o.start_page, reply, total)
            ranges = plan_ranges(o.start_page, total, o.num_partitions)
            if not ranges:
                # only the start page: an empty range that carries the start reply
                return [PageRange(o.start_page + 1, o.start_page, client.session_token, False, start)]
            parts = [PageRange(a, b, client.session_token, i == len(ranges) - 1) for i, (a, b) in enumerate(ranges)]
            parts[0].start = start
            return parts
        finally:
            transport.close()

    def _response(self, page: int | None, reply: Reply, total: int | None) -> tuple:
        return _row(self.opts.request_id, page, reply, *([total] if self.opts.with_totals else []))

    def read(self, partition: PageRange) -> Iterator[tuple]:
        o = self.opts
        transport = open_transport(o.transport, o.request_log)
        try:
            client = Client(o, transport, partition.token)
            if partition.first is None:
                yield self._response(None, client.fetch(o.url), None)
                return
            if partition.start is not None:
                yield partition.start
            page, last = partition.first, partition.last
            while page <= last:
                reply = client.fetch(page_url(o.url, o.page_size, page))
                total = total_pages(reply, page)
                if partition.open_end:
                    last = total  # it may grow or shrink while reading
                elif total <= page and not o.with_totals:
                    raise ReadError(f"page {page}: totalPages shrank to {total} while later pages were read in parallel")
                yield self._response(page, reply, total)
                page += 1
        finally:
            transport.close()


class PagedRestDataSource(DataSource):
    """``spark.read.format("paged_rest")``: RESPONSE rows of one paged or unpaged read."""

    @classmethod
    def name(cls) -> str:
        return "paged_rest"

    def schema(self) -> T.StructType:
        return FETCH_SCHEMA if read_options(self.options).with_totals else RESPONSE_SCHEMA

    def reader(self, schema: T.StructType) -> PagedRestReader:
        return PagedRestReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``paged_rest`` available to ``spark.read.format``."""
    spark.dataSource.register(PagedRestDataSource)


def _source_options(url: str, http_method: str, token: str, auth_url: str, pagination: dict | None, **extra: Any) -> dict[str, str]:
    opts = {"url": url, "httpMethod": http_method, "token": token, "auth_url": auth_url}
    if pagination is not None:
        opts["pagination"] = json.dumps(pagination)
    for k, v in extra.items():
        if v is not None:
            opts[k] = json.dumps(v) if isinstance(v, dict) else str(v)
    return opts


def scan(spark: SparkSession, url: str, http_method: str, token: str, auth_url: str, pagination: dict | None = None, **extra: Any) -> DataFrame:
    """RESPONSE rows of one read (configuration checked on the driver before any request)."""
    opts = _source_options(url, http_method, token, auth_url, pagination, **extra)
    read_options(opts)
    register(spark)
    return spark.read.format("paged_rest").options(**opts).load()


def read_rest(
    spark: SparkSession, url: str, http_method: str, token: str, auth_url: str,
    pagination: dict | None = None, schema: T.StructType | None = None, **extra: Any,
) -> DataFrame:
    """Typed records of one read: the scan, then unnesting, then a declared or inferred schema.

    The responses are checkpointed, so the API is read once, and the pages are those that a read
    page by page returns, even if the total changes meanwhile. With a declared schema a record of the wrong JSON
    type fails the action; without one, the schema is inferred from every record by ``spark.read.json``.
    """
    from pagewise.operators import records as R

    fetched = scan(spark, url, http_method, token, auth_url, pagination, with_totals=True, **extra)
    responses = pages_until_end(fetched.checkpoint(eager=True))
    recs = R.unnest_records(responses)
    if schema is not None:
        return R.decode_records(recs, schema)
    return R.infer_records(spark, recs)


# ---------------------------------------------------------------- fan-out over a request table

#: Columns of a request table that say how to send a request; all others are carried along.
REQUEST_COLUMNS = ("request_id", "http_method", "url", "start_page", "page_size", "body", "header_json", "concurrency", "config_error")
#: Replies are handed on after so many characters.
REPLY_CHARS = 8 << 20


def _fetcher(token: str, auth_url: str, opts: dict[str, Any], first: bool):
    def replies(r: Any, transport: Transport, session: str | None) -> Iterator[tuple[tuple, str]]:
        """Rows of one request, each with the session token then in use."""
        paged = not pd.isna(r.start_page)
        o = read_options({
            **{k: str(v) for k, v in opts.items() if v is not None},
            **{k: v for k, v in (("body", r.body), ("headerjson", r.header_json)) if v},
            "url": r.url, "httpmethod": r.http_method, "token": token, "auth_url": auth_url, "request_id": r.request_id,
            "pagination": json.dumps({"page": int(r.start_page), "limit": int(r.page_size)}) if paged else None,
        })
        client = Client(o, transport, session)
        if not paged:
            reply = client.fetch(o.url)
            yield _row(o.request_id, None, reply, None), client.session_token
            return
        page = last = int(r.start_page) if first else int(r.page)
        while page <= last:
            reply = client.fetch(page_url(o.url, o.page_size, page))
            total = total_pages(reply, page)
            if not first and r.open_end:
                last = total
            yield _row(o.request_id, page, reply, total), client.session_token
            page += 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = open_transport(opts.get("transport"), opts.get("request_log"))
        session: str | None = None
        rows: list[tuple] = []
        frame = lambda: pd.DataFrame(rows, columns=FETCH_SCHEMA.fieldNames()).astype({"page": "Int32", "total_pages": "Int32"})
        try:
            chars = 0
            for pdf in batches:
                for r in pdf.itertuples(index=False):
                    for row, session in replies(r, transport, session):
                        rows.append(row)
                        chars += len(row[5])
                        if chars > REPLY_CHARS:
                            yield frame()
                            rows, chars = [], 0
            yield frame()
        finally:
            transport.close()

    return run


def check_requests(requests: DataFrame) -> DataFrame:
    """``requests`` with ``request_error``: why a request can't be sent, else NULL.

    The first of: the row's own ``config_error``, a missing id, method or URL, a placeholder left in the URL, headers
    that are no JSON object, a start page without page size, and an id that several rows share.
    """
    has = lambda c: c in requests.columns
    empty = lambda c: F.col(c).isNull() | (F.col(c) == "")
    error = F.when(F.col("config_error").isNotNull(), F.col("config_error")) if has("config_error") else F.when(F.lit(False), "")
    for column in ("request_id", "http_method", "url"):
        error = error.when(empty(column), f"missing {column}")
    error = error.when(F.col("url").rlike(r"\{\w+\}"), F.concat(F.lit("no value for "), F.regexp_extract("url", r"\{\w+\}", 0)))
    if has("header_json"):
        error = error.when(~empty("header_json") & ~J.is_object_text(F.col("header_json"), J.parse("header_json")), "invalid header_json")
    error = error.when(F.col("start_page").isNotNull() & F.col("page_size").isNull(), "missing page_size")
    error = error.when(F.count("*").over(Window.partitionBy("request_id")) > 1, "repeated request_id")
    return requests.withColumn("request_error", error)


def deal(requests: DataFrame, concurrency: int, group: str, *keys: str) -> DataFrame:
    """``requests`` spread over at most ``concurrency`` tasks, and those of one ``group`` over at most their own ``concurrency``.

    A task sends one request at a time, so both bound the requests in flight.
    """
    own = F.least(F.greatest(F.coalesce("concurrency", F.lit(concurrency)), F.lit(1)), F.lit(concurrency))
    return requests.repartition(concurrency, F.col(group), F.pmod(F.xxhash64(*keys), own))


def fetch(
    requests: DataFrame, token: str, auth_url: str, concurrency: int = DEFAULT_PARTITIONS,
    rejected: str | None = None, group: str = "endpoint_id", **extra: Any,
) -> DataFrame:
    """RESPONSE rows for every row of a REQUEST table, at most ``concurrency`` requests at a time.

    ``requests`` holds request_id, http_method, url, start_page and page_size (NULL for unpaged), and may hold body,
    header_json (both are sent) and concurrency (the most requests at a time for rows that share ``group``, where there
    is such a column). All its other columns are carried along, behind a ``_`` if a response has a column of that name.

    Requests that can't be sent (see :func:`check_requests`) are appended to the Parquet table ``rejected`` with their
    ``request_error``. Without that path they raise ``ConfigError``. Both happen before anything is sent.

    Stage one fetches each start page; the reported totals expand into one row per remaining page, and stage two
    fetches those, so one large read spreads over tasks. The task holding a read's last page keeps going if the total
    grows, and pages past the end of a read page by page are dropped. Each task logs in once and renews its
    own session token. Both stages are checkpointed, so each page is fetched once per job.
    """
    checked = check_requests(requests).checkpoint(eager=True)
    bad = checked.filter("request_error is not null")
    if rejected:
        bad.write.mode("append").parquet(rejected)
    elif example := bad.select("request_id", "request_error").first():
        raise ConfigError(f"request {example['request_id']}: {example['request_error']}")
    valid = checked.filter("request_error is null").drop("request_error")
    text = lambda c: F.col(c) if c in valid.columns else F.lit(None).cast("string").alias(c)
    whole = F.col(group).cast("string") if group in valid.columns else F.lit("")
    limit = F.col("concurrency").cast("int") if "concurrency" in valid.columns else F.lit(None).cast("int")
    sent = valid.select("request_id", "http_method", "url", "start_page", "page_size", text("body"), text("header_json"), limit.alias("concurrency"), whole.alias("_group"))

    first = deal(sent, concurrency, "_group", "request_id").mapInPandas(_fetcher(token, auth_url, extra, True), FETCH_SCHEMA).checkpoint(eager=True)
    more = first.filter(F.col("total_pages") > F.col("page")).select("request_id", F.col("total_pages").alias("last_page"))
    pages = sent.join(more, "request_id").withColumn("page", F.explode(F.sequence(F.col("start_page") + 1, F.col("last_page"))))
    # only the row of the reported last page may read on if the total grows
    pages = pages.withColumn("open_end", F.col("page") == F.col("last_page"))
    rest = deal(pages, concurrency, "_group", "request_id", "page").mapInPandas(_fetcher(token, auth_url, extra, False), FETCH_SCHEMA).checkpoint(eager=True)
    out = pages_until_end(first.unionByName(rest))
    carried = [c for c in valid.columns if c not in REQUEST_COLUMNS]
    if not carried:
        return out
    taken = set(RESPONSE_SCHEMA.fieldNames())
    return out.join(valid.select("request_id", *[F.col(c).alias(f"_{c}" if c in taken else c) for c in carried]), "request_id", "left")

"""The paged_rest source against recorded replies: paging, login, token refresh, retries, fan-out."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise.operators import records
from pagewise.plans import config
from pagewise.sources import rest

API = "https://api.example.test/v1/students"
AUTH = "https://api.example.test/login"
# made up for the test: a configured admin token and session tokens
ADMIN_TOKEN = "admin-secret-123"


def reply(body, status=200, reason="OK", headers=()):
    return {"status": status, "reason": reason, "headers": [list(h) for h in headers], "body": body if isinstance(body, str) else json.dumps(body)}


def login_ok(n=1):
    return [reply({"token": f"sess-{i}", "expiresIn": 60}) for i in range(n)]


def page_body(page, total, students, key="students"):
    return {"totalPages": total, "page": page, key: students}


def write_replies(tmp_path, replies):
    p = tmp_path / "replies.json"
    p.write_text(json.dumps(replies))
    return str(p)


def log_lines(path):
    try:
        with open(path) as f:
            return [json.loads(x) for x in f]
    except FileNotFoundError:
        return []


def scan(spark, tmp_path, replies, pagination, **extra):
    path = write_replies(tmp_path, replies)
    log = str(tmp_path / "requests.log")
    df = rest.scan(spark, API, "get", ADMIN_TOKEN, AUTH, pagination, transport=f"replay:{path}", request_log=log, backoff_s=0, **extra)
    return df, log


def test_paged_scan_reads_every_page_and_sends_admin_token_only_to_login(spark, tmp_path):
    replies = {f"POST {AUTH}": login_ok(5)}
    for p in range(1, 6):
        replies[f"GET {API}?limit=2&page={p}"] = [reply(page_body(p, 5, [{"id": p * 10}, {"id": p * 10 + 1}]))]
    df, log = scan(spark, tmp_path, replies, {"limit": 2}, num_partitions=3)
    rows = sorted((r.page, r.status_code) for r in df.collect())
    assert rows == [(p, 200) for p in range(1, 6)]
    lines = log_lines(log)
    assert all(x["headers"]["Authorization"] == "<redacted>" for x in lines)
    login_calls = [x for x in lines if x["url"] == AUTH]
    assert login_calls and all(x["method"] == "POST" for x in login_calls)
    data_urls = sorted(x["url"] for x in lines if x["url"] != AUTH)
    assert data_urls == sorted(f"{API}?limit=2&page={p}" for p in range(1, 6))


def test_resume_from_page_never_requests_earlier_pages(spark, tmp_path):
    replies = {f"POST {AUTH}": login_ok(5)}
    for p in range(1, 6):
        replies[f"GET {API}?limit=3&page={p}"] = [reply(page_body(p, 5, [{"id": p}]))]
    df, log = scan(spark, tmp_path, replies, {"page": 3, "limit": 3})
    assert sorted(r.page for r in df.collect()) == [3, 4, 5]
    urls = {x["url"] for x in log_lines(log)}
    assert not any(u.endswith("page=1") or u.endswith("page=2") for u in urls)


def test_start_page_kept_when_total_is_below_it(spark, tmp_path):
    replies = {f"POST {AUTH}": login_ok(), f"GET {API}?limit=500&page=4": [reply(page_body(4, 0, [{"id": 1}]))]}
    df, _ = scan(spark, tmp_path, replies, {"page": "4"})
    assert [(r.page, r.status_code) for r in df.collect()] == [(4, 200)]


def test_token_error_relogs_in_and_repeats_the_page(spark, tmp_path):
    replies = {
        f"POST {AUTH}": login_ok(4),
        f"GET {API}?limit=500&page=1": [reply(page_body(1, 2, [{"id": 1}]))],
        f"GET {API}?limit=500&page=2": [reply({"message": "Token Error"}, 500, "Server Error"), reply(page_body(2, 2, [{"id": 2}]))],
    }
    df, log = scan(spark, tmp_path, replies, {}, num_partitions=1)
    assert sorted((r.page, r.status_code) for r in df.collect()) == [(1, 200), (2, 200)]
    lines = log_lines(log)
    assert sum(1 for x in lines if x["url"] == AUTH) >= 2


def test_padded_token_message_is_a_plain_retry_and_retries_stop_at_the_cap(spark, tmp_path):
    replies = {
        f"POST {AUTH}": login_ok(),
        f"GET {API}?limit=500&page=1": [reply({"message": " token error"}, 500, "Server Error")],
    }
    df, log = scan(spark, tmp_path, replies, {}, max_retries=2)
    with pytest.raises(Exception, match="gave up after 2 repeats"):
        df.collect()
    lines = log_lines(log)
    assert sum(1 for x in lines if x["url"] != AUTH) == 3
    assert sum(1 for x in lines if x["url"] == AUTH) == 1


@pytest.mark.parametrize("status,body", [(500, {}), (500, {"message": None}), (500, "<html>oops</html>"), (401, ""), (429, {"message": "slow down"})])
def test_fatal_responses_fail_the_read(spark, tmp_path, status, body):
    replies = {f"POST {AUTH}": login_ok(), f"GET {API}?limit=500&page=1": [reply(body, status, "Error")]}
    df, _ = scan(spark, tmp_path, replies, {})
    with pytest.raises(Exception, match="status"):
        df.collect()


def test_missing_total_pages_fails_with_the_page(spark, tmp_path):
    replies = {f"POST {AUTH}": login_ok(), f"GET {API}?limit=500&page=1": [reply({"students": [{"id": 1}], "totalPages": 2.5})]}
    df, _ = scan(spark, tmp_path, replies, {})
    with pytest.raises(Exception, match="page 1"):
        df.collect()


@pytest.mark.parametrize("body", [{"token": None}, {}, "<html>bad gateway</html>"])
def test_login_without_token_fails(spark, tmp_path, body):
    replies = {f"POST {AUTH}": [reply(body)], f"GET {API}": [reply([{"id": 1}])]}
    df, log = scan(spark, tmp_path, replies, None)
    with pytest.raises(Exception, match="login refused"):
        df.collect()
    assert all(x["url"] == AUTH for x in log_lines(log))


def test_configuration_errors_come_before_any_request(spark, tmp_path):
    with pytest.raises(rest.ConfigError, match="missing http_method"):
        rest.scan(spark, API, "", ADMIN_TOKEN, AUTH, {})
    with pytest.raises(rest.ConfigError, match="missing url"):
        rest.scan(spark, "", "GET", ADMIN_TOKEN, AUTH, {})
    with pytest.raises(rest.ConfigError, match="missing token"):
        rest.scan(spark, API, "GET", "", AUTH, {})
    with pytest.raises(rest.ConfigError, match="invalid pagination"):
        rest.read_options({"httpmethod": "GET", "url": API, "token": "t", "auth_url": AUTH, "pagination": '{"limit": "ten"}'})


def test_page_url_appends_after_query_and_cuts_fragment():
    assert rest.page_url("https://h/x", 5, 2) == "https://h/x?limit=5&page=2"
    assert rest.page_url("https://h/x?page=9", 5, 2) == "https://h/x?page=9&limit=5&page=2"
    assert rest.page_url("https://h/x?a=1#frag", 5, 2) == "https://h/x?a=1&limit=5&page=2"


def test_unpaged_array_body_and_declared_schema(spark, tmp_path):
    replies = {f"POST {AUTH}": login_ok(), f"GET {API}": [reply([{"id": 1, "name": "a"}, {"id": 2, "name": None}])]}
    path = write_replies(tmp_path, replies)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    df = rest.read_rest(spark, API, "GET", ADMIN_TOKEN, AUTH, None, schema, transport=f"replay:{path}")
    assert sorted((r.id, r.name) for r in df.collect()) == [(1, "a"), (2, None)]


def test_unpaged_http_error_is_a_failure_not_an_empty_table(spark, tmp_path):
    replies = {f"POST {AUTH}": login_ok(), f"GET {API}": [reply("", 503, "Service Unavailable")]}
    df, _ = scan(spark, tmp_path, replies, None)
    with pytest.raises(Exception, match="503"):
        df.collect()


def test_round_trip_of_a_table_through_pages(spark, tmp_path, data_dir):
    """Institutions packed into pages of 7 and read back equal the table (inferred schema)."""
    src = pd.read_parquet(f"{data_dir}/institutions.parquet")[["institution_id", "name", "state", "campus_count"]]
    recs = json.loads(src.to_json(orient="records"))
    size = 7
    pages = [recs[i:i + size] for i in range(0, len(recs), size)] or [[]]
    replies = {f"POST {AUTH}": login_ok(8)}
    for n, chunk in enumerate(pages, start=1):
        replies[f"GET {API}?limit={size}&page={n}"] = [reply(page_body(n, len(pages), chunk))]
    path = write_replies(tmp_path, replies)
    for parts in (1, 3):
        df = rest.read_rest(spark, API, "GET", ADMIN_TOKEN, AUTH, {"limit": size}, None, transport=f"replay:{path}", num_partitions=parts)
        got = sorted((r.institution_id, r.name, r.state, r.campus_count) for r in df.collect())
        want = sorted((int(a), b, c, int(d)) for a, b, c, d in src.itertuples(index=False))
        assert got == want


def test_fetch_fans_out_over_a_request_table(spark, tmp_path):
    replies = {f"POST {AUTH}": login_ok(20)}
    for inst, total in ((1, 4), (2, 1)):
        for p in range(1, total + 1):
            replies[f"GET {API}/{inst}?limit=2&page={p}"] = [reply(page_body(p, total, [{"id": inst * 100 + p}]))]
    replies[f"GET {API}/3/summary"] = [reply({"institutionId": 3, "studentCount": 9})]
    path = write_replies(tmp_path, replies)
    log = str(tmp_path / "fanout.log")
    req = spark.createDataFrame(
        [("1", "GET", f"{API}/1", 1, 2, 1), ("2", "GET", f"{API}/2", 1, 2, 2), ("3", "GET", f"{API}/3/summary", None, None, 3)],
        "request_id string, http_method string, url string, start_page int, page_size int, institution_id bigint",
    )
    out = rest.fetch(req, ADMIN_TOKEN, AUTH, concurrency=2, transport=f"replay:{path}", request_log=log)
    got = sorted((r.request_id, r.page, r.institution_id) for r in out.collect())
    assert got == [("1", 1, 1), ("1", 2, 1), ("1", 3, 1), ("1", 4, 1), ("2", 1, 2), ("3", None, 3)]
    data = [x["url"] for x in log_lines(log) if x["url"] != AUTH]
    assert len(data) == len(set(data)) == 6


def shrinking(pages, url=API):
    """Replies of a read whose page total changes as it goes: page number to the total it reports."""
    return {f"GET {url}?limit=500&page={p}": [reply(page_body(p, total, [{"id": p}]))] for p, total in pages.items()}


@pytest.mark.parametrize("parts", [1, 2, 3, 5])
@pytest.mark.parametrize("pages,expected", [
    ({1: 5, 2: 3, 3: 3, 4: 3, 5: 3}, [1, 2, 3]),
    ({1: 5, 2: 5, 3: 2, 4: 5, 5: 5}, [1, 2, 3]),
    ({1: 4, 2: 6, 3: 6, 4: 6, 5: 6, 6: 5}, [1, 2, 3, 4, 5, 6]),
    ({1: 3, 2: 0, 3: 3}, [1, 2]),
])
def test_changing_total_gives_the_pages_of_a_read_page_by_page(spark, tmp_path, parts, pages, expected):
    replies = {f"POST {AUTH}": login_ok(9), **shrinking(pages)}
    path = write_replies(tmp_path, replies)
    schema = T.StructType([T.StructField("id", T.LongType())])
    df = rest.read_rest(spark, API, "GET", ADMIN_TOKEN, AUTH, {}, schema, transport=f"replay:{path}", num_partitions=parts)
    assert sorted(r.id for r in df.collect()) == expected
    # a plain scan gives the same pages or fails
    plain, _ = scan(spark, tmp_path, replies, {}, num_partitions=parts)
    try:
        assert sorted(r.page for r in plain.collect()) == expected
    except Exception as error:
        assert "totalPages shrank" in str(error) and parts > 1


def test_fan_out_from_endpoints_to_records_with_one_bad_row(spark, tmp_path):
    """Requests built from a table of endpoints, fetched with their headers and bodies, and unnested."""
    endpoints = spark.createDataFrame(
        [(7, "POST", API + "/{name}", '{"limit": 1}', '{"X-Term": "fall"}', '{"active": true}', "t", "name", 2), (8, "", API, None, None, None, "t", "name", 1)],
        "endpoint_id long, http_method string, url_template string, pagination string, header_json string, body string, token string, parameterized_by string, concurrency int",
    )
    names = spark.createDataFrame([("a b",), ("c/d",), (None,)], "name string")
    requests = config.build_requests(names, config.validate_endpoints(endpoints), "name")
    requests = requests.withColumn("request_id", F.coalesce("request_id", F.lit("none"))).withColumn("reason", F.lit("nightly"))
    replies = {f"POST {AUTH}": login_ok(9)}
    for name, total in (("a%20b", 3), ("c%2Fd", 1)):
        for p, t in {1: total, 2: 2, 3: 3}.items():
            replies[f"POST {API}/{name}?limit=1&page={p}"] = [reply(page_body(p, t, [{"id": f"{name}{p}"}]))]
    path, log, rejected = write_replies(tmp_path, replies), str(tmp_path / "fanout.log"), str(tmp_path / "rejected")
    with pytest.raises(rest.ConfigError, match="missing http_method|no value for"):
        rest.fetch(requests, ADMIN_TOKEN, AUTH, transport=f"replay:{path}", request_log=log)
    assert log_lines(log) == []
    out = rest.fetch(requests, ADMIN_TOKEN, AUTH, concurrency=3, rejected=rejected, transport=f"replay:{path}", request_log=log)
    assert {"endpoint_id", "name", "_reason"} < set(out.columns)
    found = sorted(json.loads(r.record)["id"] for r in records.unnest_records(out).collect())
    # the read of "a b" ends at page 2, which says it is the last
    assert found == ["a%20b1", "a%20b2", "c%2Fd1"]
    errors = sorted((r.endpoint_id, r.request_error) for r in spark.read.parquet(rejected).collect())
    assert errors == [(7, "no value for {name}"), *[(8, "missing http_method")] * 3]
    sent = [x for x in log_lines(log) if x["url"] != AUTH]
    assert len(sent) == 4 and all(x["body"] == '{"active": true}' and x["headers"]["X-Term"] == "fall" for x in sent)


def test_requests_that_cannot_be_sent(spark):
    rows = [("1", "GET", "u", 1, 5, '{"a": 1}'), ("2", None, "u", 1, 5, None), ("3", "GET", "", 1, 5, ""), ("4", "GET", "u", 1, None, None), ("5", "GET", "u", None, None, "[1]"),
            (None, "GET", "u", 1, 5, None), ("6", "GET", "u", 1, 5, None), ("6", "GET", "v", 1, 5, None)]
    df = spark.createDataFrame(rows, "request_id string, http_method string, url string, start_page int, page_size int, header_json string")
    found = sorted((r.request_id or "", r.request_error or "") for r in rest.check_requests(df).collect())
    assert found == [("", "missing request_id"), ("1", ""), ("2", "missing http_method"), ("3", "missing url"), ("4", "missing page_size"), ("5", "invalid header_json"), ("6", "repeated request_id"), ("6", "repeated request_id")]


def test_requests_of_an_endpoint_stay_within_its_own_limit(spark):
    df = spark.range(300).select(F.col("id").cast("string").alias("request_id"), (F.col("id") % 3).alias("endpoint_id"), F.element_at(F.array(F.lit(1), F.lit(3), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("concurrency"))
    dealt = rest.deal(df, 16, "endpoint_id", "request_id").withColumn("task", F.spark_partition_id())
    tasks = {r.endpoint_id: r.n for r in dealt.groupBy("endpoint_id").agg(F.count_distinct("task").alias("n")).collect()}
    assert tasks[0] == 1 and tasks[1] <= 3 and 3 < tasks[2] <= 16

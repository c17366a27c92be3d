"""Edge cases of reports: clashing keys in error bodies. The responses are made up for the test."""

import json

from pyspark.sql import functions as F

from pagewise.operators.responses import error_report


def test_error_body_keys_that_clash_get_free_names(spark):
    body = json.dumps({"status": 1, "body_status": 2, "body_body_status": 3, "x": 4})
    rows = spark.createDataFrame([(1, 500, "Error", body)], "response_id long, status_code int, reason string, body string")
    rows = rows.withColumn("headers", F.array().cast("array<struct<name:string,value:string>>"))
    found = json.loads(error_report(rows).first().error_json)
    assert found == {"status": {"reason-phrase": "Error", "status-code": 500}, "body_status": 2, "body_body_status": 3, "body_body_body_status": 1, "x": 4}

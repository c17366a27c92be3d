"""Bodies and records are JSON texts that take long to parse, so a job parses each once."""

import pytest

from pagewise.plans import ingest, model, runs


def steps(df):
    return df._jdf.queryExecution().optimizedPlan().toString().lower()


@pytest.mark.parametrize("job", [runs.failed_run_quarantine, ingest.students_paged_ingest, ingest.assessment_results_flatten])
def test_bodies_are_not_parsed_again_for_each_decision(spark, data_dir, job):
    """Failed runs and latest pages are told from the same facts that hold the records."""
    assert "parsejson" not in steps(job(spark, data_dir))


def test_goals_are_landed_once_for_their_model(spark, data_dir):
    """Their state, subject and type come from one pass over the bodies, which features then need no more."""
    assert "body" not in steps(model.goal_features(spark, data_dir))

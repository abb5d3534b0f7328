"""Stateful jobs give the same results after incremental input, failures and reruns."""

from datetime import date

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from separatrix import TableStore
from separatrix.plans.leads.scoring import lead_scores_upsert
from separatrix.plans.observations.refresh import (
    apply_month,
    incremental_knn_refresh,
    incremental_model_refresh,
)
from separatrix.plans.statements import read_job_sql
from separatrix.sources.tables import read_table
from separatrix.streaming.leads import stream_score_leads, stream_sentinel_rate
from separatrix.streaming.monitors import stream_class_moments, stream_daily_metrics
from tests import brute
from tests.compare import assert_rows_equal, to_pandas
from tests.tables import NUMERIC_COLUMNS, add_file, with_vectors


def run_until_written(table_prefix, job):
    """Run a job and inject a failure right after it writes a table matching `table_prefix`."""
    original_write = TableStore.write

    def write_then_fail(store, table, df, **options):
        result = original_write(store, table, df, **options)
        if table.startswith(table_prefix):
            raise RuntimeError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "write", write_then_fail)
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="stopped on purpose"
        ):
            job()


def run_stream_with_failure(job, rows, table_name, input_dir, failure_prefix):
    """Stream shuffled rows from three files, injecting a failure on the second and restarting."""
    first, second, third = np.array_split(
        np.random.default_rng(1).permutation(rows.num_rows), 3
    )
    add_file(input_dir, table_name, rows.take(first))
    job()
    add_file(input_dir, table_name, rows.take(second))
    run_until_written(failure_prefix, job)
    add_file(input_dir, table_name, rows.take(third))
    return job()


@pytest.mark.parametrize(
    ("stream", "name", "published"),
    [
        (stream_sentinel_rate, "campaign_leads", "daily_missing"),
        (stream_class_moments, "observations", "class_statistics"),
        (stream_daily_metrics, "score_log", "daily_metrics"),
    ],
)
def test_monitors_recover_from_failed_batch(
    spark, damaged_tables, tmp_path, stream, name, published
):
    def job():
        return stream(spark, str(tmp_path), str(tmp_path / "output"))

    result = run_stream_with_failure(
        job, damaged_tables.arrow(name), name, tmp_path, published
    )
    assert_rows_equal(result, damaged_tables.sql(read_job_sql(stream)))


def test_single_class_batch_updates_both_priors(spark, small_tables, tmp_path):
    rows = small_tables.arrow("observations")
    output_dir = str(tmp_path / "output")
    for label in (0, 1):
        input_tables = add_file(
            tmp_path, "observations", rows.filter(pc.field("label") == label)
        )
        stream_class_moments(spark, input_tables.dir, output_dir)
        class_stats = to_pandas(
            TableStore(spark, output_dir).read_parts("class_statistics")
        )
        priors = (
            class_stats.sort_values("n_cohort")
            .groupby(["cohort_id", "label"])
            .prior.last()
        )
        expected = input_tables.sql(read_job_sql(stream_class_moments)).set_index(
            ["cohort_id", "label"]
        )
        assert priors.to_dict() == pytest.approx(expected.prior.to_dict())


def test_each_lead_version_is_scored_exactly_once(spark, tables, tmp_path):
    def job():
        return stream_score_leads(spark, str(tmp_path), str(tmp_path / "output"))

    add_file(tmp_path, "campaign_contacts", tables.arrow("campaign_contacts"))
    leads = tables.arrow("campaign_leads")
    result = run_stream_with_failure(job, leads, "campaign_leads", tmp_path, "scores")

    versions = leads.to_pandas().drop_duplicates(["lead_id", "revision"])
    valid_versions = with_vectors(versions, NUMERIC_COLUMNS)
    predicted = brute.apply(
        brute.fisher, brute.filter_binary_labels(tables.contacts()), valid_versions
    )
    keys = valid_versions[["lead_id", "revision"]]
    assert_rows_equal(
        result, keys.assign(score=predicted.score, prediction=predicted.prediction)
    )
    quarantined_df = TableStore(spark, str(tmp_path / "output")).read_parts(
        "quarantine"
    )
    assert quarantined_df.count() == len(versions) - len(valid_versions)


def test_upserts_are_idempotent_and_order_independent(spark, small_tables, tmp_path):
    leads = small_tables.arrow("campaign_leads")
    output_dir = str(tmp_path)
    median_date = leads["arrived_at"].to_pandas().median().date().isoformat()
    lead_scores_upsert(spark, small_tables.dir, output_dir, since=median_date)
    run_until_written(
        "lead_scores", lambda: lead_scores_upsert(spark, small_tables.dir, output_dir)
    )
    result = lead_scores_upsert(spark, small_tables.dir, output_dir)
    assert_rows_equal(result, small_tables.sql(read_job_sql(lead_scores_upsert)))


def test_model_refresh_resumes_without_earlier_loads(spark, small_tables, tmp_path):
    rows = small_tables.arrow("observations")
    output_dir = str(tmp_path / "output")
    run_until_written(
        "moments/2025-10",
        lambda: incremental_model_refresh(spark, small_tables.dir, output_dir),
    )
    from_october = (rows["loaded_on"].to_pandas() >= date(2025, 10, 1)).to_numpy()
    recent_tables = add_file(tmp_path, "observations", rows.filter(from_october))
    months = sorted(
        set(
            to_pandas(
                incremental_model_refresh(spark, recent_tables.dir, output_dir)
            ).month_start
        )
    )

    observations = read_table(spark, recent_tables.dir, "observations")
    store = TableStore(spark, output_dir)
    for month in (months[-1], months[0]):
        apply_month(observations, month, store)
    with pytest.raises(ValueError, match="cannot add"):
        apply_month(observations, date(2020, 1, 1), store)
    expected = small_tables.sql(read_job_sql(incremental_model_refresh))
    assert_rows_equal(
        incremental_model_refresh(spark, recent_tables.dir, output_dir), expected
    )


def test_mid_month_refresh_does_not_drop_rows(spark, small_tables, tmp_path):
    rows = small_tables.arrow("observations")
    loaded_on = pc.field("loaded_on")
    before_cutoff = loaded_on < date(2025, 7, 20)
    for batch_filter in (
        before_cutoff,
        ~before_cutoff & (loaded_on < date(2025, 9, 1)),
    ):
        input_tables = add_file(tmp_path, "observations", rows.filter(batch_filter))
        result = incremental_model_refresh(
            spark, input_tables.dir, str(tmp_path / "output")
        )
    assert_rows_equal(result, input_tables.sql(read_job_sql(incremental_model_refresh)))


def test_knn_refresh_resumes_without_earlier_loads(spark, small_tables, tmp_path):
    loaded_on = pc.field("loaded_on")
    output_dir = str(tmp_path / "output")
    rows = small_tables.arrow("observations").filter(loaded_on < date(2025, 10, 1))
    full_tables = add_file(tmp_path / "whole", "observations", rows)
    run_until_written(
        "index/2025-09",
        lambda: incremental_knn_refresh(spark, full_tables.dir, output_dir),
    )
    recent_tables = add_file(
        tmp_path / "later", "observations", rows.filter(loaded_on >= date(2025, 8, 1))
    )
    expected = full_tables.sql(read_job_sql(incremental_knn_refresh))
    assert_rows_equal(
        incremental_knn_refresh(spark, recent_tables.dir, output_dir), expected
    )
    with pytest.raises(ValueError, match="holds the index"):
        incremental_knn_refresh(spark, recent_tables.dir, output_dir, k=3)


def write_input_files(tables, input_dir, file_slice=slice(None)):
    input_dir.mkdir(exist_ok=True)
    lines = tables.pandas("contact_export_lines").sort_values("line_no")
    for file_name, file_lines in list(lines.groupby("file_name"))[file_slice]:
        (input_dir / file_name).write_bytes(
            "".join(f"{line}\n" for line in file_lines.raw_line).encode()
        )
    return str(input_dir)

"""Tests that tasks process pools in bounded batches without splitting any pool."""

import uuid

import numpy as np

import separatrix as sx
from separatrix.operators import pools, small_samples
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import examples, make_gaussian_classes


def test_task_buffers_one_batch_and_one_partial_pool(
    spark, configure, monkeypatch, tmp_path
):
    dataset = examples(
        spark, *make_gaussian_classes(4000), np.arange(4000) // 40
    ).materialized()
    models = {"lda": sx.LDA()}
    original_unpack = small_samples._unpack
    expected = to_pandas(sx.holdout_risk(dataset, models, replicates=3))

    def spy_unpack(batch, *args):
        (tmp_path / uuid.uuid4().hex).write_text(str(len(batch["features"])))
        return original_unpack(batch, *args)

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    monkeypatch.setattr(pools, "STRETCH_BYTES", 1)
    monkeypatch.setattr(small_samples, "_unpack", spy_unpack)
    assert_rows_equal(sx.holdout_risk(dataset, models, replicates=3), expected)
    assert [int(path.read_text()) for path in tmp_path.iterdir()] == [40] * 100

"""The command-line runner writes a job's result."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from moodring.__main__ import main


def test_cli_writes_a_job_result(spark, data_dir, scratch):
    out = f"{scratch}/seams"
    main(["chunk_stitch", str(data_dir / "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_cli_never_replaces_an_existing_folder(spark, data_dir, scratch):
    with pytest.raises(AnalysisException):
        main(["chunk_stitch", str(data_dir / "sf0.001"), "--out", scratch])

import os
import tempfile

import pytest

from tessera.__main__ import main


def test_runner_writes_a_job_result_and_never_replaces_a_folder(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "genres")
    main(["tessera.jobs.ratings:genre_rating_stats", sf_dir, out])
    written = spark.read.parquet(out)
    assert written.columns == ["genre", "avg_rating", "n_ratings"] and written.count() > 0
    with pytest.raises(Exception):
        main(["tessera.jobs.ratings:genre_rating_stats", sf_dir, out])

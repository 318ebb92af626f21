"""The command-line runner writes a job's result and never replaces a folder."""

import pytest

from keyedflow.__main__ import main
from keyedflow.session import recommended_conf


@pytest.fixture
def session_settings_kept(spark):
    """The runner applies its settings to the running session; put them back."""
    keys = list(recommended_conf())
    before = {k: spark.conf.get(k, None) for k in keys}
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        elif spark.conf.isModifiable(key):
            spark.conf.set(key, value)


def test_cli_writes_job_output(spark, data_dir, scratch, session_settings_kept):
    out = f"{scratch}/out"
    main(["words.word_count_batch", f"{data_dir}/sf0.001", out, "--shuffle-partitions", "4"])
    written = spark.read.parquet(out)
    assert written.columns == ["word", "cnt"] and written.count() > 0
    with pytest.raises(Exception):
        main(["words.word_count_batch", f"{data_dir}/sf0.001", out])

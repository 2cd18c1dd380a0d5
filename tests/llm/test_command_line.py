"""Tests for running jobs by name from the command line."""

import pytest

from airtrace.llm.__main__ import JOBS, main
from tests.comparing import rows_on_disk


@pytest.mark.parametrize("job", ["chat_examples", "document_fingerprints"])
def test_job_writes_output(spark, sample_dir, tmp_path, job):
    main([job, "--data", sample_dir, "--output", str(tmp_path / "result")], spark)
    assert rows_on_disk(tmp_path / "result") > 0


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)

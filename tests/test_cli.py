"""The command-line runner."""

import pytest

from glowmart.__main__ import jobs, main


def test_runner_lists_every_job():
    names = set(jobs())
    assert {"overview", "daily_refresh", "extract_reviews", "stream_review_counts"} <= names
    assert all(not n.startswith("_") for n in names)


def test_runner_shows_and_writes_a_result(spark, tiny, tmp_path, capsys):
    main(["overview", tiny])
    assert "total_products" in capsys.readouterr().out
    out = tmp_path / "overview"
    main(["overview", tiny, "--output", str(out)])
    assert spark.read.parquet(str(out)).count() == 1


def test_runner_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])

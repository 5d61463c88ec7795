"""Tests for the corpus job CLI, using synthetic tables."""

import pytest

from tests.llm.corpora import create_df
from wardlight.llm.__main__ import main
from wardlight.llm.warc import read_archive
from wardlight.sources.tables import read_table


def test_jobs_write_output(spark, tmp_path):
    pages = [(1, "https://example.org/a", "<nav>Menu</nav><p>One"), (2, None, None)]
    create_df(spark, pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    for job in ("extract", "archive"):
        main([job, "--data", str(tmp_path), "--output", f"{tmp_path}/{job}"])
    assert sorted(
        read_table(spark, f"{tmp_path}/extract").select("page_id", "text").collect()
    ) == [(1, "One"), (2, "")]
    archived_rows = (
        read_archive(spark, f"{tmp_path}/archive").select("id", "payload").collect()
    )
    assert sorted(archived_rows) == [(1, pages[0][2].encode()), (2, b"")]


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {"extract", "near-copies", "pack", "archive"} <= set(
        capsys.readouterr().out.split()
    )

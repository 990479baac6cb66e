import pytest

from fxmill.llm import __main__ as command_line


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda cores: spark)


def test_archive_job_retains_archive_and_saves_output(spark, sample_dir, tmp_path):
    archive_dir = str(tmp_path / "archive")
    output_dir = str(tmp_path / "saved")
    command_line.main(
        [
            "archive_pages",
            "--data",
            sample_dir,
            "--archive",
            archive_dir,
            "--save",
            output_dir,
        ]
    )
    listed_files = {row.file for row in spark.read.parquet(output_dir).collect()}
    assert listed_files == {
        path.name for path in (tmp_path / "archive").glob("*.warc.gz")
    }


def test_non_archive_job_rejects_archive_option(sample_dir):
    with pytest.raises(SystemExit):
        command_line.main(
            ["scan_licenses", "--data", sample_dir, "--archive", "somewhere"]
        )

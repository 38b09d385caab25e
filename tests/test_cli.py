"""End-to-end CLI tests, from ingesting downloaded files to generating a report."""

from tests.builders import archive, ball, innings, match
from tests.comparing import assert_same_rows
from wicketlake.cli import main


def test_refresh_then_report_audit_and_validate(spark, tmp_path, capsys):
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    (downloads_dir / "matches.zip").write_bytes(
        archive(("1.json", match(innings(ball(4), ball(1)))))
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--name", "from_cli"]
    download_args = ["--downloads", str(downloads_dir)]
    output_path = str(tmp_path / "board")

    assert main(["refresh", *warehouse_args, *download_args]) == 0
    assert (
        main(
            [
                "report",
                "leaderboard",
                *warehouse_args,
                "--team",
                "Owls",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path).select("player_name", "runs"), [("Ash", 5)]
    )

    assert (
        main(["measures", *warehouse_args, "--by", "venue", "--first-season", "2020"])
        == 0
    )
    assert "Mill Lane" in capsys.readouterr().out
    assert main(["audit", *warehouse_args]) == 0

    assert (
        main(["validate", *warehouse_args, *download_args, "--expect", "teams.csv"])
        == 1
    )
    assert "file does not exist" in capsys.readouterr().out


def test_run_command_executes_job_on_table_directory(spark, sample_dir, capsys):
    assert main(["run", "source_freshness", "--tables", sample_dir]) == 0
    assert "raw_matches" in capsys.readouterr().out

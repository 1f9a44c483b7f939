import pytest

from forecourt import cli


def test_cli_runs_job_with_options(spark, small_dir, store, capsys):
    cli.main(
        [
            "run",
            "preview_listings",
            "--input",
            small_dir,
            "--output",
            store.root,
            "--set",
            "n=2",
        ]
    )
    assert "sale_id" in capsys.readouterr().out
    assert store.read("results/preview_listings").count() == 2


def test_cli_lists_jobs_and_rejects_unknown_options(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.discover_jobs())
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "preview_listings", "--input", "anywhere", "--set", "colour=red"]
        )
    assert "colour" in capsys.readouterr().err

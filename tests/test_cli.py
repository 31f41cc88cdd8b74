"""End-to-end CLI tests, from a raw report file to the printed summary."""

import pytest

from tests.builders import make_report_csv
from yardbook import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)


def test_load_then_export(tmp_path, capsys):
    landing, history, out = (
        str(tmp_path / name) for name in ("landing", "history", "out")
    )
    (tmp_path / "landing").mkdir()
    content = make_report_csv(
        "Cow,400+,5,300,1800", "Dairy Cow,400+,5,200,1000", "Bull,400+,1,280,9000"
    )
    (tmp_path / "landing" / "Alder_16-04-2025.csv").write_text(content)
    cli.main(["load", "--landing", landing, "--history", history, "--out", out])
    filters = [
        "--as-of",
        "2025-04-30",
        "--window-days",
        "30",
        "--categories",
        "Cow",
        "Dairy Cow",
    ]
    cli.main(["export", "--history", history, "--out", out, "--all-filters", *filters])
    assert "|GrandTotal|550.00|2.50|1,400.00|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_runs_predefined_query(sample_tables, capsys):
    cli.main(["query", "weight_band_summary", "--data-dir", sample_tables])
    assert "Grand Total" in capsys.readouterr().out


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"yardbook {job}" in capsys.readouterr().out

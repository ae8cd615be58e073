"""Test the command-line interface and its job listing."""

import re

import pytest

from kerbpin.__main__ import main
from kerbpin.catalog import jobs
from kerbpin.sources.tables import read_table


def test_list_option_describes_every_job(capsys):
    main(["--list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "arguments", [[], ["no_such_job", "--input", "x"], ["gold_totals"]]
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_job_reads_upstream_job_output(spark, awkward_dir, output_dir, capsys):
    main(["bronze_ticket_ingest", "--input", awkward_dir, "--output", output_dir])
    main(["ingest_sanity_check", "--input", output_dir, "--output", output_dir])
    summary = read_table(spark, output_dir, "ingest_sanity_check").first()
    assert (summary.repeated_summons, summary.total_count) == (
        0,
        summary.distinct_summons + 1,
    )
    assert "Examples of repeated summons numbers" in capsys.readouterr().out

"""CLI entry point: ``python -m kerbpin.llm JOB --input DIR [--output DIR]``, or ``--list``."""

from kerbpin.__main__ import main
from kerbpin.catalog import discover_jobs
from kerbpin.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))

"""Run a corpus job: python -m tillwatch.llm JOB DATA_DIR [options]."""

from tillwatch.cli import discover_jobs, main
from tillwatch.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))

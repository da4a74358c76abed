"""Run a text processing job from the command line: `python -m trackloom.llm JOB DATA_DIR`."""

from trackloom.cli import discover_jobs, main
from trackloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))

"""The corpus jobs on the command line: ``python -m liftwatch.llm <job> <data> [options]``."""

from liftwatch import cli
from liftwatch.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs), program="liftwatch.llm")

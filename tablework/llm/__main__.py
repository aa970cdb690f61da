"""Command-line entry point for corpus jobs."""

from tablework.cli import main
from tablework.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="tablework.llm")

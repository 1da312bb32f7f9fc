"""Command-line interface: ``python -m fleetwatt.llm JOB --data-dir DIR ...``."""

import sys

from fleetwatt import cli
from fleetwatt.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(modules=[jobs]))

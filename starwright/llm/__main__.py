"""CLI entry point for corpus operators: `python -m starwright.llm report NAME DATA_DIR`."""

import sys

from starwright.cli import main
from starwright.jobs import get_public_functions
from starwright.llm import queries

COMMANDS = {
    "report": (
        get_public_functions(queries),
        "Run a corpus operator over a data folder.",
    )
}

if __name__ == "__main__":
    sys.exit(main(groups=COMMANDS))

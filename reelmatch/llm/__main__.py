"""Run a corpus query from the command line: `python -m reelmatch.llm --help`."""

from reelmatch.cli import main, discover_plans
from reelmatch.llm import queries

if __name__ == "__main__":
    main(offered=discover_plans([queries]))

"""Run a corpus job from the command line: ``python -m rooftree.llm --help``."""

from rooftree.cli import main
from rooftree.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

"""Entry point for ``python -m rooftree`` and for spark-submit."""

from rooftree.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for `python -m splitbook` and `spark-submit`."""

from splitbook.cli import main

if __name__ == "__main__":
    main()

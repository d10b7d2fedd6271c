"""CLI entry point. Run `python -m clickmill`, or pass this file to `spark-submit`."""

from clickmill.cli import main

if __name__ == "__main__":
    main()

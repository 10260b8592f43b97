"""CLI entry point for `python -m ratebreaker` and `spark-submit`."""

from ratebreaker.cli import main

if __name__ == "__main__":
    main()

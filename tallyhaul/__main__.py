"""CLI entry point for `python -m tallyhaul` and `spark-submit`."""

from tallyhaul.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

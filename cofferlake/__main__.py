"""CLI entry point for `python -m cofferlake` and `spark-submit`."""

from cofferlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

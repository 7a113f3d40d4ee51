"""Entry point for `python -m yearweave` and spark-submit."""

from yearweave.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

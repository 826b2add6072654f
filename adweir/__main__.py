"""CLI entry point for ``python -m adweir`` and ``spark-submit``."""

from adweir.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

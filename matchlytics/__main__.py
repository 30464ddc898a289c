"""Entry point for ``python -m matchlytics`` and ``spark-submit``."""

from matchlytics.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

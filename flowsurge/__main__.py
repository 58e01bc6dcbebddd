"""Run a job with ``python -m flowsurge``, or by passing this file to ``spark-submit``."""

from flowsurge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

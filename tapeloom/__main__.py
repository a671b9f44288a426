"""CLI entry point for `python -m tapeloom` and spark-submit."""

import sys

from tapeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())

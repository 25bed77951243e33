"""Entry point for `python -m wickline` and `spark-submit wickline/__main__.py`."""

import sys

from wickline.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for `python -m rosterfold` and for `spark-submit`."""

import sys

from rosterfold.cli import main

if __name__ == "__main__":
    sys.exit(main())

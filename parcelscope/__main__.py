"""Entry point for ``python -m parcelscope``."""

import sys

from parcelscope.cli import main

if __name__ == "__main__":
    sys.exit(main())

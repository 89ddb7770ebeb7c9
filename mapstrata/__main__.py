"""Entry point for `python -m mapstrata` and for `spark-submit`."""

import sys

from mapstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())

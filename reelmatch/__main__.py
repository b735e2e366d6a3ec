"""Entry point for `python -m reelmatch` and for `spark-submit`."""

from reelmatch.cli import main

if __name__ == "__main__":
    main()

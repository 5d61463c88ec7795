"""Entry point for `python -m wardlight` and `spark-submit`."""

from wardlight.cli import main

if __name__ == "__main__":
    main()

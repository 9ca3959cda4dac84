"""Entry point for `python -m featureline` and spark-submit."""

from featureline.cli import main

if __name__ == "__main__":
    main()

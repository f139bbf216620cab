"""The command line of the corpus queries: ``python -m paysieve.llm QUERY DATA_DIR [options]``."""

from paysieve import cli
from paysieve.llm import queries

if __name__ == "__main__":
    cli.main(offered={name: getattr(queries, name) for name in queries.__all__})

"""Command-line interface: ``python -m tallymill.llm <job> <data folder> [options]``."""

from argparse import ArgumentParser

from tallymill.cli import add_job_subcommands, main
from tallymill.llm import queries

if __name__ == "__main__":
    main(
        parser=add_job_subcommands(
            ArgumentParser(prog="tallymill.llm", description=queries.__doc__), queries
        )
    )

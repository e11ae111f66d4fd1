"""Command-line entry point: ``python -m wordloom <environment> <prompts>``."""

import argparse
import logging
from collections.abc import Sequence

from wordloom import program
from wordloom.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Train the next-word network and continue every prompt."""
    parser = argparse.ArgumentParser(prog="wordloom", description=main.__doc__)
    parser.add_argument(
        "environment",
        type=lambda name: name.removeprefix("env="),
        choices=program.ENVIRONMENT_NAMES,
        help="selects input, output and epochs; may be written as env=<name>",
    )
    parser.add_argument(
        "prompts", help="a text file, a folder with one per prompt, or a .parquet table"
    )
    parser.add_argument(
        "--config",
        default="environments.toml",
        help="the environments (default: %(default)s)",
    )
    args = parser.parse_args(arguments)

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("wordloom").setLevel(logging.INFO)
    try:
        environments = program.load_environments(args.config)
        program.run(build_session(), args.environment, args.prompts, environments)
    except (FileNotFoundError, program.UsageError) as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()

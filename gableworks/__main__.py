"""CLI entry point: ``python -m gableworks run.toml`` builds a city model from a config file."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from gableworks.plans.city_model import run
from gableworks.run_config import load_config
from gableworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline for one config and print building counts by levels of detail and error."""
    parser = argparse.ArgumentParser(
        prog="gableworks", description="Build a 3D city model."
    )
    parser.add_argument(
        "config", help="TOML file with inputs, parameters and the output folder"
    )
    parser.add_argument(
        "--only-reconstruct",
        action="store_true",
        help="continue from the saved crop stage",
    )
    parser.add_argument(
        "--keep-temporary", action="store_true", help="keep intermediate tables"
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit supplies one"
    )
    args = parser.parse_args(argv)

    config = load_config(args.config)
    spark = build_session(args.master)
    buildings = run(spark, config, args.only_reconstruct, args.keep_temporary)
    buildings.groupBy("lods", "error").count().orderBy("lods", "error").show(
        truncate=False
    )


if __name__ == "__main__":
    main()

"""Apply one corpus operator to a folder of tables and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from cofferlake.llm import queries
from cofferlake.session import start_session

COMMANDS = {
    "extract": queries.page_texts,
    "language": queries.language_predictions,
    "quality": queries.quality_scores,
    "personal-data": queries.personal_data_spans,
    "boilerplate": queries.documents_without_boilerplate,
    "near-duplicates": queries.simhash_groups,
    "contamination": queries.benchmark_contamination,
    "neighbours": queries.embedding_neighbours,
    "pack": queries.packing_layout,
    "shard": queries.shard_manifest,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="python -m cofferlake.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.partition("\n")[0].replace("%", "%%")
        )
        subparser.add_argument("source", help="the folder of Parquet tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(start_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()

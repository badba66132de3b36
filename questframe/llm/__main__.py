"""Run a corpus operator with production settings on a directory of Parquet tables, and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from questframe.llm import queries
from questframe.session import build_session
from questframe.sources.tables import write_output

COMMANDS = (
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.deduplicated_substrings,
    queries.benchmark_overlaps,
    queries.pseudonymised_documents,
    queries.language_model_scores,
    queries.archived_pages,
    queries.packed_pieces,
    queries.mixed_sources,
    queries.hard_negatives,
    queries.source_divergence,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, write its result to ``<output>/<query name>``, and print the first rows."""
    args = _build_parser().parse_args(argv)
    output_kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(args.query).parameters
        else {}
    )
    result = args.query(build_session(args.master), args.data_dir, **output_kwargs)
    write_output(result, args.output, args.query.__name__).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m questframe.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder to store the result in"
        )
        subparser.set_defaults(query=query)
    return parser


if __name__ == "__main__":
    main()

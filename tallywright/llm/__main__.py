"""Command-line interface for running one corpus operator on a directory of tables."""

import argparse
from collections.abc import Sequence

from tallywright.llm import queries
from tallywright.session import build_session

REPORTS = (
    queries.quality_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.benchmark_overlap,
    queries.license_mentions,
    queries.url_verdicts,
    queries.document_languages,
    queries.target_likeness,
    queries.document_lengths,
    queries.packed_pieces,
    queries.repeated_passages,
    queries.texts_without_repeats,
    queries.conversation_repairs,
    queries.repaired_conversations,
    queries.source_divergences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = argparse.ArgumentParser(
        prog="tallywright.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        subparser.add_argument("source", help="folder of the corpus tables")
        subparser.add_argument(
            "--output",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)

    result = args.report(build_session(args.report.__name__), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()

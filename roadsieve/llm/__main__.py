"""Apply one operator to a corpus folder, with its production settings."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from roadsieve.llm import reports
from roadsieve.session import build_session

REPORTS = {
    name: function
    for name, function in inspect.getmembers(reports, inspect.isfunction)
    if "corpus_path" in inspect.signature(function).parameters
    and function is not reports.corpus_table
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and either write it to Parquet or print its first rows."""
    parser = ArgumentParser(prog="python -m roadsieve.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder that holds the corpus's Parquet tables",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; default: print its first rows",
    )
    options = parser.parse_args(argv)
    result_df = REPORTS[options.report](build_session(), options.corpus)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()

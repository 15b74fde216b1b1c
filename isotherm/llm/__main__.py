"""Apply one operator to a corpus folder, and write its report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from isotherm.jobs import discover_jobs
from isotherm.llm import reports
from isotherm.session import build_session

REPORTS = discover_jobs(reports)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report given on the command line."""
    summaries = (
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in REPORTS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m isotherm.llm",
        description=__doc__,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="REPORT", help="one of those below"
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    REPORTS[args.report](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

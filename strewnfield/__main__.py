"""Start one job with arguments; the exit status is 1 if it fails.

    python -m strewnfield report report_class_share EXPORTS OUTPUT --decimal-mark ,
    python -m strewnfield second-stage SAVED OUTPUT
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from strewnfield.plans.questions import DEFAULT_THRESHOLD_G
from strewnfield.plans.report_job import REPORTS, write_report_of_folder
from strewnfield.plans.saved_reports import write_second_stage
from strewnfield.session import build_session


def _arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="strewnfield", description="Reports on meteorite-landing catalogs.")
    jobs = parser.add_subparsers(dest="job", required=True)
    report = jobs.add_parser("report", help="write one report of a folder of CSV exports")
    report.add_argument("report", choices=REPORTS)
    report.add_argument("exports", help="folder of CSV files")
    report.add_argument("--threshold-g", type=float, default=DEFAULT_THRESHOLD_G)
    report.add_argument("--files", type=int, default=1, help="number of output files")
    report.add_argument("--strict", action="store_true", help="fail on text that is no usable number")
    second = jobs.add_parser("second-stage", help="print shares and peaks from saved first-stage folders")
    second.add_argument("saved", help="folder of saved class counts and class-year means")
    for job in (report, second):
        job.add_argument("output", help="folder to write")
        job.add_argument("--decimal-mark", default=".")
        job.add_argument("--checkpoint-dir", help="shared folder, if the cluster names none")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job that the arguments name and return its exit status."""
    given = _arguments(argv)
    spark = build_session(checkpoint_dir=given.checkpoint_dir)
    try:
        if given.job == "report":
            write_report_of_folder(spark, given.report, given.exports, given.output, given.threshold_g, given.decimal_mark, given.files, given.strict)
        else:
            write_second_stage(spark, given.saved, given.output, given.decimal_mark)
    except Exception as error:
        print(f"{given.job} failed: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

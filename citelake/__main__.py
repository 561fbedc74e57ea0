"""CLI entry point. Run as ``python -m citelake BASE WAREHOUSE [options]`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from citelake.functions.articles import DEFAULT_LANGUAGE
from citelake.plans.checks import QualityGateError
from citelake.plans.mirror import refresh_mirror
from citelake.session import build_session
from citelake.sources.feed import TARGETS
from citelake.sources.warehouse import Warehouse
from citelake.sources.xml import UnreadableFile


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="citelake", description="Bring a citation mirror up to date."
    )
    parser.add_argument(
        "base", help="the publisher's folder, which holds baseline/ and updatefiles/"
    )
    parser.add_argument("warehouse", help="the folder in which the mirror is kept")
    parser.add_argument(
        "--target", choices=sorted(TARGETS), default="all", help="the feeds to load"
    )
    parser.add_argument(
        "--language",
        default=DEFAULT_LANGUAGE,
        help="of the knowledge table; '' for all",
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="only show what would be loaded"
    )
    parser.add_argument(
        "--new-release", action="store_true", help="replace the stored baseline"
    )
    parser.add_argument(
        "--late-files",
        action="store_true",
        help="also load files that the cursor has passed",
    )
    parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the current table from raw records",
    )
    parser.add_argument(
        "--report-only", action="store_true", help="record violated checks and carry on"
    )
    parser.add_argument(
        "--strict-dates",
        action="store_true",
        help="fail on an impossible publication date",
    )
    parser.add_argument(
        "--files-per-load",
        type=int,
        help="commit each feed in portions of this many files",
    )
    parser.add_argument(
        "--list-superseded",
        action="store_true",
        help="only print the data files no table uses",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single refresh. Exit with status 1 if a file is unreadable or a data quality check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("citelake").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.warehouse)
    if args.list_superseded:
        print(*warehouse.superseded(), sep="\n")
        return
    try:
        files_by_feed = refresh_mirror(
            args.base,
            warehouse,
            args.target,
            args.language,
            dry_run=args.dry_run,
            new_release=args.new_release,
            late_files=args.late_files,
            full_refresh=args.full_refresh,
            fail_fast=not args.report_only,
            strict_dates=args.strict_dates,
            files_per_load=args.files_per_load,
        )
    except (QualityGateError, UnreadableFile) as error:
        raise SystemExit(str(error)) from error
    for feed, file_names in files_by_feed.items():
        file_range = f" ({file_names[0]} to {file_names[-1]})" if file_names else ""
        print(
            f"{feed}: {len(file_names)} files {'to load' if args.dry_run else 'loaded'}{file_range}"
        )
    if superseded := warehouse.superseded():
        print(
            f"{len(superseded)} superseded data files can be removed; --list-superseded names them"
        )


if __name__ == "__main__":
    main()

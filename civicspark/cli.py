"""Run the imports from a TOML settings file."""

import argparse
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql.functions import expr

from civicspark.plans.refresh import IMPORTS, RefreshSettings, refresh, refusal_counts
from civicspark.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="civicspark", description=__doc__)
    parser.add_argument(
        "settings",
        type=Path,
        help="file that names the warehouse, the inputs and the targets",
    )
    parser.add_argument(
        "--run-id",
        required=True,
        help="name of this run; give it again to resume after a stop",
    )
    parser.add_argument(
        "--only",
        nargs="+",
        choices=IMPORTS,
        default=list(IMPORTS),
        help="imports to run",
    )
    args = parser.parse_args(argv)

    try:
        raw_settings = tomllib.loads(args.settings.read_text(encoding="utf-8"))
        settings = RefreshSettings.from_mapping({**raw_settings, "run_id": args.run_id})
        spark = build_session()
        settings.check(spark, args.only)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("civicspark").setLevel(logging.INFO)
    warehouse = refresh(spark, settings, args.only)
    summary = refusal_counts(warehouse, args.only).groupBy("step", "reason")
    summary.agg(expr("count(*) as sites"), expr("sum(n_refused) as refused")).orderBy(
        "step", "reason"
    ).show(100)

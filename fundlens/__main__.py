"""Command line: run one feature job, or the nightly batch, for a business date.

    python -m fundlens nightly --source /data/brokerage --warehouse /data/warehouse --as-of 2026-06-26
    python -m fundlens job customer_profile --source /data/brokerage --out /data/out/profile --as-of 2026-06-26

The business date is always given; nothing reads the clock. Checkpoints and
stream state go to the folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from fundlens.params import RunParams
from fundlens.plans.features import Features
from fundlens.plans.runs import run_nightly
from fundlens.session import build_session
from fundlens.sources.tables import Sources


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fundlens")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="gate on sources, run every feature job, write partitions")
    nightly.add_argument("--source", required=True)
    nightly.add_argument("--warehouse", required=True)
    nightly.add_argument("--as-of", required=True, type=date.fromisoformat)
    job = sub.add_parser("job", help="compute one feature table and write it as Parquet")
    job.add_argument("name")
    job.add_argument("--source", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--as-of", required=True, type=date.fromisoformat)
    args = parser.parse_args(argv)

    spark = build_session()
    sources = Sources(spark, args.source)
    params = RunParams(as_of=args.as_of)
    if args.command == "nightly":
        profile = run_nightly(spark, sources, params, args.warehouse)
        if profile is None:
            print("sources not ready; nothing written", file=sys.stderr)
            return 2
        return 0
    table = Features(sources, params).table(args.name)
    table.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

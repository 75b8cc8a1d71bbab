"""Run one report from the command line.

    python -m tallyframe plans.sales.reports:top_products_job /data/tables
    python -m tallyframe plans.banking.ledger:account_balances_job /data/tables --out /data/out/balances

The job is any ``(spark, tables_dir) -> DataFrame`` function of the package.
Without ``--out`` the first rows are shown; with it the result is written as
Parquet (replacing the folder).
"""

from __future__ import annotations

import argparse
import importlib

from tallyframe.session import build_session


def resolve(spec: str):
    module_name, _, function_name = spec.partition(":")
    if not function_name:
        raise SystemExit("job must look like plans.sales.reports:top_products_job")
    module = importlib.import_module(f"tallyframe.{module_name}")
    return getattr(module, function_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function, e.g. plans.sales.reports:top_products_job")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master (default: from spark-submit / environment)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = resolve(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

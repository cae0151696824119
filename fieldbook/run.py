"""Run one job from the command line, for example under spark-submit.

    python -m fieldbook.run swaps.leading_battery /data/raw
    python -m fieldbook.run settlements.merchant_net_rank /data/raw /data/out/merchant_rank

The job is ``<module>.<function>`` inside ``fieldbook.plans`` (or ``streaming.<module>.<function>``
for the streaming jobs), a function of (spark, base_dir). With an output folder the result is
written there as Parquet (the folder must not exist yet, so nothing is ever overwritten);
without one, its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from fieldbook.session import build_session


def resolve(job: str):
    """The job function named ``module.function`` (or ``streaming.module.function``)."""
    module_name, _, function_name = job.rpartition(".")
    if not module_name or not function_name:
        raise SystemExit(f"job must look like module.function, got {job!r}")
    package = "fieldbook" if module_name.startswith("streaming.") else "fieldbook.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    fn = getattr(module, function_name, None)
    if not callable(fn):
        raise SystemExit(f"{job!r} is not a job of {package}.{module_name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fieldbook.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. swaps.leading_battery")
    parser.add_argument("base_dir", help="folder holding one Parquet file or folder per raw table")
    parser.add_argument("output", nargs="?", help="new folder to write the result to as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without an output folder")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = build_session()
    result = job(spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

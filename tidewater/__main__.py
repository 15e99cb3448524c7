"""Run one job from the command line and write its result as Parquet.

    python -m tidewater <module>.<job> <tables_folder> <output_folder> [--master local[*]]

``<module>`` is a module of ``tidewater.plans`` or ``tidewater.streaming``
(for example ``crime_profile.district_crime_profile`` or
``edit_streams.edit_activity_windows``). The output folder must not exist.
"""

from __future__ import annotations

import argparse
import importlib

from tidewater.session import build_session


def resolve(name: str):
    module, _, job = name.rpartition(".")
    for package in ("tidewater.plans", "tidewater.streaming"):
        try:
            return getattr(importlib.import_module(f"{package}.{module}"), job)
        except (ModuleNotFoundError, AttributeError):
            continue
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewater")
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(master=args.master)
    job(spark, args.tables).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()

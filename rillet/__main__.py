"""Run one query from the command line.

    python -m rillet scorecards.scorecard_player_totals /data/tables --out /data/out/totals
    python -m rillet vehicles.vehicle_hp_by_make /data/tables --show 20

The query is ``<module>.<function>`` from ``rillet.plans`` or
``rillet.streaming``; it is called with ``(spark, base_dir)``. With
``--out`` the result is written as Parquet (the folder must not exist);
otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from rillet.session import build_session


def resolve(name: str):
    module_name, _, function = name.rpartition(".")
    for package in ("rillet.plans", "rillet.streaming"):
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, function):
            return getattr(module, function)
    raise SystemExit(f"unknown query {name!r}; expected <module>.<function> in rillet.plans or rillet.streaming")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rillet", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", help="<module>.<function>, e.g. scorecards.scorecard_player_totals")
    parser.add_argument("base_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    query = resolve(args.query)
    spark = build_session(args.master, app_name=f"rillet {args.query}")
    result = query(spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

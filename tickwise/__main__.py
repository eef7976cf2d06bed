"""Run a named query over a folder of tables: ``python -m tickwise QUERY FOLDER``.

The result is shown on the console, or written as Parquet with ``--out``. ``--list`` prints
the available query names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickwise.plans import queries


def query_names() -> list[str]:
    return sorted(n for n, f in vars(queries).items()
                  if inspect.isfunction(f) and f.__module__ == queries.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters) == ["spark", "folder"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickwise", description=__doc__)
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return 0
    if args.query not in query_names() or not args.folder:
        parser.error("unknown query or missing folder; see --list")
    from tickwise.session import build_session

    spark = build_session(args.master)
    df = getattr(queries, args.query)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m quipu <job> <data_dir> [--rows N] [--out PATH]

<job> is any function of quipu.jobs (dashboard_kpis, reload_mart, ...).  The
result is shown (first N rows) or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect

from quipu import jobs
from quipu.session import get_session


def available() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") ==
                  jobs.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quipu", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available())
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = get_session(args.master)
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

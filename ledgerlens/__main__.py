"""Run one job from the command line and write its result as Parquet.

    spark-submit -m ledgerlens invoice_aging /data/ap /out/invoice_aging --as-of 2025-01-01
    python -m ledgerlens load_star_schema /data/ap /out/star_counts --out-dir /warehouse/star

The session comes from the launcher (spark-submit settings); the
recommended settings in ``ledgerlens.session`` are applied where unset.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlens.plans import jobs
from ledgerlens.session import RECOMMENDED_CONF


def _job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    names = _job_names()
    parser.add_argument("job", choices=names, metavar="job",
                        help="job to run: " + ", ".join(names))
    parser.add_argument("tables_dir", help="folder holding the source tables")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("--as-of", help="reporting date, YYYY-MM-DD (default: today)")
    parser.add_argument("--out-dir", help="folder for tables written by load and stream jobs")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"ledgerlens-{args.job}")
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.out_dir and "out_dir" in params:
        kwargs["out_dir"] = args.out_dir
    fn(spark, args.tables_dir, **kwargs).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

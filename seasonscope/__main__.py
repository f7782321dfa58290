"""Run one job: ``python -m seasonscope JOB TABLES [OUTPUT]``.

``TABLES`` is the folder of input tables; with ``OUTPUT`` the result is
written there as Parquet (replacing it), otherwise the first rows are shown.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from seasonscope.plans import jobs


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    name, tables, *rest = argv
    job = getattr(jobs, name, None)
    if job is None or name.startswith("_") or not inspect.isfunction(job):
        print(f"unknown job {name!r}")
        return 2
    spark = SparkSession.builder.appName(f"seasonscope-{name}").getOrCreate()
    result = job(spark, tables)
    if rest:
        result.write.mode("overwrite").parquet(rest[0])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

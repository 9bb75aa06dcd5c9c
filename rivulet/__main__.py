"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files rivulet.zip rivulet/__main__.py <job> <tables folder> <output folder>
    python -m rivulet <job> <tables folder> <output folder>

The session's ``spark.checkpoint.dir`` must name shared storage for the
streaming jobs; the output folder must not exist yet.
"""

from __future__ import annotations

import sys

from rivulet.plans import articles, cdc, employees, lookups, scores, shared, streams, topics, words
from rivulet.session import build_session

MODULES = (topics, scores, words, lookups, articles, cdc, employees, shared, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str]) -> None:
    if len(argv) != 3:
        raise SystemExit(__doc__)
    name, base_dir, output = argv
    job = find_job(name)
    spark = build_session()
    job(spark, base_dir).write.parquet(output)


if __name__ == "__main__":
    main(sys.argv[1:])

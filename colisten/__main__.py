"""Run one job from the command line, for example under ``spark-submit``::

    python -m colisten most_similar_track /data/library --param anchor=catalog:track:... --show
    spark-submit --py-files colisten.zip colisten/__main__.py avg_tracks_per_artist \
        s3a://bucket/library --out s3a://bucket/out/avg

``JOB`` is the name of a job in :mod:`colisten.plans`; ``ROOT`` is the
folder holding the stored tables.  The result is written as Parquet to
``--out`` or printed with ``--show``.
"""

from __future__ import annotations

import argparse
from typing import get_type_hints

from colisten.plans import artists, discovery, library, quality, runstats, similarity
from colisten.session import build_session

MODULES = [artists, similarity, quality, discovery, library, runstats]


def find_job(name: str):
    """The job of that name in one of the plan modules."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def typed_params(job, given: list[str]) -> dict[str, object]:
    """``KEY=VALUE`` texts as the types that the job's signature names."""
    expected = get_type_hints(job)
    typed: dict[str, object] = {}
    for key, value in (p.split("=", 1) for p in given):
        kind = expected.get(key, str)
        if kind is bool:
            if value.lower() not in ("true", "false"):
                raise SystemExit(f"{key} must be true or false")
            typed[key] = value.lower() == "true"
        else:
            typed[key] = kind(value) if kind in (int, float) else value
    return typed


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="colisten", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", action="store_true")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    params = typed_params(job, args.param)
    result = job(build_session(), args.root, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()

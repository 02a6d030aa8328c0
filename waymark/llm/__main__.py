"""Run one corpus job: `python -m waymark.llm JOB --inputs FOLDER [--save FOLDER]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from waymark.jobs import discover_jobs
from waymark.llm import queries
from waymark.runtime import build_session

JOBS = discover_jobs(queries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified by `argv`, which defaults to the command-line arguments."""
    summaries = [
        f"  {name:22} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="waymark.llm",
        description="Prepare a text corpus for training on Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--inputs", required=True, help="folder of input tables")
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](build_session(args.master), args.inputs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()

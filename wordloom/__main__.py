"""Run one job from the command line.

    python -m wordloom JOB DATA_FOLDER [--text] [--out FOLDER] [--master URL] [--show N]

JOB is the name of a job function in ``wordloom.plans.corpus``, ``wordloom.plans.insights``, ``wordloom.plans.records``,
``wordloom.plans.reports``, ``wordloom.streaming.incremental`` or
``wordloom.streaming.jobs`` (for example ``relative_frequency`` or ``zip_mean_value``).
With ``--text`` the folder holds plain text files instead of tables. With ``--out`` the result is
written there (the folder must not exist): report jobs write their text lines, all others parquet.
Otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from wordloom.plans import corpus, insights, records, reports
from wordloom.session import build_session, new_work_dir
from wordloom.sources.corpus import store_text_folder
from wordloom.streaming import incremental, jobs

MODULES = (corpus, insights, records, reports, incremental, jobs)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and inspect.isfunction(job) and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] in (["spark", "data_dir"], ["spark", "text_dir"]):
                return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wordloom", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_folder")
    parser.add_argument("--text", action="store_true", help="DATA_FOLDER holds plain text files")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(app_name=f"wordloom-{args.job}", master=args.master)
    data_folder = args.data_folder
    if args.text:
        data_folder = new_work_dir(spark, "text_folder")
        store_text_folder(spark, args.data_folder, data_folder)
    if args.out and "out_dir" in inspect.signature(job).parameters:
        job(spark, data_folder, out_dir=args.out)
        spark.stop()
        return
    result = job(spark, data_folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

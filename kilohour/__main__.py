"""Command-line interface: `python -m kilohour list`, `run JOB`, and CSV ingestion commands."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from kilohour.jobs import AREAS, all_jobs, jobs_of
from kilohour.plans.csv_folders import import_rows, reload_database
from kilohour.quality.inference import infer_schemas
from kilohour.schema import FEEDS_BY_NAME
from kilohour.session import build_session
from kilohour.sources.csv_feeds import read_csv_feed
from kilohour.sources.database import Database
from kilohour.sources.folders import Folder, superseded_folders
from kilohour.sources.tables import TableSpec, output_folder, overwrite_table


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kilohour").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kilohour")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe all jobs").set_defaults(
        command=_list_jobs
    )

    run_cmd = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_cmd.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_cmd.add_argument("--data", required=True, help="the folder of the input tables")
    run_cmd.add_argument(
        "--output", help="where tables, state and models are kept between runs"
    )
    run_cmd.add_argument(
        "--staging", help="where reloads keep their stages (default: in the output)"
    )
    run_cmd.add_argument(
        "--model", help="a saved model's folder, used in place of model_weights"
    )
    run_cmd.add_argument(
        "--save-result",
        action="store_true",
        help="also store the result as results/JOB",
    )
    run_cmd.set_defaults(command=_run_job)

    import_cmd = subparsers.add_parser(
        "import-csv", help="turn plain CSV files into a feed's input table"
    )
    import_cmd.add_argument("feed", choices=FEEDS_BY_NAME)
    import_cmd.add_argument("path", help="a CSV file or a folder of them")
    import_cmd.add_argument(
        "--data", required=True, help="the folder that gets the new input table"
    )
    import_cmd.add_argument(
        "--market", type=int, default=0, help="for files without a market_id column"
    )
    import_cmd.set_defaults(command=_import_csv)

    load_cmd = subparsers.add_parser(
        "load-database", help="reload the database from CSV files"
    )
    load_cmd.add_argument(
        "path", help="a folder of files named FEED_MARKET_..._NUMBER.csv"
    )
    load_cmd.add_argument(
        "--staging", required=True, help="where stages and refused rows are kept"
    )
    load_cmd.set_defaults(command=_load_database)

    infer_cmd = subparsers.add_parser(
        "infer-schemas", help="show the columns and types of CSV files"
    )
    infer_cmd.add_argument("path", help="a CSV file or a folder of them")
    infer_cmd.set_defaults(command=_infer_schemas)

    superseded_cmd = subparsers.add_parser(
        "superseded", help="list the folders that retention may remove"
    )
    superseded_cmd.add_argument("path", help="an output or staging folder")
    superseded_cmd.set_defaults(command=_list_superseded)
    return parser


def _list_jobs(arguments: argparse.Namespace) -> None:
    for area in AREAS:
        print(area)
        for name, job in jobs_of(area).items():
            print(f"  {name:26} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    if arguments.save_result and not arguments.output:
        raise SystemExit("--save-result needs --output")
    spark = build_session()
    job = all_jobs()[arguments.job]
    folders = {
        "output_dir": arguments.output,
        "staging_dir": arguments.staging,
        "model_dir": arguments.model,
    }
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        arguments.data,
        **{k: path for k, path in folders.items() if k in job_params},
    )
    if arguments.save_result:
        root = output_folder(spark, arguments.output)
        result = overwrite_table(result, root, TableSpec(f"results/{arguments.job}"))
    result.show()


def _import_csv(arguments: argparse.Namespace) -> None:
    feed = FEEDS_BY_NAME[arguments.feed]
    spark = build_session()
    parsed_df = read_csv_feed(spark, arguments.path, feed, arguments.market)
    import_rows(parsed_df, feed, Folder(spark, arguments.data))


def _load_database(arguments: argparse.Namespace) -> None:
    spark = build_session()
    database = Database.from_environment(spark)
    reload_database(spark, arguments.path, arguments.staging, database).show()


def _infer_schemas(arguments: argparse.Namespace) -> None:
    schemas_df = infer_schemas(build_session(), arguments.path)
    schemas_df.orderBy("file_name", "column_position").show(1000, truncate=False)


def _list_superseded(arguments: argparse.Namespace) -> None:
    for path in superseded_folders(Folder(build_session(), arguments.path)):
        print(path)


if __name__ == "__main__":
    main()

"""Run a corpus job on the documents table in a dataset directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import jobs
from skyledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, exposing each job as a subcommand and its optional parameters as options."""
    parser = argparse.ArgumentParser(prog="skyledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(
        jobs, lambda member: inspect.getmodule(member) is jobs
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds documents.parquet")
        subparser.add_argument(
            "--save",
            help="new folder for the whole result; without it the first rows are shown",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = str if param.default is None else type(param.default)
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=arg_type,
                default=param.default,
            )

    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    result_df = job(SparkSession.getActiveSession() or build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()

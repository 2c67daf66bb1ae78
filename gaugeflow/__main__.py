"""Run one job: ``python -m gaugeflow JOB --data DIR [--out DIR]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from gaugeflow.catalog import all_jobs
from gaugeflow.files import MissingInputError
from gaugeflow.models.forests import ForestSettings
from gaugeflow.session import build_session
from gaugeflow.streaming.runner import TriggerConfig


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugeflow", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        job_doc = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.set_defaults(job=job)
        needs_data = parameters["data_dir"].annotation is str
        command.add_argument(
            "--data", required=needs_data, help="folder of the input tables"
        )
        command.add_argument("--save", help="write the result to this new folder")
        command.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        if "out_dir" in parameters:
            command.add_argument("--out", help="folder of the stored tables and models")
        if "use_refits" in parameters:
            command.add_argument(
                "--use-refits", action="store_true", help="use fitted ratings"
            )
        if "retrain" in parameters:
            command.add_argument(
                "--retrain", action="store_true", help="replace the saved models"
            )
        if "pace" in parameters:
            command.add_argument(
                "--every", help='keep running, with a batch every, say, "1 hour"'
            )
            command.add_argument("--files-per-batch", type=int, help="divide a backlog")
        if "settings" in parameters:
            defaults: ForestSettings = parameters["settings"].default
            command.add_argument("--trees", type=int, default=defaults.trees)
            command.add_argument("--max-depth", type=int, default=defaults.max_depth)
            command.add_argument("--max-bins", type=int, default=defaults.max_bins)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and show or save its result."""
    args = _build_parser().parse_args(argv)
    options = {}
    if "out" in args:
        options["out_dir"] = args.out
    if "use_refits" in args:
        options["use_refits"] = args.use_refits
    if "retrain" in args:
        options["retrain"] = args.retrain
    if "every" in args:
        options["pace"] = TriggerConfig(args.files_per_batch, args.every)
    if "trees" in args:
        options["settings"] = ForestSettings(
            trees=args.trees, max_depth=args.max_depth, max_bins=args.max_bins
        )

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("gaugeflow").setLevel(logging.INFO)
    try:
        result = args.job(build_session(), args.data, **options)
    except MissingInputError as exc:
        print(exc, file=sys.stderr)
        return 1
    if args.save:
        result.write.save(args.save, args.format, header=True)
    else:
        result.show()
    return 0


if __name__ == "__main__":
    sys.exit(main())

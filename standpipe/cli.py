"""Command-line interface."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from standpipe import filesystem
from standpipe.catalog import discover_table_jobs
from standpipe.plans.dashboard.build import build_dashboard
from standpipe.plans.dashboard.lineage import publish_lineage
from standpipe.plans.dashboard.publication import publish_dashboard
from standpipe.plans.dashboard.refresh import IncomingFiles, refresh_dashboard
from standpipe.plans.dashboard.revisions import edition_changes
from standpipe.plans.intake.inventory import publish_inventory
from standpipe.plans.store.folder_sync import sync_export_folder
from standpipe.plans.survey.history import build_survey_history
from standpipe.session import build_session
from standpipe.settings import PRESETS, Settings
from standpipe.sinks.csv_files import MAX_FILE_BYTES
from standpipe.sinks.editions import INTACT, VersionedOutput
from standpipe.sinks.publish import get_current_version_path, publish_table
from standpipe.sources.folders import SUBFOLDER_SETTING
from standpipe.sources.lookups import read_lookup_folder
from standpipe.streaming.deliveries import ingest_export_folder

RESULTS_DIR = "results"


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument("--output", required=True, help="folder to publish into")

    named_output_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    named_output_args.add_argument("name", help="an output, such as publication")

    settings_args = argparse.ArgumentParser(add_help=False)
    settings_args.add_argument("--settings", choices=PRESETS, default="faithful")
    settings_args.add_argument(
        "--end-year", type=int, help="last forecast year to keep"
    )
    settings_args.add_argument(
        "--progress-years", type=int, nargs=2, metavar=("FIRST", "LAST")
    )
    settings_args.add_argument("--milestone-years", type=int, nargs="+", metavar="YEAR")

    subfolder_args = argparse.ArgumentParser(add_help=False)
    subfolder_args.add_argument(
        "--subfolders", action="store_true", help="also read those of deliveries"
    )

    forecast_args = argparse.ArgumentParser(add_help=False)
    forecast_args.add_argument(
        "--exports", required=True, help="folder of wide CSV exports"
    )
    forecast_args.add_argument(
        "--lookups", required=True, help="folder of the three lookup CSVs"
    )

    survey_args = argparse.ArgumentParser(add_help=False)
    survey_args.add_argument(
        "--workbooks", required=True, help="folder of XLSX workbooks"
    )

    parser = argparse.ArgumentParser(prog="standpipe")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=list(parents), help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command(
        "dashboard",
        _dashboard,
        forecast_args,
        subfolder_args,
        output_args,
        settings_args,
    )
    publish_parser = add_command(
        "publish",
        _publish,
        forecast_args,
        survey_args,
        subfolder_args,
        output_args,
        settings_args,
    )
    publish_parser.add_argument("--max-file-bytes", type=int, default=MAX_FILE_BYTES)
    refresh_parser = add_command(
        "refresh", _refresh, subfolder_args, output_args, settings_args
    )
    refresh_parser.add_argument(
        "--state", required=True, help="folder of all that was received so far"
    )
    refresh_parser.add_argument("--exports", help="folder of new exports")
    refresh_parser.add_argument("--workbooks", help="folder of new workbooks")
    refresh_parser.add_argument("--lookup-edits", help="folder of new lookup files")
    refresh_parser.add_argument(
        "--lookups", help="folder of the three lookup CSVs to start from"
    )
    refresh_parser.add_argument("--max-file-bytes", type=int, default=MAX_FILE_BYTES)
    add_command(
        "sync", _sync, forecast_args, subfolder_args, output_args, settings_args
    )
    add_command("trace", _trace, forecast_args, subfolder_args, output_args)
    add_command("inventory", _inventory_files, output_args).add_argument(
        "folder", help="top folder of deliveries"
    )
    add_command("locate", _print_current_path, named_output_args)
    add_command("verify", _verify, named_output_args).add_argument(
        "--number", type=int, help="an earlier edition"
    )
    add_command("rollback", _roll_back, named_output_args).add_argument(
        "--to", type=int, metavar="NUMBER"
    )
    add_command("editions", _list_versions, named_output_args).add_argument(
        "--keep", type=int, default=2
    )
    changes_parser = add_command("changes", _diff_versions, output_args)
    changes_parser.add_argument(
        "--between", type=int, nargs=2, default=(), metavar=("OLD", "NEW")
    )
    add_command("ingest", _ingest, forecast_args, subfolder_args, output_args)
    survey_parser = add_command(
        "survey", _survey, survey_args, subfolder_args, output_args
    )
    survey_parser.add_argument("--settings", choices=PRESETS, default="faithful")
    run_parser = add_command("run", _run, output_args, settings_args)
    run_parser.add_argument("job", choices=discover_table_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of stored tables")
    add_command("list", _list_jobs)
    return parser


def _build_ingest_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        overrides={SUBFOLDER_SETTING: "true"} if options.subfolders else None
    )


def _resolve_settings(options: argparse.Namespace) -> Settings:
    settings = PRESETS[options.settings]
    return replace(
        settings,
        end_year=options.end_year or settings.end_year,
        progress_years=tuple(options.progress_years or settings.progress_years),
        milestone_years=tuple(options.milestone_years or settings.milestone_years),
    )


def _dashboard(options: argparse.Namespace) -> None:
    """Build the five dashboard reports from exports and lookups."""
    folders = options.exports, options.lookups, options.output
    build_dashboard(
        _build_ingest_session(options), *folders, _resolve_settings(options)
    ).show(truncate=False)


def _publish(options: argparse.Namespace) -> None:
    """Publish all eleven dashboard files together under stable names."""
    folders = options.exports, options.workbooks, options.lookups, options.output
    config_args = _resolve_settings(options), options.max_file_bytes
    publish_dashboard(_build_ingest_session(options), *folders, *config_args).show(
        truncate=False
    )


def _refresh(options: argparse.Namespace) -> None:
    """Ingest new exports, workbooks and lookup edits, then republish the dashboard."""
    incoming_files = IncomingFiles(
        options.exports, options.workbooks, options.lookup_edits
    )
    folders = options.state, options.output, options.lookups
    config_args = _resolve_settings(options), options.max_file_bytes
    refresh_dashboard(
        _build_ingest_session(options), incoming_files, *folders, *config_args
    ).show(truncate=False)


def _sync(options: argparse.Namespace) -> None:
    """Sync the stored facts with the current contents of the export folder."""
    folders = options.exports, options.lookups, options.output
    result = sync_export_folder(
        _build_ingest_session(options), *folders, _resolve_settings(options)
    )
    print(
        f"{result.files_read} files read, {result.files_withdrawn} earlier versions withdrawn"
    )


def _trace(options: argparse.Namespace) -> None:
    """Publish lineage linking each forecast report value to its source export cells."""
    folders = options.exports, options.lookups, options.output
    print(
        f"{publish_lineage(_build_ingest_session(options), *folders).count()} links stored"
    )


def _inventory_files(options: argparse.Namespace) -> None:
    """Count the files, bytes and duplicates in each folder of an input directory tree."""
    inventory = publish_inventory(build_session(), options.folder, options.output)
    inventory.orderBy("depth", "folder").show(truncate=False)


def _print_current_path(options: argparse.Namespace) -> None:
    """Print the path of an output's current version."""
    version_path = get_current_version_path(
        build_session(), options.output, options.name
    )
    if version_path is None:
        raise SystemExit(f"{options.name} has not been published in {options.output}")
    print(version_path)


def _verify(options: argparse.Namespace) -> None:
    """Verify a version's files against the checksums recorded at write time."""
    file_states = (
        VersionedOutput(build_session(), options.output, options.name)
        .verify(options.number)
        .collect()
    )
    errors = sorted(
        f"{file} is {state}" for file, state in file_states if state != INTACT
    )
    if errors or not file_states:
        raise SystemExit("\n".join(errors) or f"{options.name} has no checksums")
    print(f"{len(file_states)} files are intact")


def _roll_back(options: argparse.Namespace) -> None:
    """Roll back an output to an earlier version."""
    manifest = VersionedOutput(build_session(), options.output, options.name).roll_back(
        options.to
    )
    print(f"{manifest['edition']} is current again, as number {manifest['number']}")


def _list_versions(options: argparse.Namespace) -> None:
    """List an output's versions with their sizes and retention status."""
    versions = VersionedOutput(build_session(), options.output, options.name).retention(
        options.keep
    )
    for row in versions.orderBy("edition").toLocalIterator():
        print(f"{row.edition}  {row.state:8}{row.files:8} files{row.bytes:18,} bytes")


def _diff_versions(options: argparse.Namespace) -> None:
    """Diff two versions of the publication and write the changed records."""
    changes_df = edition_changes(build_session(), options.output, *options.between)
    published_df = publish_table(
        changes_df, filesystem.join(options.output, RESULTS_DIR), "edition_changes"
    )
    published_df.groupBy("report").count().show(truncate=False)


def _ingest(options: argparse.Namespace) -> None:
    """Incrementally append facts from exports added since the last run."""
    spark = _build_ingest_session(options)
    lookups = read_lookup_folder(spark, options.lookups)
    facts = ingest_export_folder(spark, options.exports, lookups, options.output)
    print(f"{facts.count()} facts stored")


def _survey(options: argparse.Namespace) -> None:
    """Build a single history of observed coverage from survey workbooks."""
    spark = _build_ingest_session(options)
    settings = PRESETS[options.settings]
    history = build_survey_history(spark, options.workbooks, options.output, settings)
    print(f"{history.count()} rows written")


def _run(options: argparse.Namespace) -> None:
    """Run a job on the stored tables and write its result as Parquet."""
    job = discover_table_jobs()[options.job]
    available_kwargs = {
        "output_dir": options.output,
        "settings": _resolve_settings(options),
    }
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    if "settings" not in job_kwargs and available_kwargs["settings"] != Settings():
        raise SystemExit(f"{options.job} takes no settings")
    result_df = job(build_session(), options.data, **job_kwargs)
    results_dir = filesystem.join(options.output, RESULTS_DIR)
    published_df = publish_table(result_df, results_dir, options.job)
    version_path = get_current_version_path(
        result_df.sparkSession, results_dir, options.job
    )
    print(f"{published_df.count()} rows written to {version_path}")


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to the "run" command."""
    for name, job in sorted(discover_table_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")

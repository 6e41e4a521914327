"""Command-line interface. Run as `python -m threadmood COMMAND ...` or via `spark-submit`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from threadmood.functions.polarity import Cutoffs
from threadmood.learning.training import TrainingSettings
from threadmood.plans import sentiment_job
from threadmood.plans.corpus_job import clean_corpus_files
from threadmood.plans.stages import Run
from threadmood.queries import (
    analysis,
    deliveries,
    inputs,
    quality,
    reports,
    scoring,
    streams,
    text,
    text_steps,
    training,
)
from threadmood.session import build_session
from threadmood.sources import schemas

QUERY_MODULES = (
    reports,
    scoring,
    analysis,
    quality,
    training,
    text,
    text_steps,
    inputs,
    deliveries,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(args)


def _run(args: argparse.Namespace) -> None:
    """Ingest raw dumps, train both classifiers, score the comments and write the reports."""
    raw_inputs = sentiment_job.Dumps(
        args.comments,
        args.submissions,
        args.labels,
        args.label_columns,
        args.multiline_labels,
    )
    settings = _build_job_settings(
        args, TrainingSettings(tuple(args.penalties), seed=args.seed)
    )
    _print_stages(
        sentiment_job.run_sentiment_job(
            build_session(), raw_inputs, args.output, settings
        )
    )


def _score(args: argparse.Namespace) -> None:
    """Score Parquet tables with a saved model and write the reports."""
    paths = args.comments, args.submissions, args.model, args.output
    _print_stages(
        sentiment_job.run_with_saved_model(
            build_session(), *paths, _build_job_settings(args)
        )
    )


def _score_dumps(args: argparse.Namespace) -> None:
    """Ingest raw dumps, score them with a saved model and write the reports."""
    raw_inputs = sentiment_job.Dumps(args.comments, args.submissions)
    settings = _build_job_settings(args)
    run = sentiment_job.score_dumps(
        build_session(), raw_inputs, args.model, args.output, settings
    )
    _print_stages(run)


def _export(args: argparse.Namespace) -> None:
    """Export the model trained by `run` in the format that `score` and the queries load."""
    spark = build_session()
    sentiment_job.trained_model(spark, args.job).save(spark, args.output, args.name)


def _clean(args: argparse.Namespace) -> None:
    """Clean a JSON-lines corpus into parsed text and n-grams, with each line's position and id."""
    clean_corpus_files(build_session(), args.corpus, args.output, args.field)


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of tables, and show its first rows or write it to Parquet."""
    result_df = discover_queries()[args.name](build_session(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _list(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in discover_queries().items()
    }
    print(
        "".join(f"{name:30}{summary}\n" for name, summary in summaries.items()), end=""
    )


def _build_job_settings(
    args: argparse.Namespace, training_settings: TrainingSettings = TrainingSettings()
) -> sentiment_job.JobSettings:
    cutoffs = Cutoffs(args.pos_cutoff, args.neg_cutoff)
    return sentiment_job.JobSettings(
        cutoffs, args.share, args.seed, training=training_settings, states=args.states
    )


def _print_stages(run: Run) -> None:
    for name, action in run.actions.items():
        print(f"{name:18}{action:8}{run.paths[name]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "threadmood", description="Forum sentiment analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    output_help = "the job's folder; a rerun reuses the stages that are finished there"
    dump_help = "JSON-lines files, plain or compressed"
    table_help = "Parquet table"
    run_parser = add_command(
        "run",
        _run,
        comments=dump_help,
        submissions=dump_help,
        labels="CSV files",
        output=output_help,
    )
    run_parser.add_argument(
        "--label-columns",
        nargs=2,
        default=schemas.LABELS.names,
        metavar=("ID", "LABEL"),
        help="headings of the comment id and the label",
    )
    run_parser.add_argument(
        "--multiline-labels",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether a label may hold a line break, which ties each file to one task",
    )
    run_parser.add_argument(
        "--penalties",
        nargs="+",
        type=float,
        default=TrainingSettings.penalties,
        help="penalties to choose from by cross-validation",
    )
    model_help = "folder with model_terms.parquet and model_intercepts.parquet"
    score_parser = add_command(
        "score",
        _score,
        comments=table_help,
        submissions=table_help,
        model=model_help,
        output=output_help,
    )
    score_dumps_parser = add_command(
        "score-dumps",
        _score_dumps,
        comments=dump_help,
        submissions=dump_help,
        model=model_help,
        output=output_help,
    )
    for job_parser in (run_parser, score_parser, score_dumps_parser):
        job_parser.add_argument("--pos-cutoff", type=float, default=Cutoffs.pos)
        job_parser.add_argument("--neg-cutoff", type=float, default=Cutoffs.neg)
        job_parser.add_argument(
            "--share", type=float, default=1.0, help="share of comments to score"
        )
        job_parser.add_argument(
            "--seed", type=int, default=0, help="seed of all random draws"
        )
        job_parser.add_argument(
            "--states", help="Parquet table of state_name, for other than US states"
        )

    export_parser = add_command(
        "export", _export, job="output folder of `run`", output="new folder"
    )
    export_parser.add_argument(
        "--name", default="trained", help="name to record with the model"
    )
    clean_parser = add_command(
        "clean", _clean, corpus=dump_help, output="new Parquet folder"
    )
    clean_parser.add_argument(
        "--field", default="body", help="the field that holds the text"
    )
    query_parser = add_command("query", _query, tables="folder of NAME.parquet tables")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see `list`"
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder for the whole result"
    )
    add_command("list", _list)
    return parser

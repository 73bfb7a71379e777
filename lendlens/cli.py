"""Command-line interface: ``python -m lendlens <command>``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendlens.operators.selection import MAX_RANKING_ROWS
from lendlens.plans import (
    cleaning,
    experiment,
    explanation,
    exploration,
    features,
    ingestion,
    lookups,
    preparation,
    score_quality,
    scoring,
    training,
)
from lendlens.session import build_session
from lendlens.sources.csv_files import write_csv
from lendlens.sources.model_store import ModelStore, Release
from lendlens.streaming import aggregates, applications, deliveries

Report = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, Namespace], DataFrame]

_REPORT_MODULES = (
    exploration,
    cleaning,
    features,
    ingestion,
    preparation,
    score_quality,
    training,
    scoring,
    experiment,
    explanation,
    lookups,
)

_STREAMS = {
    "balances": aggregates.balance_summary_job,
    "payments": aggregates.payment_features_job,
    "applications": applications.application_features_job,
    "bureau": deliveries.bureau_upsert_job,
}


def _is_report_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def reports() -> dict[str, Report]:
    """Return the public plan functions callable as ``(spark, data_dir) -> DataFrame``."""
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_report_function(function)
    }


def _run_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert the raw tables to typed Parquet and report control totals."""
    return ingestion.load_raw_tables(spark, args.data, args.into)


def _run_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate and publish a model."""
    overrides = json.loads(Path(args.settings).read_text()) if args.settings else {}
    settings = training.TrainingSettings.from_dict(overrides)
    version = training.train(
        ModelStore(spark, args.store), args.data, settings, args.version
    )
    return version.evaluation.read()


def _run_publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set the model version and threshold used for scoring."""
    store = ModelStore(spark, args.store)
    store.publish(Release(args.version, args.threshold))
    return store.auc_log.read_all()


def _run_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the new applications with the published model."""
    store = ModelStore(spark, args.store)
    return scoring.read_run(store, scoring.score(store, args.data, args.run))


def _run_rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new bureau deliveries and rescore the affected applications."""
    store = ModelStore(spark, args.store)
    bureau = ingestion.BureauStore(spark, args.loans)
    refresh = scoring.rescore(store, bureau, args.data, args.after, args.run)
    return scoring.compare_runs(store, refresh)


def _explain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Explain the published model's scores for the given applications."""
    return lookups.explain_scores(ModelStore(spark, args.store), args.data, args.ids)


def _run_loans(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the bureau loans and previous applications of the given applicants."""
    return lookups.get_applicant_loans(spark, args.data, args.ids)


def _run_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the ordered payment or monthly balance history of the given loans."""
    history_df = lookups.get_loan_histories(
        spark, args.data, args.earlier_loans, args.bureau_loans
    )
    return history_df.orderBy("table_name", "loan_id", "seq_no")


def _run_predictions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the stored predictions for the latest run or a named run."""
    predictions = ModelStore(spark, args.store).predictions
    return predictions.read(args.run) if args.run else predictions.read_latest()


def _run_experiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a model experiment step, persisting intermediate results for later steps."""
    study = experiment.Experiment.prepare(
        spark, args.data, args.store, args.ranking_rows or None
    )
    steps = {
        "prepare": study.overview,
        "rank": study.ranking_table,
        "sweep": lambda: study.sweep(experiment.SWEEP_LEARNERS[args.model]),
        "tune": lambda: study.staged_search(*experiment.SEARCHES[args.model]),
        "compare": study.compare,
        "explain": lambda: explanation.ModelExplanation(study).report(),
        "permute": lambda: explanation.ModelExplanation(study).permutation_importance(),
        "vary": lambda: explanation.ModelExplanation(study).partial_dependence(),
    }
    return steps[args.step]()


def _run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the delivered bureau files to the stored loans and features."""
    store = ingestion.BureauStore(spark, args.store)
    ingestion.apply_deliveries(store, args.data)
    if args.compact:
        store.loans.compact()
        store.features.compact()
    return store.features.read()


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process new files incrementally, either once or on a trigger interval."""
    if args.table == "scores":
        models = ModelStore(spark, args.models)
        job = applications.build_scoring_job(
            models, args.data, args.store, args.files_per_batch
        )
    else:
        job = _STREAMS[args.table](spark, args.data, args.store, args.files_per_batch)
    job.start(args.interval).awaitTermination()
    return job.read()


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute one report from the raw tables."""
    return reports()[args.name](spark, args.data)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lendlens", description="Credit-default risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, data: bool = True, store: bool = True
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=RawDescriptionHelpFormatter
        )
        sub.set_defaults(command=handler)
        if data:
            sub.add_argument("--data", required=True, help="folder of the raw tables")
        if store:
            sub.add_argument(
                "--store", required=True, help="folder that keeps the job's state"
            )
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        sub.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
        sub.add_argument("--where", help="SQL condition that the result rows must meet")
        sub.add_argument(
            "--output", help="new folder for the result: CSV if it ends in .csv"
        )
        return sub

    add_command("load", _run_load, store=False).add_argument(
        "--into", required=True, help="new folder"
    )

    train = add_command("train", _run_train)
    train.add_argument(
        "--settings", help="JSON file with n_features, model and hyperparameters"
    )
    train.add_argument(
        "--version", help="name of the version; a stopped one is finished"
    )

    publish = add_command("publish", _run_publish, data=False)
    publish.add_argument("--version", required=True)
    publish.add_argument("--threshold", type=float, default=training.SCORING_THRESHOLD)

    add_command("score", _run_score).add_argument(
        "--run", help="name of the run; a known one is replaced"
    )
    add_command("predictions", _run_predictions, data=False).add_argument("--run")

    rescore = add_command("rescore", _run_rescore)
    rescore.add_argument(
        "--loans", required=True, help="store of the loans, as used by 'ingest'"
    )
    rescore.add_argument("--after", help="run to start from; by default the latest")
    rescore.add_argument("--run", help="name of the new run")

    add_command("explain", _explain).add_argument("ids", type=int, nargs="+")
    add_command("loans", _run_loans, store=False).add_argument(
        "ids", type=int, nargs="+"
    )
    history = add_command("history", _run_history, store=False)
    history.add_argument(
        "--earlier-loans", type=int, nargs="+", default=[], metavar="ID"
    )
    history.add_argument(
        "--bureau-loans", type=int, nargs="+", default=[], metavar="ID"
    )

    study = add_command("experiment", _run_experiment)
    steps = [
        "prepare",
        "rank",
        "sweep",
        "tune",
        "compare",
        "explain",
        "permute",
        "vary",
    ]
    study.add_argument("step", choices=steps)
    study.add_argument(
        "--ranking-rows",
        type=int,
        default=MAX_RANKING_ROWS,
        help="most rows to rank on; 0 for all",
    )
    study.add_argument("--model", choices=list(experiment.SEARCHES), default="tree")

    ingest = add_command("ingest", _run_ingest)
    ingest.add_argument(
        "--compact", action="store_true", help="fold the updates in afterwards"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("table", choices=[*_STREAMS, "scores"])
    stream.add_argument(
        "--models", help="store of the published model, needed for 'scores'"
    )
    stream.add_argument(
        "--interval", help="keep running and look this often, e.g. '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)

    report = add_command("report", _run_report, store=False)
    report.add_argument("name", choices=list(reports()), metavar="name")
    report.epilog = "\n".join(
        f"{name}\n    {f.__doc__}" for name, f in reports().items()
    )
    return parser


def _output_result(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(truncate=40)
    elif output.endswith(".csv"):
        write_csv(result, output)
    else:
        result.write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is _run_stream and args.table == "scores" and not args.models:
        parser.error("streaming scores needs --models")
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("lendlens").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result = args.command(spark, args)
    _output_result(result.filter(args.where) if args.where else result, args.output)

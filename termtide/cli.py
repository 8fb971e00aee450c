"""Command-line interface: ``python -m termtide COMMAND``. Exits non-zero if a job fails."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from termtide import settings as defaults
from termtide.jobs import update
from termtide.jobs.quarantine import migrate_framed_files
from termtide.jobs.rebuild import rebuild_model
from termtide.operators.scoring import score_terms
from termtide.session import build_session
from termtide.settings import CleaningRules, ModelSettings
from termtide.sources import framed_files, tables, text_files
from termtide.sources.corpus import Corpus
from termtide.sources.mail_files import read_mail
from termtide.sources.models import load_model
from termtide.streaming.refresh import refresh_model

Arguments = argparse.Namespace

_PATHS = {
    "mail": "folder of .eml exports, or a table of raw messages whose name ends in .parquet",
    "messages": "Parquet table of raw messages",
    "accounts": "Parquet table of the mailboxes' settings",
    "corpus": "folder of the stored corpus",
    "model": "folder of the saved model",
    "source": "what to import",
    "target": "folder to write to",
}


def _settings(args: Arguments) -> ModelSettings:
    return ModelSettings(
        args.num_features, args.min_token_length, args.window_size, args.window
    )


def _ingestion_options(args: Arguments) -> dict:
    rules = CleaningRules(tuple(args.drop_prefixes), args.empty_text)
    return {"folder": args.folder, "settings": _settings(args), "rules": rules}


def _open_corpus(spark: SparkSession, path: str) -> Corpus:
    corpus = Corpus(spark, path)
    if not corpus.n_appends():
        raise FileNotFoundError(f"no corpus at {path}")
    return corpus


def _update(spark: SparkSession, args: Arguments) -> None:
    """Append a mail folder to the corpus, rebuild the model and print a report."""
    report = update.run_update(
        spark, args.mail, args.corpus, args.model, **_ingestion_options(args)
    )
    print(json.dumps({"corpus": args.corpus, "model": args.model, **asdict(report)}))


def _update_batches(spark: SparkSession, args: Arguments) -> None:
    """Run one update per batch that has not been reported yet, and print all reports."""
    messages = tables.read_as(spark, args.messages, "mail_messages")
    corpus = Corpus(spark, args.corpus)
    reports = update.run_update_per_batch(
        messages, corpus, args.model, **_ingestion_options(args)
    )
    for report in reports.orderBy("batch_id").toLocalIterator():
        print(json.dumps(report.asDict()))


def _update_accounts(spark: SparkSession, args: Arguments) -> None:
    """Update the model of every mailbox that has new mail, and show the largest changes."""
    messages = tables.read_as(spark, args.messages, "mail_messages")
    accounts = tables.read_as(spark, args.accounts, "mail_accounts")
    corpus = Corpus(spark, args.corpus)
    report = update.run_account_updates(
        messages, accounts, corpus, args.model, **_ingestion_options(args)
    )
    report.orderBy("n_appended", ascending=False).show()


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Watch a mail folder, append only new messages and keep the model current."""
    messages = read_mail(spark, args.mail, args.folder, streaming=True)
    interval = None if args.drain else args.interval
    query = refresh_model(
        messages, args.corpus, args.model, interval=interval, **_ingestion_options(args)
    )
    query.awaitTermination()


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Save the model of the stored corpus, for example with another window."""
    rebuild_model(_open_corpus(spark, args.corpus), args.model, _settings(args))


def _import(spark: SparkSession, args: Arguments) -> None:
    """Append existing documents to the corpus."""
    corpus = Corpus(spark, args.corpus)
    if args.format == "text":
        corpus.append_documents(text_files.read_text_corpus(spark, args.source))
    elif args.format == "framed":
        files = framed_files.read_framed_files(spark, args.source)
        migration_path = f"{args.corpus}/migrations/{corpus.n_appends()}"
        corpus.append_documents(migrate_framed_files(files, migration_path))
    else:
        corpus.append_documents(tables.read_as(spark, args.source, "corpus_docs"))
    print(json.dumps({name: corpus.state()[name] for name in ("n_appended", "n_docs")}))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the corpus as text files, one folder per mailbox and one document per line."""
    corpus = _open_corpus(spark, args.corpus)
    if args.append_from is None:
        text_files.write_account_texts(corpus.read(), args.target, "position")
    else:
        text_files.append_account_texts(
            corpus.read(args.append_from), args.target, "position"
        )
    print(json.dumps({"n_appends": corpus.n_appends()}))


def _lookup(spark: SparkSession, args: Arguments) -> None:
    """Print the saved model's scores of some terms, which are taken as written."""
    model = load_model(spark, args.model)
    terms = spark.createDataFrame([(term,) for term in args.terms], "term string")
    scored = score_terms(terms, model.rows, model.settings.num_features)
    print(json.dumps(dict(scored.select("term", "score").collect())))


def _add_model_options(parser: argparse.ArgumentParser, window: str = "first") -> None:
    parser.add_argument(
        "--window", choices=defaults.WINDOW_SIDES, default=window, help="its side"
    )
    parser.add_argument(
        "--window-size", type=int, default=defaults.WINDOW_SIZE, help="documents"
    )
    parser.add_argument(
        "--num-features", type=int, default=defaults.NUM_FEATURES, help="buckets"
    )
    parser.add_argument(
        "--min-token-length",
        type=int,
        default=defaults.MIN_TOKEN_LENGTH,
        help="characters",
    )


def _add_mail_options(parser: argparse.ArgumentParser, window: str = "first") -> None:
    _add_model_options(parser, window)
    parser.add_argument(
        "--folder", default=defaults.MAIL_FOLDER, help="mail folder to read"
    )
    parser.add_argument(
        "--drop-prefixes",
        nargs="*",
        default=defaults.DEFAULT_RULES.drop_prefixes,
        help="starts of the lines to remove",
    )
    parser.add_argument(
        "--empty-text", default="", help="text of mail that loses every line"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termtide", description="Relevance models from mail."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATHS[path_arg])
        return subparser

    _add_mail_options(add_command("update", _update, "mail", "corpus", "model"))
    _add_mail_options(
        add_command("update-batches", _update_batches, "messages", "corpus", "model")
    )
    _add_mail_options(
        add_command(
            "update-accounts",
            _update_accounts,
            "messages",
            "accounts",
            "corpus",
            "model",
        )
    )
    refresh = add_command("refresh", _refresh, "mail", "corpus", "model")
    _add_mail_options(refresh, window="latest")
    refresh.add_argument(
        "--interval", default=defaults.REFRESH_INTERVAL, help="between refreshes"
    )
    refresh.add_argument(
        "--drain", action="store_true", help="stop when no new mail is left"
    )
    _add_model_options(add_command("rebuild", _rebuild, "corpus", "model"))
    add_command("import", _import, "source", "corpus").add_argument(
        "--format",
        choices=["text", "framed", "table"],
        default="text",
        help="text files, files with length prefixes, or a Parquet table of documents",
    )
    add_command("export", _export, "corpus", "target").add_argument(
        "--append-from",
        type=int,
        help="add to the target what came after an export that printed this n_appends",
    )
    add_command("lookup", _lookup, "model").add_argument("terms", nargs="+")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(build_session(), args)

"""Keep film documents in step with a relational catalogue, and search them.

Locations are paths or URIs on any file system that Spark can reach.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import islice, repeat
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reeldex import plans
from reeldex.jobs import acceptance
from reeldex.jobs.answers import answer_requests, with_stored_documents
from reeldex.jobs.intake import Intake
from reeldex.jobs.publish import publish_incremental
from reeldex.jobs.snapshot import consistent_snapshot
from reeldex.jobs.sync import POLL_SECONDS, Sync
from reeldex.operators.facets import FACET_SIZE, facet, explode_keyword_values
from reeldex.schema import (
    DOCUMENT_FIELDS,
    KEYWORD_FIELDS,
    NESTED_KEYWORD_FIELDS,
    PERSON_FIELDS,
    ROOT_FIELDS,
)
from reeldex.search import matching, requests
from reeldex.search.stored_index import StoredIndex
from reeldex.session import get_session
from reeldex.sinks.bulk_files import write_bulk_files
from reeldex.sinks.collection import Collection
from reeldex.sinks.delivery import Delivery
from reeldex.sinks.receivers import SearchService
from reeldex.sources.catalog import Source, read_catalog, read_films
from reeldex.sources.database import Database
from reeldex.sources.tables import SCHEMAS, read_analyzer, read_table
from reeldex.streaming.counts import LiveDictionary, LiveGenreFacet
from reeldex.streaming.documents import (
    CatalogEdits,
    CatalogSync,
    FilmChanges,
    Submissions,
)
from reeldex.streaming.monitoring import FeedMetrics, SearchAlerts
from reeldex.streaming.runner import POLL_INTERVAL, Progress, StreamJob, follow

Arguments = argparse.Namespace

_DOCUMENT_STREAMS = {
    "catalog": CatalogSync,
    "film-changes": FilmChanges,
    "catalog-edits": CatalogEdits,
}
STREAMS = [
    *_DOCUMENT_STREAMS,
    "submissions",
    "dictionary",
    "genre-facet",
    "alerts",
    "metrics",
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reeldex").setLevel(logging.INFO)
    if arguments.conf:
        get_session(settings=dict(setting.split("=", 1) for setting in arguments.conf))
    return arguments.command(arguments) or 0


def available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every plan by a name such as ``search.fuzzy_search``."""
    found = {}
    for entry in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{entry.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and _is_plan(function)
            ):
                found[f"{entry.name}.{name}"] = function
    return found


def _is_plan(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, given in signature.parameters.items()
        if given.default is given.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def _sync(arguments: Arguments) -> int:
    """Poll a source for changed films and upsert their documents."""
    spark = get_session()
    delivery = _build_delivery(arguments) if arguments.search_url else None
    sync = Sync(
        spark,
        arguments.collection,
        arguments.state,
        timedelta(seconds=arguments.lookback),
        delivery,
    )
    sources = islice(repeat(_build_source(spark, arguments)), arguments.cycles)
    return 1 if sync.serve(sources, arguments.pause, arguments.reload) else 0


def _deliver(arguments: Arguments) -> None:
    """Send the documents written since the last delivery to a search service."""
    publish_incremental(
        Collection(get_session(), arguments.collection),
        _build_delivery(arguments),
        arguments.state,
    )


def _build_delivery(arguments: Arguments) -> Delivery:
    service = SearchService(arguments.search_url, arguments.search_headers)
    service.ensure_index()
    return Delivery(service)


def _build_source(spark: SparkSession, arguments: Arguments) -> Source:
    if arguments.source.startswith("jdbc:"):
        database = Database(
            spark, arguments.source, arguments.jdbc_options, readers=arguments.readers
        )
        if arguments.consistent:
            return lambda cursor: consistent_snapshot(database)[0].changed_since(cursor)
        return database.changed_since
    return lambda cursor: read_catalog(spark, arguments.source).changed_since(cursor)


def _stream(arguments: Arguments) -> None:
    """Follow the Parquet files that a feed drops into a folder."""
    spark = get_session()
    progress = Progress(
        f"{arguments.state}/checkpoint", None if arguments.once else POLL_INTERVAL
    )
    follow(
        spark, _build_stream_job(spark, arguments), arguments.inbox, progress
    ).awaitTermination()


def _build_stream_job(spark: SparkSession, arguments: Arguments) -> StreamJob:
    data, target = arguments.data, arguments.target
    match arguments.job:
        case name if name in _DOCUMENT_STREAMS:
            return _DOCUMENT_STREAMS[name](
                Collection(spark, target), lambda: read_catalog(spark, data)
            )
        case "submissions":
            return Submissions(Intake(spark, target))
        case "dictionary":
            return LiveDictionary(
                read_films(spark, data), read_analyzer(spark, data), target
            )
        case "genre-facet":
            return LiveGenreFacet(read_catalog(spark, data).changed_since(None), target)
        case "alerts":
            return SearchAlerts(
                read_table(spark, data, "search_request"),
                read_analyzer(spark, data),
                target,
            )
        case _:
            return FeedMetrics(spark, target)


def _index(arguments: Arguments) -> None:
    """Build the search index of a collection, or bring it up to date."""
    spark = get_session()
    index = StoredIndex.create(
        spark, arguments.index, read_analyzer(spark, arguments.data)
    )
    index.follow(Collection(spark, arguments.collection))


def _search(arguments: Arguments) -> None:
    """Print the best hits for a text, one JSON line each."""
    ask = requests.fuzzy if arguments.fuzzy else requests.multi_match
    _print_hits(
        arguments, ask(arguments.field or ROOT_FIELDS, arguments.text, arguments.size)
    )


def _nested(arguments: Arguments) -> None:
    """Print the films in which one and the same person meets all conditions."""
    given = {"name": arguments.name, "id": arguments.id}
    clauses = [
        (f"{arguments.path}.{part}", text)
        for part, texts in given.items()
        for text in texts
    ]
    _print_hits(arguments, requests.nested(arguments.path, clauses, arguments.size))


def _lookup(arguments: Arguments) -> None:
    """Print the documents with exactly this id or other keyword."""
    _print_hits(
        arguments, requests.term(arguments.field, arguments.value, arguments.size)
    )


def _facet(arguments: Arguments) -> None:
    """Print the commonest values of a field, each with its number of documents."""
    values = explode_keyword_values(
        Collection(get_session(), arguments.collection).read(), arguments.field, "key"
    )
    _print_by_rank(facet(values, "key", arguments.size))


def _answer(arguments: Arguments) -> None:
    """Answer a table of requests of any kinds, and write their hits, totals and facets."""
    spark = get_session()
    asked = spark.read.schema(SCHEMAS["search_request"]).parquet(arguments.requests)
    collection = Collection(spark, arguments.collection)
    index = StoredIndex(spark, arguments.index)
    answer_requests(collection, index, asked, arguments.output)


def _print_hits(arguments: Arguments, request: requests.Request) -> None:
    spark = get_session()
    collection = Collection(spark, arguments.collection)
    table = requests.request_table(spark, [request])
    if request["kind"] == "term":
        results = matching.look_up_terms(collection.read(), table)
    else:
        results = matching.search(StoredIndex(spark, arguments.index).read(), table)
    hits = with_stored_documents(results.pages(), collection)
    _print_by_rank(hits.select("rank", "score", "total_hits", *DOCUMENT_FIELDS))


def _print_by_rank(rows: DataFrame) -> None:
    for row in rows.orderBy("rank").toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), ensure_ascii=False))


def _check(arguments: Arguments) -> None:
    """Run the acceptance checks on a collection and its index."""
    spark = get_session()
    documents = Collection(spark, arguments.collection).read()
    index = StoredIndex(spark, arguments.index).read()
    checks = acceptance.run_checks(documents, index, arguments.word, arguments.actor)
    checks.show(truncate=False)
    acceptance.assert_checks_pass(checks, arguments.expect)


def _export(arguments: Arguments) -> None:
    """Write a collection as bulk files."""
    write_bulk_files(
        Collection(get_session(), arguments.collection).read(), arguments.output
    )


def _compact(arguments: Arguments) -> None:
    """Rewrite a collection's live documents into one folder."""
    Collection(get_session(), arguments.collection).compact()


def _plans(_: Arguments) -> None:
    """List the ready-made plans."""
    for name, plan in available_plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def _run(arguments: Arguments) -> None:
    """Run a ready-made plan over a folder of tables."""
    result = available_plans()[arguments.plan](get_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


_LOCATION_HELP = {
    "source": "a folder with the five Parquet tables, or a JDBC URL",
    "data": "the folder with the input tables",
    "collection": "where the documents are stored",
    "state": "where progress is kept between runs",
    "index": "where the search index is stored",
    "requests": "a Parquet table of search requests",
    "inbox": "the folder in which feed files appear",
    "target": "the collection or folder that the job keeps current",
    "search-url": "the address of a search service",
    "output": "a new folder for the result",
}


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("reeldex", description=__doc__)
    parser.add_argument(
        "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Arguments], int | None], *locations: str
    ) -> Callable[..., object]:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(command=run)
        for location in locations:
            added.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return added.add_argument

    json_file = {"type": _json_file, "default": {}, "metavar": "FILE"}

    option = command(_sync, "source", "collection", "state")
    option(
        "--cycles",
        type=int,
        help="stop after this many cycles instead of polling for ever",
    )
    option("--pause", type=float, default=POLL_SECONDS, help="seconds between cycles")
    option(
        "--lookback", type=float, default=0, help="seconds to read behind the cursor"
    )
    option(
        "--reload",
        action="store_true",
        help="ignore the cursor and rebuild every film in each cycle",
    )
    option(
        "--readers",
        type=int,
        default=Database.readers,
        help="database connections per table",
    )
    option(
        "--consistent",
        action="store_true",
        help="read all tables as of one position in the change logs",
    )
    option(
        "--jdbc-options",
        **json_file,
        help="JSON with JDBC options such as user and password",
    )
    option(
        "--search-url",
        help="also deliver the documents to the search service at this address",
    )
    option(
        "--search-headers", **json_file, help="JSON with HTTP headers for that service"
    )

    option = command(_stream, "data", "inbox", "target", "state")
    option("job", choices=STREAMS)
    option(
        "--once",
        action="store_true",
        help="work off the files that are there, then stop",
    )

    command(_index, "collection", "index", "data")

    option = command(_search, "collection", "index")
    option("text")
    option(
        "--field",
        action="append",
        choices=ROOT_FIELDS,
        help="may be repeated; by default all",
    )
    option("--fuzzy", action="store_true", help="tolerate typos")
    option("--size", type=int, help="the number of hits to print")

    option = command(_nested, "collection", "index")
    option("path", choices=PERSON_FIELDS)
    option(
        "--name",
        action="append",
        default=[],
        help="words of which the name has one; may be repeated",
    )
    option("--id", action="append", default=[], help="the person's id")
    option("--size", type=int, help="the number of hits to print")

    option = command(_lookup, "collection")
    option("value")
    option("--field", choices=KEYWORD_FIELDS, default="id")
    option("--size", type=int, help="the number of hits to print")

    option = command(_facet, "collection")
    option("--field", choices=["genres", *NESTED_KEYWORD_FIELDS], default="genres")
    option(
        "--size", type=int, default=FACET_SIZE, help="the number of buckets to print"
    )

    command(_answer, "collection", "index", "requests", "output")

    option = command(_check, "collection", "index")
    option(
        "--word", default=acceptance.SAMPLE_WORD, help="the word for the fuzzy search"
    )
    option(
        "--actor",
        default=acceptance.SAMPLE_ACTOR,
        help="the name for the nested search",
    )
    option(
        "--expect",
        **json_file,
        help='JSON such as {"all_documents": {"observed": 999}}',
    )

    option = command(_deliver, "collection", "state", "search-url")
    option(
        "--search-headers", **json_file, help="JSON with HTTP headers for that service"
    )

    command(_export, "collection", "output")
    command(_compact, "collection")
    command(_plans)

    option = command(_run, "data")
    option(
        "plan",
        choices=available_plans(),
        metavar="plan",
        help="a name that 'plans' lists",
    )
    option("--output", help=_LOCATION_HELP["output"])
    return parser

"""Run the ingestion, maintenance and dashboard jobs from the command line.

A topic is a folder or kafka://host:port/name. Every other location is a path on a file system that all
executors can reach.
"""

import logging
import math
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics.fine import CONDITIONS, HEATMAP_AXES
from hazeline.analytics.selection import FINE_YEARS, DEFAULT_SELECTION, Selection
from hazeline.analytics.star import Star
from hazeline.jobs import dashboards, database, fine_enrichment, ingest, maintenance
from hazeline.jobs.publish import publish_observations
from hazeline.jobs.state import read_star_tables
from hazeline.operators.cleaning import BATCH_SIZE
from hazeline.operators.gate import BATCH_THRESHOLD, audit_star
from hazeline.operators.integrity import key_integrity
from hazeline.schemas import (
    CLIMATE_MEASURES,
    DIM_STATIC_WEATHER,
    DIM_WEATHER,
    STAR_TABLES,
)
from hazeline.session import build_session
from hazeline.sources.csv_files import read_observations, stream_observations
from hazeline.sources.database import Database
from hazeline.sources.store import Changes, TableStore
from hazeline.sources.tables import table_path
from hazeline.sources.topics import Topic, open_topic
from hazeline.sources.weather import (
    CachedWeather,
    HttpArchive,
    WeatherArchive,
    WeatherService,
    WeatherSource,
)
from hazeline.streaming import aggregates
from hazeline.streaming import ingest as streams
from hazeline.streaming.runner import follow_commits
from hazeline.streaming.sample import TARGET_ROWS, sample_fine_topic

# Commit interval of the weather cache. A crash loses at most this many seconds of API responses.
CACHE_COMMIT_SECONDS = 900
# Readers, mirrors and trackers may lag by this many commits before the files they need are listed as unused.
KEEP_COMMITS = 100


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish an observation file to the raw topic in batches, followed by the end-of-stream marker."""
    state = TableStore(spark, args.state) if args.state else None
    publish_observations(
        spark,
        args.file,
        args.raw_topic,
        args.batch_size,
        multiline=args.multiline,
        state=state,
    )


def transform(spark: SparkSession, args: Namespace) -> None:
    """Clean and geocode the raw topic, assign surrogate keys, and write to the clean and fine topics."""
    topics = (
        _with_message_limit(args.raw_topic, args),
        args.clean_topic,
        args.fine_topic,
    )
    streams.transform_stream(
        *topics,
        _read_shapes(spark, args),
        TableStore(spark, args.state),
        follow=args.follow,
    )


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich the clean topic with daily weather."""
    streams.enrich_stream(
        _with_message_limit(args.clean_topic, args),
        args.enriched_topic,
        _build_weather_source(spark, args),
        TableStore(spark, args.state),
        retry_failed=args.retry_failed,
        follow=args.follow,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Append the enriched batches that pass the quality gate to the warehouse."""
    warehouse = TableStore(spark, args.warehouse)
    streams.load_stream(
        _with_message_limit(args.enriched_topic, args),
        warehouse,
        threshold=args.threshold,
        mirror=args.mirror,
        follow=args.follow,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Transform, enrich and load the raw topic in one job."""
    streams.warehouse_stream(
        _with_message_limit(args.raw_topic, args),
        _read_shapes(spark, args),
        _build_weather_source(spark, args),
        TableStore(spark, args.warehouse),
        threshold=args.threshold,
        retry_failed=args.retry_failed,
        mirror=args.mirror,
        follow=args.follow,
    )


def sample(spark: SparkSession, args: Namespace) -> None:
    """Write the first batches of the fine topic to a CSV extract and print its path."""
    fine_topic = _with_message_limit(args.fine_topic, args)
    if path := sample_fine_topic(
        fine_topic, TableStore(spark, args.state), args.target, follow=args.follow
    ):
        print(path)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load a whole observation file into a new warehouse."""
    ingest.backfill_warehouse(
        args.file,
        _read_shapes(spark, args),
        _build_weather_source(spark, args),
        TableStore(spark, args.warehouse),
        batch_size=args.batch_size,
        threshold=args.threshold,
        multiline=args.multiline,
    )


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from a folder that has the five tables as <name>.parquet, without copying them."""
    TableStore(spark, args.warehouse).adopt(
        {name: table_path(args.tables, name) for name in STAR_TABLES}
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new or modified observation files into an adopted warehouse, continuing its id sequences."""
    shapes_df = _read_shapes(spark, args)
    warehouse = TableStore(spark, args.warehouse)
    if args.load_id:
        raw_df = read_observations(spark, args.file, multiline=args.multiline)
        ingest.merge_observations(raw_df, shapes_df, warehouse, args.load_id)
    else:
        ingest.merge_files(args.file, shapes_df, warehouse, multiline=args.multiline)


def enrich_fine(spark: SparkSession, args: Namespace) -> None:
    """Enrich a fine-particle extract and reload the static weather dimension. Fails if the quality gate fails."""
    staging = TableStore(spark, args.staging)
    warehouse = _open_existing_warehouse(spark, args)
    weather_source = _build_weather_source(spark, args)
    gate_result = fine_enrichment.enrich_fine_extract(
        args.extract, staging, warehouse, weather_source, multiline=args.multiline
    )
    if not gate_result.approved:
        raise SystemExit(
            f"Nothing was loaded: see the table {fine_enrichment.RULE_RESULTS} in {staging.folder}"
        )


def retry_weather(spark: SparkSession, args: Namespace) -> None:
    """Retry the weather lookup for stored facts that have no weather."""
    maintenance.retry_missing_weather(
        _open_existing_warehouse(spark, args), _build_weather_source(spark, args)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate rows and compact small files in every table of a warehouse or of a job's state."""
    warehouse = _open_existing_warehouse(spark, args)
    maintenance.compact(warehouse.read_existing(warehouse), warehouse).show()


def list_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a warehouse, state or dashboard store that its recent commits no longer reference."""
    for folder in _open_existing_warehouse(spark, args).unused_folders(
        args.keep_commits
    ):
        print(folder)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality rules and referential integrity checks on the whole warehouse."""
    tables = read_star_tables(_open_existing_warehouse(spark, args))
    reports = {
        "rule_results": audit_star(tables),
        "key_integrity": key_integrity(tables),
    }
    TableStore(spark, args.output).commit(Changes(replace=reports))


def live_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the tables of the live dashboard."""
    selection = Selection(
        first_date=args.first_date,
        last_date=args.last_date,
        particle_groups=args.groups,
        wavelengths=args.wavelengths,
        countries=args.countries,
        continents=args.continents,
        aod_range=args.aod_range,
        enriched=args.enriched,
        present=() if args.include_unknown else DEFAULT_SELECTION.present,
    )
    warehouse = _open_existing_warehouse(spark, args)
    output = TableStore(spark, args.output)

    def refresh() -> None:
        star, pruned_star = (
            Star.of(read_star_tables(warehouse, years))
            for years in (None, selection.years)
        )
        dashboards.refresh_live_dashboard(
            star, output, selection, args.live_tables, args.measures, pruned=pruned_star
        )

    follow_commits(warehouse, refresh, follow=args.follow)


def fine_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the tables of the fine-particle dashboard."""
    warehouse = _open_existing_warehouse(spark, args)
    output = TableStore(spark, args.output)
    weather_dim = DIM_STATIC_WEATHER if args.static_weather else DIM_WEATHER
    weather_tables = {
        weather_dim.name: warehouse.read(weather_dim.name, if_absent=weather_dim.schema)
    }
    star, pruned_star = (
        Star.of(read_star_tables(warehouse, years) | weather_tables, weather_dim)
        for years in (None, args.years)
    )
    options = args.years, args.sites, args.fine_tables, args.heatmap
    dashboards.refresh_fine_dashboard(star, output, *options, pruned=pruned_star)


def track_countries(spark: SparkSession, args: Namespace) -> None:
    """Update per-country KPIs from the commits of a warehouse."""
    aggregates.track_warehouse_kpis(
        _open_existing_warehouse(spark, args),
        TableStore(spark, args.output),
        follow=args.follow,
    )


def track_months(spark: SparkSession, args: Namespace) -> None:
    """Update monthly mean AOD as observation files arrive in a folder."""
    raw_df = stream_observations(spark, args.folder, multiline=args.multiline)
    aggregates.track_monthly_aod(
        raw_df, TableStore(spark, args.output), follow=args.follow
    )


def export_database(spark: SparkSession, args: Namespace) -> None:
    """Mirror the warehouse to a relational database, overwriting the target tables."""
    database.mirror_warehouse(
        _open_existing_warehouse(spark, args), Database(args.jdbc_url), overwrite=True
    )


_ARGUMENT_SPECS = {
    "file": {"help": "observation CSV file, or folder of them"},
    "folder": {"help": "folder of observation CSV files with one header"},
    "extract": {"help": "fine-particle CSV file, or folder of them"},
    "tables": {"help": "folder of Parquet tables"},
    "raw_topic": {"type": open_topic},
    "clean_topic": {"type": open_topic},
    "fine_topic": {"type": open_topic},
    "enriched_topic": {"type": open_topic},
    "warehouse": {"help": "folder of the warehouse"},
    "state": {"help": "folder in which the job remembers its progress"},
    "staging": {"help": "folder for the results of each stage"},
    "output": {"help": "folder for the result tables"},
    "jdbc_url": {"help": "the database's JDBC URL"},
    "--shapes": {
        "required": True,
        "help": "Parquet table of country outlines in GeoJSON",
    },
    "--weather": {
        "required": True,
        "help": "Parquet table of daily weather, or the URL of a weather API",
    },
    "--weather-cache": {
        "help": "folder in which to keep every reply, so that no key is asked for twice"
    },
    "--calls-per-second": {
        "type": float,
        "default": WeatherService.calls_per_second,
        "help": "pace of API calls",
    },
    "--retry-failed": {
        "action": "store_true",
        "help": "ask again for keys whose lookup failed before",
    },
    "--batch-size": {"type": int, "default": BATCH_SIZE, "help": "lines per batch"},
    "--multiline": {"action": "store_true", "help": "values may hold line breaks"},
    "--threshold": {
        "type": float,
        "default": BATCH_THRESHOLD,
        "help": "lowest score with which a batch is loaded",
    },
    "--mirror": {
        "type": Database,
        "metavar": "JDBC_URL",
        "help": "database that also gets each approved batch",
    },
    "--target": {"type": int, "default": TARGET_ROWS, "help": "rows to collect"},
    "--follow": {
        "action": "store_true",
        "help": "keep waiting for input until the stream's end marker",
    },
    "--keep-commits": {
        "type": int,
        "default": KEEP_COMMITS,
        "help": "how many commits readers may still be using",
    },
    "--max-messages": {
        "type": int,
        "help": "commit after this many messages, and take the rest afterwards",
    },
    "--state": {
        "help": "folder in which to remember that the file was sent, so that a rerun sends nothing"
    },
    "--load-id": {
        "help": "name under which the input is merged once, in place of its files' sizes and times"
    },
    "--first-date": {"type": date.fromisoformat},
    "--last-date": {"type": date.fromisoformat},
    "--groups": {"nargs": "*", "default": [], "choices": ["Fine", "Coarse", "Other"]},
    "--wavelengths": {"nargs": "*", "default": [], "type": float},
    "--countries": {"nargs": "*", "default": []},
    "--continents": {"nargs": "*", "default": []},
    "--aod-range": {"nargs": 2, "type": float, "metavar": ("LOW", "HIGH")},
    "--enriched": {
        "action": BooleanOptionalAction,
        "help": "only facts with, or only those without, weather",
    },
    "--include-unknown": {
        "action": "store_true",
        "help": "also facts without a date, wavelength or country",
    },
    "--measures": {
        "nargs": "+",
        "default": CLIMATE_MEASURES,
        "choices": CLIMATE_MEASURES,
        "help": "climate to plot",
    },
    "--heatmap": {
        "nargs": 2,
        "default": HEATMAP_AXES,
        "choices": CONDITIONS,
        "metavar": ("X", "Y"),
    },
    "--years": {
        "nargs": 2,
        "type": int,
        "default": FINE_YEARS,
        "metavar": ("FIRST", "LAST"),
    },
    "--sites": {"nargs": "*", "help": "station names; all if omitted"},
    "--live-tables": {
        "nargs": "*",
        "default": [],
        "choices": dashboards.LIVE_EXTRAS,
        "help": "further tables",
    },
    "--fine-tables": {
        "nargs": "*",
        "default": [],
        "choices": dashboards.FINE_EXTRAS,
        "help": "further tables",
    },
    "--static-weather": {
        "action": "store_true",
        "help": "use the weather that enrich-fine loaded",
    },
}
_WEATHER_OPTIONS = "--weather --weather-cache --calls-per-second --retry-failed"
_FILTER_OPTIONS = "--first-date --last-date --groups --wavelengths --countries --continents --aod-range --enriched"
_CONSUMER_OPTIONS = "--follow --max-messages"
_COMMANDS = {
    publish: "file raw_topic --batch-size --multiline --state",
    transform: f"raw_topic clean_topic fine_topic state --shapes {_CONSUMER_OPTIONS}",
    enrich: f"clean_topic enriched_topic state {_WEATHER_OPTIONS} {_CONSUMER_OPTIONS}",
    load: f"enriched_topic warehouse --threshold --mirror {_CONSUMER_OPTIONS}",
    stream: f"raw_topic warehouse --shapes {_WEATHER_OPTIONS} --threshold --mirror {_CONSUMER_OPTIONS}",
    sample: f"fine_topic state --target {_CONSUMER_OPTIONS}",
    backfill: f"file warehouse --shapes {_WEATHER_OPTIONS} --batch-size --threshold --multiline",
    adopt: "tables warehouse",
    merge: "file warehouse --shapes --multiline --load-id",
    enrich_fine: f"extract staging warehouse {_WEATHER_OPTIONS} --multiline",
    retry_weather: f"warehouse {_WEATHER_OPTIONS}",
    compact: "warehouse",
    list_unused: "warehouse --keep-commits",
    audit: "warehouse output",
    live_dashboard: f"warehouse output {_FILTER_OPTIONS} --include-unknown --live-tables --measures --follow",
    fine_dashboard: "warehouse output --years --sites --static-weather --fine-tables --heatmap",
    track_countries: "warehouse output --follow",
    track_months: "folder output --multiline --follow",
    export_database: "warehouse jdbc_url",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hazeline",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENT_SPECS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    args.job(build_session(f"hazeline {args.job.__name__}"), args)


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> TableStore:
    """Open the warehouse, or exit if it has no commits, so that a mistyped path cannot wipe a dashboard."""
    warehouse = TableStore(spark, args.warehouse)
    if warehouse.version == 0:
        raise SystemExit(f"There is no warehouse at {args.warehouse}")
    return warehouse


def _with_message_limit(topic: Topic, args: Namespace) -> Topic:
    return replace(topic, max_messages=args.max_messages)


def _read_shapes(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.shapes)


def _build_weather_source(spark: SparkSession, args: Namespace) -> WeatherSource:
    if args.weather.startswith(("http://", "https://")):
        source = WeatherService(HttpArchive(args.weather), args.calls_per_second)
        keys_per_commit = math.ceil(args.calls_per_second * CACHE_COMMIT_SECONDS)
    else:
        source = WeatherArchive(spark.read.parquet(args.weather))
        keys_per_commit = None
    if args.weather_cache:
        return CachedWeather(
            source,
            TableStore(spark, args.weather_cache),
            args.retry_failed,
            keys_per_commit,
        )
    return source

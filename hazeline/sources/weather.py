"""Daily weather lookups by date and coordinates, from a stored archive or a service queried once per key."""

import json
import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.operators.joins import filter_history_by_keys
from hazeline.operators.numbering import number_rows
from hazeline.schemas import (
    BOOLEAN,
    DOUBLE,
    WEATHER_KEY,
    WEATHER_MEASURES,
    WEATHER_REPLY,
    build_schema,
)
from hazeline.sources.store import Changes, TableStore

logger = logging.getLogger(__name__)

Measures = Mapping[str, float | None]
_KEY = WEATHER_KEY.names


class WeatherSource(Protocol):
    def fetch(self, keys: DataFrame) -> DataFrame:
        """Add `found` and the seven weather measures to rows with distinct keys. Rows whose lookup fails are kept.

        Materialize the result before reusing it, because recomputing it queries the source again.
        """


@dataclass(frozen=True)
class WeatherArchive:
    """A weather source that joins against a table. Duplicate keys are allowed if their values are identical."""

    table: DataFrame

    def fetch(self, keys: DataFrame) -> DataFrame:
        measure_exprs = (f"nanvl({name}, NULL) AS {name}" for name in WEATHER_MEASURES)
        archive_df = self.table.dropDuplicates(_KEY).selectExpr(
            *_KEY, "true AS found", *measure_exprs
        )
        return keys.join(archive_df, _KEY, "left").fillna({"found": False})


@dataclass(frozen=True)
class WeatherService:
    """A weather source that calls `ask(date, latitude, longitude)` from `connections` tasks under a shared rate limit.

    `ask` returns the measures, or None if the service has no data for the key. If it raises or returns a non-numeric
    measure, it is retried up to `retries` times with exponential backoff, after which the key is marked as not found.
    A response with some or all measures missing still counts as found.
    """

    ask: Callable[[date, float, float], Measures | None]
    calls_per_second: float = 10.0
    connections: int = 8
    retries: int = 5
    backoff_seconds: float = 0.2

    def fetch(self, keys: DataFrame) -> DataFrame:
        schema = build_schema(
            keys.schema, found=BOOLEAN, **dict.fromkeys(WEATHER_MEASURES, DOUBLE)
        )
        return keys.repartition(self.connections, *_KEY).mapInArrow(
            self._answer, schema
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch[name].to_pylist() for name in _KEY), strict=True)
            responses = [self._ask_patiently(*key) for key in keys]
            result_batch = batch.append_column(
                "found",
                pa.array([response is not None for response in responses], pa.bool_()),
            )
            for name in WEATHER_MEASURES:
                values = [
                    None if response is None else response[name]
                    for response in responses
                ]
                result_batch = result_batch.append_column(
                    name, pa.array(values, pa.float64(), from_pandas=True)
                )
            yield result_batch

    def _ask_patiently(
        self, day: date, latitude: float, longitude: float
    ) -> Measures | None:
        throttle_seconds = self.connections / self.calls_per_second
        for attempt in range(self.retries + 1):
            time.sleep(
                throttle_seconds
                + (self.backoff_seconds * 2 ** (attempt - 1) if attempt else 0)
            )
            try:
                return _parse_measures(self.ask(day, latitude, longitude))
            except Exception as error:
                logger.warning(
                    "Weather of %s at %s, %s, attempt %d: %r",
                    day,
                    latitude,
                    longitude,
                    attempt + 1,
                    error,
                )
        return None


@dataclass(frozen=True)
class CachedWeather:
    """A persistent cache around another weather source, so later runs skip keys that were already requested.

    Failed lookups are cached too, but are retried if `retry_failed` is set. A slow service can take hours, so set
    `keys_per_commit` to fetch and commit keys in chunks of about that size; a crash then loses at most one chunk.
    """

    source: WeatherSource
    cache: TableStore
    retry_failed: bool = False
    keys_per_commit: int | None = None

    def fetch(self, keys: DataFrame) -> DataFrame:
        start_version = self.cache.version
        keys, cached_df = filter_history_by_keys(
            self.cache.read("replies", if_absent=WEATHER_REPLY), keys, _KEY
        )
        cache_hits_df = cached_df.where("found" if self.retry_failed else "true")
        for chunk_df in self._portions(
            keys.select(*_KEY).join(cache_hits_df, _KEY, "left_anti")
        ):
            self.cache.commit(
                Changes(
                    append={
                        "replies": self.source.fetch(chunk_df).select(
                            *WEATHER_REPLY.names
                        )
                    }
                )
            )
        fetched_df = self.cache.appended_since(
            "replies", start_version
        ) or self.cache.read("replies", if_absent=WEATHER_REPLY)
        return WeatherArchive(cached_df.unionByName(fetched_df).where("found")).fetch(
            keys
        )

    def _portions(self, keys: DataFrame) -> list[DataFrame]:
        if self.keys_per_commit is None:
            return [keys]
        numbered_df, n_keys = number_rows(keys.orderBy(*_KEY), "place")
        chunk_starts = range(1, n_keys + 1, self.keys_per_commit)
        return [
            numbered_df.where(
                f"place BETWEEN {start} AND {start + self.keys_per_commit - 1}"
            )
            for start in chunk_starts
        ]


@dataclass(frozen=True)
class HttpArchive:
    """HTTP client for a historical weather API, for use as `WeatherService.ask`.

    Expects a JSON response with one list per measure under `daily`.
    """

    url: str
    timeout_seconds: float = 30.0

    def __call__(self, day: date, latitude: float, longitude: float) -> Measures | None:
        query = urlencode(
            {
                "latitude": latitude,
                "longitude": longitude,
                "start_date": day.isoformat(),
                "end_date": day.isoformat(),
                "daily": ",".join(WEATHER_MEASURES),
            }
        )
        try:
            with urlopen(
                f"{self.url}?{query}", timeout=self.timeout_seconds
            ) as response:
                daily = json.load(response).get("daily") or {}
        except HTTPError as error:
            if error.code in (400, 404):
                return None
            raise
        return {
            name: daily[name][0] for name in WEATHER_MEASURES if daily.get(name)
        } or None


def _parse_measures(response: Measures | None) -> Measures | None:
    if response is None:
        return None
    return {
        name: None if response.get(name) is None else float(response[name])
        for name in WEATHER_MEASURES
    }

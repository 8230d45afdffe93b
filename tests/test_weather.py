import io
import json
import math
import time
from collections import Counter
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from hazeline.operators.enrichment import attach_weather, look_up_weather
from hazeline.schemas import WEATHER, WEATHER_KEY, WEATHER_MEASURES
from hazeline.sources import weather
from hazeline.sources.weather import (
    CachedWeather,
    HttpArchive,
    WeatherArchive,
    WeatherService,
)
from tests.builders import JUNE_FIRST, make_df, collect_sorted, make_weather_row

# Placeholder URL; the tests never send requests to it.
API = HttpArchive("https://weather.invalid/archive")
FLAKY_DAY, UNKNOWN_DAY, BROKEN_DAY = 2, 3, 4


@dataclass
class FakeService:
    """Fake weather API that logs each call to a file.

    FLAKY_DAY succeeds on the third attempt, UNKNOWN_DAY has no data and BROKEN_DAY always fails.
    """

    log: Path

    def __call__(self, day: date, latitude: float, longitude: float) -> dict | None:
        with self.log.open("a") as log_file:
            log_file.write(f"{day.day} {time.monotonic()}\n")
        if day.day == BROKEN_DAY or (
            day.day == FLAKY_DAY and self.calls()[FLAKY_DAY] < 3
        ):
            raise ConnectionError("no answer")
        return None if day.day == UNKNOWN_DAY else make_expected_weather(day)

    def calls(self) -> Counter:
        return Counter(
            int(line.split()[0]) for line in self.log.read_text().splitlines()
        )


def make_expected_weather(day: date) -> dict:
    return make_weather_row(day) | {
        "sunshine_duration": math.nan,
        "wind_speed_10m_max": None,
    }


def keys(spark, *days):
    keys_df = make_df(
        spark, WEATHER_KEY, [make_weather_row(date(2020, 6, day)) for day in days]
    )
    return keys_df.selectExpr("*", "'kept' AS extra")


@pytest.fixture
def service(tmp_path):
    return WeatherService(
        FakeService(tmp_path / "calls"),
        calls_per_second=1000,
        connections=2,
        backoff_seconds=0.001,
    )


def test_service_and_archive_return_same_results(spark, service):
    archive = WeatherArchive(
        make_df(
            spark,
            WEATHER,
            [make_expected_weather(date(2020, 6, day)) for day in (1, 1, FLAKY_DAY, 9)],
        )
    )
    keys_df = keys(spark, 1, FLAKY_DAY, UNKNOWN_DAY, BROKEN_DAY)
    assert collect_sorted(service.fetch(keys_df)) == collect_sorted(
        archive.fetch(keys_df)
    )
    assert service.ask.calls() == {1: 1, FLAKY_DAY: 3, UNKNOWN_DAY: 1, BROKEN_DAY: 6}


def test_malformed_response_fails_only_its_key_and_empty_response_counts_as_found(
    spark,
):
    responses = {
        1: {"sunshine_duration": 7},
        2: {"sunshine_duration": "n/a"},
        3: {},
        4: ["no", "mapping"],
    }
    service = WeatherService(
        lambda day, *coordinates: responses[day.day], calls_per_second=1000, retries=0
    )
    results = collect_sorted(
        service.fetch(keys(spark, *responses)),
        "day(obs_date)",
        "found",
        "sunshine_duration",
    )
    assert results == [
        (1, True, 7.0),
        (2, False, None),
        (3, True, None),
        (4, False, None),
    ]


def test_rate_limit_is_shared_across_connections(spark, service):
    WeatherService(service.ask, calls_per_second=20, connections=4).fetch(
        keys(spark, *range(5, 29))
    ).collect()
    call_times = [
        float(line.split()[1]) for line in service.ask.log.read_text().splitlines()
    ]
    assert max(call_times) - min(call_times) >= (24 - 4) / 20


def test_cache_avoids_repeat_requests_unless_retrying_failed_keys(
    spark, service, store
):
    CachedWeather(service, store("cache")).fetch(keys(spark, 1, UNKNOWN_DAY))
    responses_df = CachedWeather(service, store("cache")).fetch(
        keys(spark, 1, UNKNOWN_DAY, 5)
    )
    assert collect_sorted(responses_df, "day(obs_date)", "found") == [
        (1, True),
        (UNKNOWN_DAY, False),
        (5, True),
    ]
    assert service.ask.calls() == {1: 1, UNKNOWN_DAY: 1, 5: 1}
    CachedWeather(service, store("cache"), retry_failed=True).fetch(
        keys(spark, 1, UNKNOWN_DAY)
    )
    assert service.ask.calls() == {1: 1, UNKNOWN_DAY: 2, 5: 1}


def test_cache_commits_keys_in_chunks(spark, service, store):
    responses_df = CachedWeather(service, store("cache"), keys_per_commit=2).fetch(
        keys(spark, 5, 6, 7, 8, 9)
    )
    assert (store("cache").version, responses_df.where("found").count()) == (3, 5)
    assert service.ask.calls() == dict.fromkeys(range(5, 10), 1)


def test_successful_lookups_get_ids_in_first_seen_order_and_are_emitted_once(
    spark, service
):
    fact_rows = [
        (1, 0, UNKNOWN_DAY),
        (1, 1, 9),
        (1, 2, 5),
        (2, 0, 9),
        (2, 1, UNKNOWN_DAY),
        (2, 2, None),
        (2, 3, 1),
    ]
    facts_df = make_df(
        spark, "batch_id bigint, pos int, day int", fact_rows
    ).selectExpr(
        "batch_id",
        "pos",
        "make_date(2020, 6, day) AS obs_date",
        "5D AS latitude",
        "5D AS longitude",
    )
    lookups = look_up_weather(facts_df, ["pos"], service, last_id=10)
    enriched_df = attach_weather(facts_df, lookups)
    assert collect_sorted(
        enriched_df,
        "batch_id",
        "pos",
        "id_weather",
        "is_enriched",
        "dim_weather.id_weather",
    ) == [
        (1, 0, None, 0, None),
        (1, 1, 11, 1, 11),
        (1, 2, 12, 1, 12),
        (2, 0, 11, 1, None),
        (2, 1, None, 0, None),
        (2, 2, None, 0, None),
        (2, 3, 13, 1, 13),
    ]
    assert (
        look_up_weather(
            facts_df, ["pos"], service, lookups.new_keys, lookups.last_id
        ).last_id
        == 13
    )
    assert set(service.ask.calls().values()) == {1}


def test_api_requests_all_measures_for_single_day(monkeypatch):
    def fake_urlopen(url, timeout):
        query = parse_qs(urlsplit(url).query)
        assert query["start_date"] == query["end_date"] == ["2020-06-01"]
        assert (query["latitude"], query["longitude"]) == (["1.5"], ["-2.25"])
        return io.StringIO(
            json.dumps(
                {"daily": {name: [7.0] for name in query["daily"][0].split(",")}}
            )
        )

    monkeypatch.setattr(weather, "urlopen", fake_urlopen)
    assert API(JUNE_FIRST, 1.5, -2.25) == dict.fromkeys(WEATHER_MEASURES, 7.0)


def test_api_returns_none_on_bad_request_and_raises_for_retry_on_rate_limit(
    monkeypatch,
):
    status_codes = iter([400, 429])

    def raise_http_error(url, timeout):
        raise HTTPError(url, next(status_codes), "refused", {}, None)

    monkeypatch.setattr(weather, "urlopen", raise_http_error)
    assert API(JUNE_FIRST, 0.0, 0.0) is None
    with pytest.raises(HTTPError):
        API(JUNE_FIRST, 0.0, 0.0)

"""Offline tests for the HTTP and JDBC connectors. Endpoints, API keys and responses are fake."""

import io
import urllib.error
import urllib.request
import uuid
from urllib.parse import parse_qs, urlsplit

import pytest
from waymark.sources import http


def parse_query_params(url):
    return {name: value for name, (value,) in parse_qs(urlsplit(url).query).items()}


def test_forecast_request_includes_all_variables():
    params = parse_query_params(
        http.forecast_service("https://forecast.invalid/v1").url(30.5, -31.25)
    )
    assert (params["latitude"], params["longitude"], params["timezone"]) == (
        "30.5",
        "-31.25",
        "Africa/Cairo",
    )
    assert [
        len(params[block].split(",")) for block in ("daily", "hourly", "current")
    ] == [9, 8, 9]


def test_place_request_includes_radius_language_and_api_key():
    service = http.place_service("https://places.invalid/Old Sights.json", " made-up ")
    url = service.url(1.0, 2.0)
    assert (
        url.startswith("https://places.invalid/Old%20Sights.json?")
        and service.timeout == 60
    )
    assert (
        parse_query_params(url).items()
        >= {"lat": "1.0", "radius": "40000", "language": "ar", "key": "made-up"}.items()
    )


@pytest.mark.parametrize("key", [None, "", "  "])
def test_blank_api_key_fails_fast(key):
    with pytest.raises(ValueError, match="access key"):
        http.place_service("https://places.invalid", key)


def test_api_key_is_redacted_from_responses_and_repr():
    def raise_url_error(url, timeout):
        raise urllib.error.URLError(url)

    for transport in (raise_url_error, lambda url, timeout: (403, f"refused {url}")):
        service = http.place_service(
            "https://places.invalid", "made/up", transport=transport
        )
        assert "made" not in f"{service.ask(1.0, 2.0)} {service}"


def test_default_transport_returns_http_error_status(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(f"wait {timeout}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http.http_get("https://forecast.invalid", 60) == (429, "wait 60")

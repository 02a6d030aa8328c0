"""Registry of all jobs that run on an input folder, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from waymark.analytics import (
    catalogue,
    cities,
    forecasts,
    hotels,
    places,
    positions,
    sketches,
    weather,
)
from waymark.learning import climates, cuisines, hotel_prices, rain
from waymark.plans import (
    audits,
    backfill,
    end_to_end,
    freshness,
    ingestion,
    landing,
    layers,
    publish,
    quality,
    quarantine,
    recovery,
    silver,
    snapshots,
    strictness,
)
from waymark.streaming import feeds, profiles
from waymark.streaming import places as live_places
from waymark.streaming import silver as live_silver
from waymark.streaming import weather as live_weather

Job = Callable[..., DataFrame]

GROUPS = {
    "Ingestion": (landing, snapshots, ingestion),
    "Silver tables": (silver, quarantine, backfill, recovery),
    "Warehouse and models": (publish, layers, end_to_end),
    "Checks and audits": (quality, strictness, freshness, audits, positions),
    "Streams": (live_silver, feeds, live_weather, live_places, profiles),
    "Reports": (cities, hotels, places, catalogue, weather, forecasts, sketches),
    "Learned models": (hotel_prices, cuisines, rain, climates),
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the modules' jobs: public functions that require only `spark` and `folder` and return a DataFrame."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(function)
                required_params = [
                    param.name
                    for param in signature.parameters.values()
                    if param.default is param.empty
                ]
                if (
                    required_params == ["spark", "folder"]
                    and signature.return_annotation == "DataFrame"
                ):
                    jobs[name] = function
    return jobs


JOBS = discover_jobs(*(module for modules in GROUPS.values() for module in modules))

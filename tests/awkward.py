"""Generate small input tables that consist almost entirely of edge cases.

Values are sampled from short lists, so duplicate keys, timestamps and coordinates are common, and nulls appear in
every nullable column. All data is synthetic, including the malformed JSON and CSV.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta

from tests.support import (
    april_datetime,
    make_current_block,
    make_daily_block,
    make_hourly_block,
    place,
)
from waymark import schemas
from waymark.sources import listings

CITIES = [
    "Cairo",
    "Cairo",
    "Cairo ",
    "CAIRO",
    "الأقصر",
    "الأقصر",
    " الأقصر",
    "Suva",
    "\tSuva",
    "Évora",
    "",
    " ",
]
LOCATIONS = [
    ("Cairo", 30.0, 31.0),
    ("Cairo ", 30.0, 31.0),
    ("الأقصر", 0.0, 0.1),
    ("Suva", -17.0, 179.9),
    ("Pole", 90.0, 0.0),
    ("", 50.0, 50.0),
]
ALIASES = [
    ("luxor", "الأقصر"),
    ("SUVA ", "Cairo"),
    ("suva", "الأقصر"),
    ("cairo", "Giza"),
    ("Évora", " "),
    (None, "x"),
]
CENTRES = [
    (30.0, 31.0),
    (30.0, 31.0),
    (0.0, 0.0),
    (-17.0, 180.0),
    (89.999, 0.0),
    (50.0, 50.0),
    (60.0, 60.0),
]
NAMES = [
    "Gate",
    "gate",
    " Gate",
    "Gates",
    "Old Gate",
    "برج",
    "برج النيل",
    "Café",
    "CAFÉ",
    "",
    " ",
]
PRICES = [
    "EGP 1,250",
    "E£990.50",
    "990.5",
    "700",
    "2,400",
    "ج.م 1200",
    "1.2.3",
    "Sold out",
    "",
    ".",
    "0",
    "1",
]
INGEST_TIMES = [
    april_datetime(day, hour) for day in (13, 18, 19, 21, 22, 24) for hour in (0, 6)
] + [april_datetime(21, 5, 59)]
TEMPERATURES = [-3.5, 0.0, 0.1, 17.9, 18.0, 20.1, 22.1, 28.0, 30.0, 38.0]
CODES = [0, 3, 51, 95, -1]

VALUES_BY_COLUMN = {
    "city": CITIES,
    "name": NAMES,
    "landmark_name": NAMES,
    "restaurant_name": NAMES,
    "resturantid": [*range(25), 2**62],
    "category": ["Grill", "grill ", "unknown", "مخبز", ""],
    "type": ["hotel", " Hotel", "hostel", ""],
    "reviews": [
        "1200",
        "1200.0",
        " 1e2 ",
        "1,200",
        "12 reviews",
        "0",
        "-5",
        "NaN",
        "1e999",
        "",
    ],
    "overall_rating": [0.0, 2.5, 4.1, 5.0, 900.0],
    "amenities": [
        "Spa",
        "Spa, Pool",
        "pool,spa,,SPA",
        "Pool, Wi-Fi, Spa",
        "Wi-Fi, Bar",
        ",",
        "",
    ],
    "nearby_places": [f"{name}: Walk: 5 min" for name in NAMES] + ["GATE", ""],
    "rate_per_night_lowest": PRICES,
    "rate_per_night_before_taxes_and_fees": PRICES,
    "weather_code": CODES,
}
VALUES_BY_TYPE = {
    "string": ["a", 'say "b",\r\nthen \\ c', " A ", ""],
    "double": TEMPERATURES,
    "int": [0, 50, 100],
    "boolean": [False, False, False, True],
    "timestamp_ntz": INGEST_TIMES,
    "bigint": [
        1_776_836_403_417_862_900,
        1_776_836_403_417_862_100,
        1_776_835_203_000_000_000,
        -1,
    ],
    "date": [april_datetime(28).date() - timedelta(days) for days in range(35)],
}


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def ids(self, count):
        return self.sample([*range(-5, count), *range(2**40, 2**40 + count)], count)

    def position(self):
        centre = self.choice(CENTRES)
        latitude, longitude = (
            degrees + self.choice([0, self.uniform(-0.004, 0.004)])
            for degrees in centre
        )
        return self.maybe(latitude), self.maybe(
            longitude - 360 if longitude > 180.001 else longitude
        )

    def hour(self):
        return april_datetime(21, 20) + timedelta(
            hours=self.randrange(110), minutes=self.choice([0] * 9 + [15])
        )

    def time_text(self, timestamp):
        nanoseconds = (timestamp - datetime(1970, 1, 1)) // timedelta(
            microseconds=1
        ) * 1000 + self.choice([0, 999])
        valid_strings = [
            str(nanoseconds),
            str(timestamp),
            timestamp.isoformat("T", "minutes"),
            timestamp.isoformat("T", "microseconds"),
        ]
        return self.choice(valid_strings * 8 + ["NaT", "", "2026-02-30 10:00", None])

    def row(self, schema, **overrides):
        row = {
            name: self.maybe(
                self.choice(VALUES_BY_COLUMN.get(name, VALUES_BY_TYPE[dtype]))
            )
            for name, dtype in schema.items()
        }
        row["latitude"], row["longitude"] = self.position()
        return row | overrides

    def table(self, name, count, **column_factories):
        schema = schemas.INPUTS[name]
        return [
            self.row(
                schema,
                id=n,
                **{column: factory() for column, factory in column_factories.items()},
            )
            for n in self.ids(count)
        ]

    def series(self, values, count):
        return [
            self.maybe(self.choice(values))
            for _ in range(count + self.choice([0] * 12 + [1, -1]))
        ]

    def as_text(self, payload):
        text = json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return self.choice(
            [text] * 25
            + [text[:-9], text + "}", "<html>", "[]", '{"error": {"code": null}}', None]
        )

    def weather(self):
        dates = [
            f"2026-04-{day}" for day in self.choices(range(20, 29), k=self.randrange(5))
        ]
        hours = [
            self.hour().isoformat("T", "minutes") for _ in range(self.randrange(30))
        ]
        daily = make_daily_block(
            {}, time=dates, rain_sum=self.series([0, 1.5], len(dates))
        )
        daily |= {
            key: self.series(TEMPERATURES + CODES, len(dates))
            for key in make_daily_block({})
            if key != "time"
        }
        hourly = make_hourly_block(
            hours, temperature_2m=self.series(TEMPERATURES, len(hours))
        )
        current = make_current_block(
            temperature_2m=self.choice([*TEMPERATURES, None, "warm"]),
            weather_code=-1.5,
            rain=0.1,
        )
        return self.as_text({"daily": daily, "hourly": hourly, "current": current})

    def search(self):
        def make_search_result():
            poi = {
                "name": self.maybe(self.choice(NAMES)),
                "categories": self.choice([[], ["a", "b"], ["b"], None]),
            }
            return place(
                None,
                poi=poi,
                position=dict(zip(("lat", "lon"), self.position())),
                score=self.maybe(2.5),
            )

        return self.as_text(
            {"results": [make_search_result() for _ in range(self.randrange(5))]}
        )

    def answers(self):
        responses = []
        for response_id in self.ids(150):
            feed = self.choice(["weather", "landmarks"] * 5 + ["tides"])
            status = self.choice([200, 200, 429, 500, None])
            timestamp = april_datetime(
                self.choice([20, 22, 23, 24]), 0, self.choice([0, 19, 20])
            )
            body = self.weather() if feed == "weather" else self.search()
            responses += [
                (response_id, feed, self.choice(CITIES), timestamp, status, body)
            ] * self.choice([1, 1, 2])
        return responses

    def export(self, export, file_index):
        headers = self.sample(
            list(export.columns), len(export.columns) - file_index % 2
        ) + ["Notes"] * (file_index == 2)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator="\r\n",
            quoting=self.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writerow(headers)
        for _ in range(file_index * 8):
            row = self.row(export.schema)
            values = [
                self.choice([row.get(export.columns.get(header))] * 40 + ["N/A", "?"])
                for header in headers
            ]
            writer.writerow(
                self.choice([values] * 12 + [values[:3], [*values, ""], []])
            )
        return (
            f"{'aZé0_bB'[file_index]}_{export.feed}.csv",
            export.feed,
            buffer.getvalue() + '"open' * (file_index == 3),
        )


def generate_edge_case_tables(seed=0):
    """Return generated rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "city_locations": LOCATIONS,
        "city_aliases": ALIASES * 2,
        "api_responses": generator.answers(),
        "listing_files": [
            generator.export(export, n)
            for export in (listings.HOTELS, listings.RESTAURANTS)
            for n in range(7)
        ],
        "bronze_weather": generator.table(
            "bronze_weather", 70, raw_data=generator.weather
        ),
        "bronze_landmarks": generator.table(
            "bronze_landmarks", 70, raw_data=generator.search
        ),
        "bronze_hotels": generator.table("bronze_hotels", 300),
        "bronze_restaurants": generator.table("bronze_restaurants", 400),
        "silver_daily": generator.table("silver_daily", 500),
        "silver_hourly": generator.table(
            "silver_hourly",
            1500,
            date=lambda: generator.time_text(generator.hour()),
            ingested_at=lambda: generator.time_text(generator.choice(INGEST_TIMES)),
        ),
        "silver_current": generator.table(
            "silver_current", 400, date=lambda: generator.maybe(generator.hour())
        ),
        "silver_landmarks": generator.table("silver_landmarks", 200),
    }

"""Generators for small tables and feeds containing edge-case rows.

All data is synthetic, including the deliberately corrupt documents.
"""

import json
import random
from datetime import date, timedelta

from tests.support import fetch_time

INT_MAX = 2**31 - 1
COUNTRIES = ["Chile", "CHILE", "Chile ", "Chilé", "Chilé", "Croatia", "Hrvatska", ""]
CODES = ["CHL", "chl", "HRV", "hr", "UNK", ""]
COMPLEX_NAMES = ["Nacional", "Nacional", "NACIÓNAL", "", "Nacional "]
NAMES = [
    *(
        "Rojas, Ana",
        "ROJAS, ANA",
        "Rójas, Ana",
        "Rojas, Anna",
        "Rojas, Hanna",
        "Rojas, Ana ",
    ),
    *("Rós, Bo", "Ross, Bo", "\U00020f71 Li", "\U00020f72 Li", "Йовић", "иовић"),
    *("a", "b", "", "́", "O'Neil", "\U0001f3be" * 100, "Solo, Unique", "ab", "ba"),
]
CORRUPT_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "<html>502</html>",
        '[{"items": [{"id": "x"}]}]',
    ),
    *(
        '{"items": [{"id": "x"}',
        '{"items": [{"id": "x"}]} tail',
        '{"items": [{"id": "x"}]}{}',
    ),
    *(
        '{"items": [{"id": "x"}]}]',
        '{"items": [{"id": "x"}]}, 5',
        '{"items": [{"id": NaN}]}',
    ),
    *(
        '{"items": [{"id": "x", "id": "y"}]}',
        "{'items': []}",
        '{"items": [{"id": "x"},]}',
    ),
]
EMPTY_BODIES = [
    "{}",
    ' \n{"message": "Too Many Requests"}\r\n',
    '{"items": {"id": "x"}}',
]
BLANKS = [None, "", 0, 0.0, -0.0, False, [], {}]
EDGE_CASE_TEXTS = [
    "0",
    "false",
    "[]",
    "{}",
    "null",
    " ",
    12,
    -2.5,
    True,
    [1, "é"],
    {"a": 1},
    "x" * 101,
]
EDGE_CASE_NUMBERS = [
    *(
        "0",
        "7",
        "-3.5",
        "+2",
        "007",
        2.5,
        -0.5,
        0.4,
        1e-7,
        1e22,
        INT_MAX,
        INT_MAX + 0.5,
    ),
    *(
        -INT_MAX - 1,
        2**64,
        "1e2",
        " 5",
        "5\n",
        "1,200",
        "n/a",
        "٣",
        True,
        [3],
        {"n": 1},
    ),
]
EDGE_CASE_DATES = [
    *(
        "2025-01-06T23:00:00-05:00",
        "2024-02-29x",
        "1500-03-01",
        "2025-02-30",
        "0000-01-01",
    ),
    *("2025-1-6", "2025", " 2025-01-06", "06/01/2025", 20250106, ["2025-01-06"]),
]


def tables(seed=7):
    rng = random.Random(seed)
    return _generate_stored_tables(rng) | _FeedGenerator(rng).all()


def _generate_stored_tables(rng):
    choice = rng.choice
    parent_ids = {
        f"c{n}": choice([None, None, "", "gone", f"c{rng.randrange(40)}"])
        for n in range(20)
    }
    parent_ids |= {f"c{n}": f"c{rng.randrange(40)}" for n in range(20, 40)}
    parent_ids |= {
        "self": "self",
        "on1": "on2",
        "on2": "on1",
        "under": "on1",
        "further": "under",
    }
    # Mondays spanning a year boundary with a three-week gap, plus a null and a few non-Mondays.
    ranking_dates = [
        date(2023, 11, 6) + timedelta(weeks=n)
        for n in range(24)
        if n not in (14, 15, 16)
    ]
    ranking_dates += [
        None,
        date(2023, 12, 31),
        date(2024, 1, 2),
        date(2024, 1, 4),
        date(2024, 2, 1),
    ]
    competitor_ids = [f"p{n}" for n in range(39)] + [""]
    return {
        "categories": [
            ("k0", "ITF Men"),
            ("k1", "ITF Men"),
            ("k2", "itf men"),
            ("k3", ""),
        ],
        "competitions": [
            (
                competition_id,
                choice(["Men's Open", "men's open", "Cup", ""]),
                parent_id,
                choice(["doubles", "DOUBLES", "doubles ", "singles", ""]),
                choice(["men", " Men", "women", ""]),
                choice([None, None, "", "gone", "k0", "k1", "k2", "k3"]),
            )
            for competition_id, parent_id in parent_ids.items()
        ],
        "complexes": [(f"x{n}", name) for n, name in enumerate(COMPLEX_NAMES)],
        "venues": [
            (
                f"v{n}",
                choice(["Court 1", " Court 2", ""]),
                choice(["Arica", ""]),
                choice(COUNTRIES),
                choice(CODES),
                choice(["America/Santiago", ""]),
                choice([None, "", "gone", "x0", "x1", "x2", "x3", "x4"]),
            )
            for n in range(40)
        ],
        "competitors": [
            (key, choice(NAMES), choice(COUNTRIES), choice(CODES[2:5]), "")
            for key in competitor_ids
        ],
        "competitor_rankings": [
            (
                rank_id,
                rng.randrange(8),
                rng.randrange(-2, 3),
                choice([0, -7, 50, 50, 60, 900, INT_MAX, -INT_MAX]),
                rng.randrange(2),
                choice([None, "gone", *["p5"] * 15, *competitor_ids[5:]]),
                choice(ranking_dates + ranking_dates[20:21] * 6),
            )
            for rank_id in rng.sample(range(2**40, 2**40 + 5000), 900)
        ],
    }


class _FeedGenerator:
    """Generates mostly valid feed documents, drawing keys from small pools to force duplicates."""

    def __init__(self, rng):
        self.rng = rng

    def all(self):
        return {
            "competition_feed": self.documents(self.competition_document),
            "complex_feed": self.documents(
                lambda: self.lists(self.complex, "complexes", "items")
            ),
            "ranking_feed": self.documents(
                lambda: self.lists(self.ranking, "rankings", "items")
            ),
        }

    def documents(self, make_payload):
        rng = self.rng
        bodies = CORRUPT_BODIES + EMPTY_BODIES
        for _ in range(250):
            bodies.append(
                json.dumps(
                    make_payload(),
                    ensure_ascii=rng.random() < 0.5,
                    indent=rng.choice([None, 1]),
                )
            )
        rng.shuffle(bodies)
        rows = [
            (n, fetch_time(rng.randint(10, 24), rng.choice([0, 23])), body)
            for n, body in enumerate(bodies)
        ]
        return rows + rng.choices(rows, k=30)

    def lists(self, make_item, *field_names):
        """Build a payload where each named field is missing, empty, invalid or a list of items.

        A small fraction of the items are empty objects or non-object values.
        """
        rng, payload = self.rng, {}
        for field_name in field_names:
            if rng.random() < 0.65:
                payload[field_name] = [
                    (
                        make_item()
                        if rng.random() < 0.98
                        else rng.choice([None, "text", 3, [], {}])
                    )
                    for _ in range(rng.randint(1, 3))
                ]
            elif rng.random() < 0.5:
                payload[field_name] = rng.choice([[], None, "text", {"id": "x"}])
        return payload

    def spell(
        self, item, paths, typical_values, edge_cases=EDGE_CASE_TEXTS, oddness=0.03
    ):
        """Set a field on `item` under one of its alternative paths, chosen at random.

        The value is an edge case or blank with probability `oddness`. To exercise path
        precedence, earlier paths may get blanks and later paths may get conflicting values.
        """
        rng = self.rng
        target_index = rng.randrange(len(paths))
        for index, path in enumerate(paths):
            if index == target_index:
                value = rng.choice(
                    edge_cases + BLANKS if rng.random() < oddness else typical_values
                )
            elif rng.random() < 0.5:
                value = rng.choice(
                    BLANKS if index < target_index else typical_values + BLANKS
                )
            else:
                continue
            key, _, nested_key = path.partition(".")
            if not nested_key:
                item[key] = value
            elif isinstance(
                item.setdefault(key, {} if rng.random() < 0.95 else "flat"), dict
            ):
                item[key][nested_key] = value
        return item

    def keyed(self, ids, *name_paths):
        item = self.spell(
            {"ID": "ignored", "extra": self.rng.choice(EDGE_CASE_TEXTS)}, ["id"], ids
        )
        return self.spell(item, name_paths, NAMES)

    def with_country(self, item):
        self.spell(item, ["country.name", "country_name"], COUNTRIES[-3:])
        return self.spell(item, ["country.code", "country_code"], CODES)

    def competition_document(self):
        payload = self.lists(self.competition, "competitions", "items")
        if self.rng.random() < 0.3:
            payload |= self.lists(self.category, "categories", "category")
        return payload

    def category(self):
        item = self.keyed([f"k{n}" for n in range(12)], "name", "category_name")
        return item | self.lists(self.competition, "competitions")

    def competition(self):
        competition_ids = [f"c{n}" for n in range(25, 140)]
        item = self.spell({}, ["id", "competition_id"], competition_ids)
        self.spell(item, ["name", "competition_name"], NAMES)
        self.spell(item, ["parent_id"], competition_ids + [None] * len(competition_ids))
        self.spell(item, ["type", "competition_type"], ["singles", "doubles"])
        self.spell(item, ["gender", "gender_type"], ["men", "women"])
        return self.spell(
            item, ["category_id", "category.id"], ["k0", "k1", "k2", "k3", "k9"]
        )

    def complex(self):
        item = self.keyed([f"x{n}" for n in range(30)] + [12], "name", "complex_name")
        return item | self.lists(self.venue, "venues")

    def venue(self):
        item = self.with_country(
            self.keyed([f"v{n}" for n in range(10, 90)], "name", "venue_name")
        )
        self.spell(item, ["city.name", "city_name"], ["Arica", "Zadar"])
        self.spell(item, ["timezone", "tz"], ["America/Santiago", "UNK"])
        return self.spell(
            item, ["complex_id", "complex.id"], ["x0", "x1", "x7", "x29", 12, None]
        )

    def ranking(self):
        competitor_ids = [f"p{n}" for n in range(20, 70)] + ["p5"] * 25
        competitor = self.with_country(self.keyed(competitor_ids, "name", "full_name"))
        self.spell(competitor, ["abbreviation", "abbr"], ["ABC", None, None])
        duplicate_competitor = {"id": "p5", "name": "Placeholder"}
        competitor_variants = (
            [competitor] * 6 + [duplicate_competitor] * 3 + [{}, None, "p5"]
        )
        item = {"competitor": self.rng.choice(competitor_variants)}
        self.spell(item, ["competitor_id"], competitor_ids + [None])
        for paths in (
            ["rank"],
            ["movement"],
            ["points"],
            ["competitions_played", "competitions"],
        ):
            self.spell(item, paths, [0, 1, 2, 3, 40], EDGE_CASE_NUMBERS, oddness=0.1)
        ranking_dates = ["2024-04-15", "2025-01-06", "2025-01-13"]
        return self.spell(
            item, ["ranking_date"], ranking_dates, EDGE_CASE_DATES, oddness=0.15
        )

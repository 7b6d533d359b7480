"""Small edge-case input tables with nulls, ties, duplicates, hot keys and unusual text.

All data here, including the malformed text, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

RESTAURANTS = [
    "aino",
    "Aino",
    " aino\u00a0",
    "ätö BBQ",
    "",
    "zeta",
    "😀 bar",
    "～ bar",
    "iso  i",
]
REACTIONS = (
    ["like"] * 6 + ["neutral", "dislike"] * 3 + ["removed", "Like", "like ", "null", ""]
)
# Dates around month and year boundaries and daylight saving transitions.
DAYS = [
    date(1969, 12, 31),
    date(2022, 12, 30),
    date(2023, 3, 12),
    date(2023, 3, 26),
    date(2023, 11, 5),
    date(2023, 12, 4),
    date(2023, 12, 30),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 27),
    date(2024, 2, 29),
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=1, minutes=59, seconds=59),
    timedelta(hours=2, minutes=30),
    timedelta(hours=2, minutes=30, microseconds=1),
    timedelta(hours=2, minutes=30, seconds=5),
    timedelta(hours=11),
    timedelta(hours=21, minutes=30),
    timedelta(days=1, microseconds=-1),
]
WORD_FORMS = [
    ("keittoa", "keitto"),
    ("kalaa", "Kala"),
    ("kala", "kalanen"),
    ("burgerit", "Burger"),
    ("sulo", "suloinen"),
    ("tyhjä", ""),
    ("väli", "  "),
    ("sekä", "ja"),
    ("ja", "lisä"),
    ("12", "tusina"),
    ("åland", "ahvenan maa"),
]
STOP_WORDS = [("ja",), ("tai",)]
TEXT_FRAGMENTS = [
    *"keitto KEITTOA kalaa kala leipä leivällä perunat riisin pastassa tee teet".split(),
    *"burgerit burger SULO brgr salaattipöytä salaattipöytät tyhjä väli sekä ja Tai Åland".split(),
    *"12 180g 9,50€ ٣٤ ٣g ² crème İso \u212aala a\u0308iti 😀 suljettu <br> -- ,".split(),
    *"(L, G) (a(b)c) ( ) http://x.example/(a kalahttps://y.example HTTP://Z http".split(),
]
SEPARATORS = [
    " ",
    " ",
    " ",
    "",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u2009",
    "\u0085",
    "   ",
]
SPECIAL_TEXTS = [
    "",
    " \n",
    "https://only.example/link",
    "SULJETTU",
    "keitto\nSULJETTU huomenna",
    "Lounaslistaa ei löytynyt tälle päivälle",
    "Lounaslistaa ei löytynyt tälle päivälle SULJETTU",
    "keitto ja leipä",
    "Leipä, keittoa, leipä",
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    reviews = (
        _inject_nulls_and_duplicates(rng, [_generate_review(rng) for _ in range(1200)])
        + _generate_bursts()
        + _generate_high_fanout_reviews()
    )
    menus = _inject_nulls_and_duplicates(rng, [_menu(rng) for _ in range(400)])
    menus.append(
        (
            900,
            DAYS[1],
            "12 ja (kala)",
            "wordless",
            _make_timestamp(DAYS[1], timedelta(0)),
        )
    )
    rng.shuffle(reviews)
    return {
        "user_reviews_bronze": reviews,
        "user_reactions": _inject_nulls_and_duplicates(
            rng, reviews[::2] + [_generate_review(rng) for _ in range(150)]
        ),
        "menus_bronze": menus,
        "menus": _inject_nulls_and_duplicates(
            rng, menus[::2] + [_menu(rng) for _ in range(80)]
        ),
        "word_forms": WORD_FORMS,
        "stop_words": STOP_WORDS,
    }


def _make_timestamp(day: date, time_of_day: timedelta) -> datetime:
    return datetime.combine(day, datetime.min.time()) + time_of_day


def _skewed_choice(rng: random.Random, values):
    """Return a fixed hot value a third of the time, and a random value otherwise."""
    return values[5] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_review(rng: random.Random) -> tuple:
    timestamp = _make_timestamp(_skewed_choice(rng, DAYS), rng.choice(TIMES_OF_DAY))
    user_id = _skewed_choice(rng, range(40))
    restaurant = _skewed_choice(rng, RESTAURANTS)
    review_id = _skewed_choice(rng, range(2**40, 2**40 + 700))
    return (
        review_id,
        user_id,
        rng.randrange(4),
        rng.choice(REACTIONS),
        timestamp,
        restaurant,
    )


def _menu(rng: random.Random) -> tuple:
    day = _skewed_choice(rng, DAYS)
    text = "".join(
        rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS)
        for _ in range(rng.randrange(1, 60))
    )
    if rng.random() < 0.4:
        text = rng.choice(SPECIAL_TEXTS)
    timestamp = _make_timestamp(day, rng.choice(TIMES_OF_DAY[1:6]))
    return (
        _skewed_choice(rng, range(-10, 150)),
        day,
        text,
        _skewed_choice(rng, RESTAURANTS),
        timestamp,
    )


def _generate_bursts() -> list[tuple]:
    """Generate click bursts on both sides of the ten-click and five-minute thresholds."""
    max_gap = timedelta(minutes=5)
    bursts = [
        (10, max_gap),
        (12, max_gap + timedelta(microseconds=1)),
        (9, max_gap / 9),
        (60, max_gap / 2),
    ]
    start = _make_timestamp(DAYS[2], timedelta(hours=1, minutes=40))
    return [
        (
            user_index * 10 + click_index % 7,
            100 + user_index,
            1,
            "like",
            start + click_index * gap,
            "aino",
        )
        for user_index, (num_clicks, gap) in enumerate(bursts)
        for click_index in [*range(num_clicks), 0, 1]
    ]


def _generate_high_fanout_reviews() -> list[tuple]:
    """Generate reviews from users who rate dozens of restaurants, most with few other reviewers."""
    timestamp = _make_timestamp(DAYS[1], timedelta(hours=12))
    restaurant_count_by_user = {200: 60, 201: 50, 202: 45, 203: 40, 204: 34, 205: 6}
    return [
        (
            user_id * 100 + index,
            user_id,
            2,
            "neutral",
            timestamp,
            f"kiosk {index + 4 * (user_id - 200)}",
        )
        for user_id, restaurant_count in restaurant_count_by_user.items()
        for index in range(restaurant_count)
    ]


def _inject_nulls_and_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Randomly set some values to null and duplicate some rows."""
    rows = [
        tuple(None if rng.random() < 0.03 else value for value in row) for row in rows
    ]
    return rows + rng.choices(rows, k=len(rows) // 10)

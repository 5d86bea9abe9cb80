"""A small e-commerce dataset covering edge cases.

All rows are synthetic, including the deliberately malformed feed lines and responses. Amounts
are binary fractions, so sums that should cancel do so exactly.
"""

import csv
import datetime
import io
import json
import random

from tests.support import make_sessions, order, make_session

START = datetime.datetime(2024, 12, 20)

CATALOG = [
    ("Typed Address", "direct", False),
    ("Search", "search", True),
    ("search", "other", False),
    ("Vidéo", "display", True),
    ("Banner", "display", True),
    ('Blogs, "Press"', "partner", False),
    ("Print", "print", True),
]
COMMON_NAMES = ["Typed Address", "Search", "Vidéo", "Banner", 'Blogs, "Press"']
EDGE_CASE_NAMES = [
    *(None, "", " ", "\xa0Search\t", "VIDÉO", "typed address ", "Search > Banner"),
    *(
        "two\nlines",
        "two\r\nlines",
        "back\\slash",
        "#tag",
        "Ａ",
        "\U0001f600",
        "x" * 3_000,
    ),
]
BAD_DATES = [
    None,
    "",
    "2025-2-3",
    "2025-02-30",
    "2025-01-05 ",
    "2025-01-05\n",
    "14/01/2025",
]
BAD_TIMES = [
    None,
    "",
    "9:05:00",
    "24:00:00",
    "12:00:60",
    "12:00:00.",
    "12:00:00Z",
    "12:00",
]
BAD_LINES = [
    None,
    "",
    "session_id,user_id,event_date,event_time,channel_name,holder,closer,impression",
    ",u1,2025-01-01,10:00:00,Search,0,0,0",
    '"",u1,2025-01-01,10:00:00,Search,0,0,0',
    "f1,u1,2025-01-01,10:00:00,Search,0,0",
    "f2,u1,2025-01-01,10:00:00,Search,0,0,0,",
    "f3,u1,2025-01-01,10:00:00,Search,0,2,0",
    "f4,u1,2025-01-01,10:00:00,Search,0,,0",
    "f5,u1,2025-01-01,10:00:00,Search, 1,0,0",
    'f6,u1,2025-01-01,10:00:00,"Search,0,0,0',
    'f7,u1,2025-01-01,10:00:00,Se"arch,0,0,0',
    'f8,u1,2025-01-01,10:00:00,"Search"x,0,0,0',
    "f9,u1,2025-01-01,10:00:00,Sea\nrch,0,0,0",
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "[]",
        "{}",
        " {} ",
        "null",
        "7",
        '"{}"',
        "<html>",
        '{"value": [',
        "{} {}",
        "{}]",
    ),
    *('{"value": null}', '{"value": {"ihc": 1}}', '{"value": "[]"}', '{"Value": [{}]}'),
    '{"value": [1, null, "x", [], {}, {"conv_id": "c1", "session_id": "s1", "ihc": "0.5"}]}',
    '{"value": [{"conv_id": null, "conversion_id": "c2", "session_id": "s2", "ihc": 1}]}',
    '{"value": [{"conv_id": "c3", "conversion_id": "c4", "session_id": "s3", "ihc": true}]}',
    '{"value": [{"conv_id": "c5", "session_id": "s5", "ihc": 25e-2, "IHC": 9}]}',
]


def tables(seed=7):
    rng = random.Random(seed)
    sessions = _generate_sessions(rng)
    conversions = _generate_conversions(rng)
    pairs = [
        (c[0], s[0]) for c in conversions[:300] for s in sessions[:900] if c[1] == s[1]
    ]
    return {
        "session_sources": _add_duplicates(rng, sessions) + sessions[:1] * 300,
        "conversions": _add_duplicates(rng, conversions) + conversions[:1] * 90,
        "session_costs": _add_duplicates(rng, _generate_costs(rng, sessions)),
        "attribution_customer_journey": _generate_credits(rng, pairs),
        "scoring_responses": _generate_responses(rng, pairs),
        "session_feed": _generate_session_feed(rng, sessions),
        "conversion_changes": _add_duplicates(rng, _generate_conversion_changes(rng)),
        "cost_corrections": _add_duplicates(rng, _generate_cost_corrections(rng)),
        "user_links": _generate_links(rng),
        "channel_catalog": CATALOG,
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_amount(rng):
    return rng.choice([None, 0.0, -2.5, *[rng.randrange(1, 800) / 8] * 12])


def _random_log_timestamp(rng):
    """Return a timestamp around a daylight saving gap, drawn from a small set to produce ties."""
    return datetime.datetime(2025, 3, 9) + datetime.timedelta(
        minutes=45 * rng.randrange(7)
    )


def _random_date_and_time(rng):
    date = str((START + datetime.timedelta(days=rng.randrange(100))).date())
    time = rng.choice(["00:00:00", "02:30:00", "02:30:01", "23:59:59"])
    time += rng.choice(["", "", "", ".5", ".50", ".049"])
    return (
        rng.choice(BAD_DATES) if rng.random() < 0.03 else date,
        rng.choice(BAD_TIMES) if rng.random() < 0.03 else time,
    )


def _random_user_id(rng):
    return rng.choice([None, "", "ü", *[f"u{n}" for n in range(90)]])


def _random_session(rng, session_id, user_id):
    channel_name = rng.choice(EDGE_CASE_NAMES if rng.random() < 0.15 else COMMON_NAMES)
    flags = [rng.choice([0] * 12 + [1] * 4 + [2]) for _ in range(3)]
    return (session_id, user_id, *_random_date_and_time(rng), channel_name, *flags)


def _generate_sessions(rng):
    return [
        make_session("copied", "u1", "2024-12-21 02:30:00", holder=1),
        *[_random_session(rng, f"s{n}", _random_user_id(rng)) for n in range(700)],
        *[
            _random_session(rng, f"h{n}{rng.choice('#~:!')}", "shared")
            for n in range(700)
        ],
        *[
            make_session(f"b{n}", "bot", "2025-01-10 02:30:00", closer=n % 2)
            for n in range(260)
        ],
        *make_sessions("long", 201, "2025-01-15"),
        *[
            make_session(f"k{n}", "kiosk", f"2024-12-2{n} 10:00:00", "Typed Address")
            for n in range(3)
        ],
        make_session("old1", "sleeper", "1999-01-01 00:00:00", "Typed Address"),
        make_session("old2", "sleeper", "1999-01-08 00:00:00", "Typed Address"),
    ]


def _generate_conversions(rng):
    def make_conversions(prefix, count, user_id):
        return [
            (
                f"{prefix}{n}",
                user_id or _random_user_id(rng),
                *_random_date_and_time(rng),
                _random_amount(rng),
            )
            for n in range(count)
        ]

    return [
        order("copied", "u1", "2025-01-21 02:30:00"),
        *make_conversions("c", 120, None),
        *make_conversions("shared", 90, "shared"),
        *make_conversions("kiosk", 230, "kiosk"),
        order("at200", "long", "2025-01-15 00:03:19"),
        order("at201", "long", "2025-01-15 00:03:20"),
        order("bot", "bot", "2025-01-11 02:30:00"),
        order("woken", "sleeper", "2025-02-02 00:00:00"),
        order("stranger", "stranger", "2025-02-02 00:00:00"),
    ]


def _generate_costs(rng, sessions):
    session_ids = [row[0] for row in sessions if rng.random() < 0.6] + [
        "nobody1",
        "nobody2",
    ]
    return [(session_id, _random_amount(rng)) for session_id in session_ids]


def _random_share(rng):
    return rng.choice([None, -0.125, 0.0, 0.125, 0.25, 0.25, 0.5, 0.5, 1.0])


def _generate_credits(rng, pairs):
    keys = [
        *[pair for pair in pairs if pair[0].startswith("c") and rng.random() < 0.5],
        *rng.sample(pairs, 100),
        *[("shared1", f"s{n % 150}") for n in range(200)],
        *[(f"kiosk{n % 100}", "k0") for n in range(200)],
        *[(None, f"s{n}") for n in range(120)],
        *[("c1", None), (None, None), ("gone", "s1"), ("c2", "gone"), ("woken", None)],
    ]
    return [(*key, _random_share(rng)) for key in keys]


def _generate_responses(rng, pairs):
    def make_body():
        id_field = rng.choice(["conv_id", "conversion_id"])
        keys = rng.choices(
            pairs[:80] + [("gone", "s1"), ("c1", "gone"), (None, "s1")], k=8
        )
        records = [
            {id_field: c, "session_id": s, "ihc": _random_share(rng)} for c, s in keys
        ]
        return json.dumps({"value": records}, indent=rng.choice([None, 2]))

    statuses = [200] * 6 + [None, 206, 429, 500]
    responses = [(200, body) for body in EDGE_CASE_BODIES]
    responses += [(rng.choice(statuses), make_body()) for _ in range(60)]
    return [
        (
            n,
            rng.randrange(45),
            _random_log_timestamp(rng),
            rng.choice([None, 5, 80, 900]),
            *response,
        )
        for n, response in enumerate(responses)
    ]


def _generate_session_feed(rng, sessions):
    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    session_ids = [f"s{n}" for n in range(20)] + [f"new{n}" for n in range(20)]
    rows = [
        _random_session(rng, rng.choice(session_ids), _random_user_id(rng))
        for _ in range(70)
    ]
    rows += sessions[100:110] + [make_session("tipping", "long", "2025-01-14 00:00:00")]
    return [
        (n, _random_log_timestamp(rng), raw)
        for n, raw in enumerate(BAD_LINES + [*map(to_csv_line, rows)])
    ]


def _generate_conversion_changes(rng):
    def make_change(change_id):
        operation = rng.choice(["insert", "update", "update", "delete", "DELETE", None])
        values = (
            _random_user_id(rng),
            *_random_date_and_time(rng),
            _random_amount(rng),
        )
        values = (None,) * 4 if operation == "delete" else values
        return (
            change_id,
            _random_log_timestamp(rng),
            operation,
            f"c{rng.randrange(90, 140)}",
            *values,
        )

    return [make_change(change_id) for change_id in range(120)]


def _generate_cost_corrections(rng):
    return [
        (n, _random_log_timestamp(rng), f"s{rng.randrange(60)}", _random_amount(rng))
        for n in range(120)
    ]


def _generate_links(rng):
    chain = ["u1", *[f"link{n}" for n in rng.sample(range(40), 40)], "u2"]
    links = [
        *zip(chain, chain[1:]),
        *[("shared", f"guest{n}") for n in range(90)],
        *[(f"guest{n}", "shared") for n in range(40, 130)],
        *[
            ("u3", "u4"),
            ("u4", "u5"),
            ("u5", "u3"),
            ("u6", "u6"),
            ("u7", None),
            ("guest1", "u8"),
        ],
        *[("", "u9"), ("Ａ", "\U0001f600"), ("stranger", "u10")],
    ]
    return [(*link, START) for link in links]

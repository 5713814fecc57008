"""Small input tables covering edge cases and bad data. All rows, including the corrupted ones, are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime
from random import Random

from tests.support import timestamp_at, day, order, make_touch
from touchledger.functions.names import CHANNELS

CHANNEL_VARIANTS = (
    *CHANNELS,
    "email",
    "paid_search",
    " Email ",
    "email\t",
    "Ünbekannt",
    "",
    None,
)
CAMPAIGN_VARIANTS = (
    "spring",
    "spring",
    " SPRING ",
    'the "big", one',
    "back\\slash",
    " winter",
    "",
    None,
)
DEVICES = ("phone", "phone", " Computer", "tablet", "", None)
PAGES = (
    "/Welcome",
    "/catalog/a?b=/c",
    "/catalog",
    " /plans#top",
    "/pay/",
    "/help",
    "pay",
    "/",
    "?x",
    None,
)
SECONDS = (0, -1, 12, 90, 400, 5000, 2_147_483_647, None)
AMOUNTS = (100.0, 259.15, 0.05, 33.335, 1999.99, 0.0, -40.01, 12_345_678.9)
PAGE_STAGES = [
    ("welcome", "awareness", 1),
    ("catalog", "interest", 3),
    ("plans", "interest", 3),
    ("pay", "buy", 7),
]
# Falls in the daylight saving gap in much of North America, which must not affect timezone-naive timestamps.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def _generate_touch(
    rng: Random,
    user: str | None,
    timestamp: datetime | None,
    session: str | None = None,
) -> tuple:
    field_choices = (CHANNEL_VARIANTS, CAMPAIGN_VARIANTS, DEVICES, PAGES, SECONDS)
    return (
        f"s{rng.getrandbits(32):x}" if session is None else session,
        user,
        timestamp,
        *map(rng.choice, field_choices),
    )


def _generate_events(rng: Random) -> list[tuple]:
    users = [*(f"u{i}" for i in range(70)), "", " u1", "U2", "é", "😀", "￮", None]
    events = [
        _generate_touch(
            rng,
            user,
            timestamp_at(
                rng.randrange(-20, 30), minutes=rng.choice((0, 0, 30, 31, 1439))
            ),
        )
        for user in users
        for _ in range(rng.choice((1, 2, 2, 3, 5, 9)))
    ]
    events += [
        _generate_touch(
            rng, "kiosk", timestamp_at(rng.randrange(12), minutes=15 * rng.randrange(8))
        )
        for _ in range(230)
    ]
    events += [
        _generate_touch(rng, "robot", timestamp_at(3, seconds=20 * i))
        for i in range(45)
    ]
    events += [
        _generate_touch(rng, "tied", timestamp_at(2), session="same") for _ in range(40)
    ]
    events += [make_touch("copied", timestamp_at(1))] * 60
    events += [
        _generate_touch(rng, f"link{hop + offset}", timestamp_at(hop), f"chain{hop}")
        for hop in range(14)
        for offset in (0, 1)
    ]
    events += [
        _generate_touch(rng, f"u{i}", timestamp_at(4), "crowd") for i in range(40, 70)
    ]
    events += [
        _generate_touch(rng, user, timestamp_at(5), session)
        for user in ("u1", "u3", "")
        for session in ("", "shared")
    ]
    events += [
        _generate_touch(rng, user, datetime(1970, 1, 1))
        for user in ("u4", "unset clock", "unset clock")
    ]
    events += [
        _generate_touch(rng, "u5", None),
        (None, *_generate_touch(rng, "u6", timestamp_at(0))[1:]),
        _generate_touch(rng, "night", DST_GAP_TIMESTAMP),
    ]
    events += [
        make_touch("edge", timestamp_at(40 - days, microseconds=-offset))
        for days in (1, 7, 30, 90)
        for offset in (0, 1)
    ]
    events += rng.sample(events, 25)
    rng.shuffle(events)
    return events


def _generate_conversions(rng: Random) -> list[tuple]:
    buyers = [f"u{i}" for i in range(0, 70, 2)]
    buyers += ["u2", "u4", "u8", "", "😀", "link3", "link9", "nobody", None]
    orders = [
        order(user, timestamp_at(rng.randrange(-5, 35)), rng.choice(AMOUNTS))
        for user in buyers
    ]
    orders += [
        order("kiosk", timestamp_at(days), value)
        for days, value in ((4, 50.0), (4, 20.0), (11, 70.0), (11, 70.0))
    ]
    orders += [
        order(user, timestamp_at(40))
        for user in ("tied", "copied", "unset clock", "edge")
    ]
    orders += [
        order("night", DST_GAP_TIMESTAMP),
        order("u7", None),
        order("u9", timestamp_at(9), None),
        ("u11", None, timestamp_at(9), 5.0),
    ]
    return (
        orders
        + [("u10", False, timestamp_at(3), 9.0), ("u13", False, None, None)] * 2
        + rng.sample(orders, 4)
    )


def _generate_spend_row(
    rng: Random, days: int | None, channel: str | None, campaign: str | None
) -> tuple:
    amount = rng.choice((10.0, 12.5, 8.2, 9.0, 11.1234, 10.0, 12.5, 8.2, 9.0, 130.0))
    return (
        None if days is None else day(days),
        channel,
        campaign,
        amount,
        rng.choice((800, 1000, 1100)),
    )


def _generate_ad_spend(rng: Random) -> list[tuple]:
    daily_campaigns = [
        ("email", "spring"),
        ("Paid_Search ", "spring"),
        ("paid_social", "unseen"),
        ("social_media", ""),
    ]
    spend = [
        _generate_spend_row(rng, days, *campaign)
        for campaign in daily_campaigns
        for days in range(-12, 36)
        if days != 20
    ]
    spend += [
        _generate_spend_row(
            rng,
            rng.choice((None, *range(8))),
            rng.choice(CHANNEL_VARIANTS),
            rng.choice(CAMPAIGN_VARIANTS),
        )
        for _ in range(70)
    ]
    spend += [(day(1), "email", "void", amount, 5) for amount in (None, 0.0, -3.0)]
    spend += [
        (day(days), "email", "blind", 3.0, impressions)
        for days, impressions in enumerate((None, 0, -1, 2_000_000_000))
    ] * 2
    return spend


def _to_csv_line(row: tuple, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
    return buffer.getvalue()


def _build_landing_lines(tables: dict[str, list[tuple]]) -> list[tuple]:
    malformed = [
        '"never closed,a,b,c',
        'a,"b"c,d,e',
        "too,few",
        ",,,,,,,,,,",
        "",
        " ",
        "a,NaN,2025-02-30,1e999",
    ]
    for value in (
        "3.5",
        "+1",
        " 1",
        "1e3",
        ".5",
        "1e999",
        "NaN",
        "$2",
        '"1,2"',
        "99999999999",
        "2025-02-30",
        "yes",
    ):
        malformed += [
            f",,,,,,,{value}",
            f",,,{value}",
            f",{value},,",
            f"{value},,,,",
            f",,,{value},",
            f",,,,{value}",
        ]
    lines = [
        ("header only.csv", 1, "ad_spend", "header"),
        ("stray.csv", 2, "Raw_Events", "a,b"),
    ]
    for target, rows in tables.items():
        for part, quoting in enumerate((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)):
            csv_lines = [
                "header",
                *malformed,
                *(_to_csv_line(row, quoting) for row in rows[part::2]),
            ]
            lines += [
                (f"{target} {part}.csv", line_no, target, text)
                for line_no, text in enumerate(csv_lines, 1)
            ]
    return lines + lines[:40]


def _generate_feeds(rng: Random) -> dict[str, list[tuple]]:
    def generate_received_at() -> datetime:
        return timestamp_at(rng.choice((39, 40, 41)), hours=rng.choice((0, 2, 2.5, 23)))

    users = [*(f"u{i}" for i in range(24)), "kiosk", "kiosk", "new", ""]
    timestamps = [
        None,
        *(timestamp_at(days) for days in (-9, 2, 20, 37, 38, 39, 40, 45)),
    ]
    messages = [
        (
            i,
            generate_received_at(),
            *_generate_touch(rng, rng.choice([*users, None]), rng.choice(timestamps)),
        )
        for i in range(70)
    ]

    def generate_conversion() -> tuple:
        return (
            rng.choice(users),
            rng.random() < 0.8,
            rng.choice(timestamps),
            rng.choice(AMOUNTS),
        )

    changes = [
        (i, generate_received_at(), rng.random() < 0.25, *generate_conversion())
        for i in range(45)
    ]
    restatements = [
        (
            i,
            generate_received_at(),
            day(rng.randrange(3, 8)),
            channel,
            campaign,
            rng.choice((7.0, 21.5, 0.0, None)),
            900,
        )
        for i in range(50)
        for channel, campaign in [
            (
                rng.choice((" EMAIL", "email", None)),
                rng.choice(("Spring", "fresh", None)),
            )
        ]
    ]
    return {
        "event_feed": messages + messages[:9] + messages[:1] * 40,
        "conversion_changes": changes + changes[:6],
        "spend_restatements": restatements,
    }


def _generate_assignments(rng: Random) -> list[tuple]:
    users = [*(f"u{i}" for i in range(75)), *["kiosk"] * 20, "", None]
    experiments = [
        (channel, campaign)
        for channel in (" Email ", "paid_search", None)
        for campaign in CAMPAIGN_VARIANTS
    ]
    timestamps = [
        None,
        datetime(1970, 1, 1),
        *(timestamp_at(days) for days in range(-20, 30, 3)),
    ]
    rows = [
        (
            rng.choice(users),
            *rng.choice(experiments),
            rng.random() < 0.3,
            rng.choice(timestamps),
        )
        for _ in range(500)
    ]
    rows += [
        (user, "email", "nobody withheld", arm, timestamp_at(0))
        for user in users[:9]
        for arm in (False, None)
    ]
    assignments = [(i, *row) for i, row in enumerate(rows)]
    return assignments + assignments[:30]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, duplicates, ties, user skew, inconsistent spellings and boundary values."""
    rng = Random(seed)
    raw = {
        "raw_events": _generate_events(rng),
        "conversions": _generate_conversions(rng),
        "ad_spend": _generate_ad_spend(rng),
    }
    tables = {
        **raw,
        "landing_lines": _build_landing_lines(raw),
        **_generate_feeds(rng),
        "page_stages": PAGE_STAGES,
    }
    return {**tables, "holdout_assignments": _generate_assignments(rng)}

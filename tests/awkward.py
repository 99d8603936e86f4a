"""Edge-case input tables. The malformed lines and unusual phone numbers are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime

from callsieve.functions.calls import INCOMING, OUTGOING
from tests.builders import (
    WATCHED_CELL_FIELDS,
    as_line,
    at,
    make_simbox_calls,
    call,
    case,
    make_verdict_request,
    make_upload_rows,
    verdict,
)

# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "+155 ",
    "+155",
    "0047",
    'a"b,c',
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "1%3",
    "～",
    "😀",
]
CALL_TYPES = (
    [OUTGOING] * 6
    + [INCOMING] * 4
    + ["sms", "callForwarding", None, "MSOriginating", OUTGOING + " "]
)
CELL_LOCATIONS = [("412", "54312"), ("0412", "54312"), ("1-2", "3"), ("1", "2-3")]
CELL_LOCATIONS += [(None, "1"), ("7", None), ("", ""), ("7", "7")]
DURATIONS = [None, -37, -1, 0, 1, 29, 30, 31, 600, 2**31 - 1]

# This local time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "cdr": _make_scenario_calls() + make_random_calls(rng, 2500),
        "cdr_uploads": _make_uploads(rng),
        "past_scores": _make_past_scores(rng),
        "hotlist_cells": [
            WATCHED_CELL_FIELDS,
            WATCHED_CELL_FIELDS,
            {"lac": "7", "cell_id": "7"},
            {"lac": None, "cell_id": "1"},
            {},
        ],
        "known_targets": [
            {"called_number": number}
            for number in ("callee 1", "callee 2", "callee 2", "p3", None)
        ],
        "lookup_requests": [
            {"request_id": request_id, "msisdn": raw_msisdn, "requested_at": at()}
            for request_id, raw_msisdn in enumerate(
                [
                    *EDGE_CASE_NUMBERS,
                    "\t+155\u00a0",
                    "\u3000box\r\n",
                    "box",
                    "b%",
                    "b ox",
                    "155",
                ]
            )
        ],
        **_make_review_tables(),
    }


def make_random_calls(rng: random.Random, count: int) -> list[dict]:
    """Calls of which one subscriber has a third, with exact repeats among them."""
    other_msisdns = [*EDGE_CASE_NUMBERS[2:], *[f"+4{i:03d}7" for i in range(45)]]
    calls = []
    for _ in range(count):
        msisdn = "busy" if rng.random() < 1 / 3 else rng.choice(other_msisdns)
        lac, cell_id = rng.choice(CELL_LOCATIONS)
        record = call(
            msisdn,
            rng.choice(CALL_TYPES),
            rng.choice([None, "", *[f"p{i}" for i in range(30)]]),
            call_time=rng.choice(
                [at(seconds=rng.randrange(20 * 86_400)), at(days=7), DST_GAP_TIMESTAMP]
            ),
            imei=rng.choice(
                [None, "", "000", f"phone of {msisdn}", f"phone of {msisdn}"]
            ),
            lac=lac,
            cell_id=cell_id,
            duration_seconds=rng.choice(DURATIONS),
        )
        calls += [record] * rng.choice([1] * 9 + [2])
    return calls


def _make_scenario_calls() -> list[dict]:
    shared_imei_chain = [
        call(f"link {i}", "sms", imei=f"module {i + offset}")
        for i in range(9)
        for offset in (0, 1)
    ]
    return [
        *make_simbox_calls(None, 60, **WATCHED_CELL_FIELDS),
        *make_simbox_calls("", 20, imei="module 3", **WATCHED_CELL_FIELDS),
        *make_simbox_calls("box", 51, imei="module 0", **WATCHED_CELL_FIELDS),
        *make_simbox_calls("exactly fifty", 50, lac="7", cell_id="7"),
        *make_simbox_calls("untimed", 20, duration_seconds=None),
        *make_simbox_calls("unplaced", 20, lac=None),
        *make_simbox_calls("strays once", 19, **WATCHED_CELL_FIELDS),
        call("strays once", lac=None, cell_id="54312"),
        *[call("lives there", **WATCHED_CELL_FIELDS)] * 5,
        *[call("chatty", imei=f"spare {i % 3}", duration_seconds=5) for i in range(55)],
        *[
            call("negative half", duration_seconds=-1 if i == 0 else 0)
            for i in range(8)
        ],
        call("only texts", "sms", imei=None, duration_seconds=None),
        call("only receives", INCOMING, call_time=at(days=7, microseconds=-1)),
        *shared_imei_chain,
    ]


def _make_uploads(rng: random.Random) -> list[dict]:
    valid_line = as_line(call("newcomer"))
    timestamps = [
        "2025-02-30 10:00:00",
        "2024-02-29 10:00:00",
        "2025-03-03 24:00:00",
        "2025-03-03 10:00:60",
        "",
    ]
    timestamps += [
        "2025-03-03T10:00:00",
        "2025-3-3 10:00:00",
        " 2025-03-03 10:00:00",
        "２025-03-03 10:00:00",
    ]
    timestamps += [
        "0000-01-01 00:00:00",
        "2025-03-03 10:00:00\n",
        str(DST_GAP_TIMESTAMP),
    ]
    durations = [
        "-",
        "+5",
        "1.5",
        " 5",
        "5\n",
        "٥",
        "1234567890",
        "999999999",
        "-007",
        "",
    ]
    edge_case_lines = [
        None,
        "",
        " ",
        valid_line[:30],
        valid_line + ",",
        valid_line + valid_line,
        ",".join([""] * 12),
    ]
    edge_case_lines += [
        as_line(call("timed", call_time=timestamp)) for timestamp in timestamps
    ]
    edge_case_lines += [
        as_line(call("lasting", duration_seconds=duration)) for duration in durations
    ]
    records = [
        *make_simbox_calls("new box"),
        *[call("box", peer="callee 0", lac=str(lac)) for lac in range(15)],
        call(None),
        *make_random_calls(rng, 150),
    ]
    return [
        *make_upload_rows([*edge_case_lines, valid_line, valid_line], "damaged.csv"),
        *make_upload_rows(
            [as_line(record) for record in records], "late.csv", first_id=1000
        ),
        *make_upload_rows([], "header only.csv", first_id=5000),
    ]


def _make_past_scores(rng: random.Random) -> list[dict]:
    def make_row(
        run_name: str,
        msisdn: str | None,
        label: int,
        score: float | None,
        split: str = "test",
    ) -> dict:
        return {
            "run_name": run_name,
            "msisdn": msisdn,
            "split": split,
            "label": label,
            "score": score,
        }

    msisdns = [
        *EDGE_CASE_NUMBERS,
        "box",
        "busy",
        "only texts",
        "gone",
        *[f"+4{i:03d}7" for i in range(45)],
    ]
    scores = [
        0.0,
        0.5,
        0.9,
        1.0,
        None,
        1.5,
        -0.1,
        float("nan"),
        *[i / 64 for i in range(64)],
    ]
    rows = [
        make_row(
            run_name,
            rng.choice(msisdns),
            rng.choice([0, 0, 1, 1, 2]),
            rng.choice(scores),
            split,
        )
        for run_name in ("a mixed", "c mixed", "d mixed")
        for split in ["test"] * 150 + ["train"] * 90 + ["Test"] * 5
    ]
    return [
        *rows,
        *[
            make_row("b no fraud", msisdn, 0, i / 100)
            for i, msisdn in enumerate(msisdns[:20])
        ],
        *[
            make_row("e one score", msisdn, i % 2, 0.75)
            for i, msisdn in enumerate(msisdns)
        ],
        make_row("f one fraud", "box", 1, 0.2),
        make_row("g never tested", "box", 1, None, "train"),
    ]


def _make_review_tables() -> dict[str, list[dict]]:
    return {
        "verdicts": [
            verdict("box", remark='says "hello",\nthen hangs up'),
            verdict("", remark=None),
            verdict("link 7"),
            verdict("only texts"),
            verdict("gone"),
            verdict("busy", "false_positive", verified_at=at(days=400)),
            verdict("link 2", "false_positive"),
            verdict("untimed", "Confirmed"),
        ],
        "verdict_requests": [
            make_verdict_request(1, "busy", requested_at=at(days=2)),
            make_verdict_request(2, "busy", "false_positive", requested_at=at(days=1)),
            make_verdict_request(3, "tied"),
            make_verdict_request(4, "tied", "false_positive"),
            make_verdict_request(5, "tied", "confirmed ", requested_at=at(days=9)),
            make_verdict_request(6, None, "false_positive"),
            make_verdict_request(7, " box", remark="padded"),
            make_verdict_request(8, "box", None),
        ],
        "review_cases": [
            case(1, "box", "false_positive"),
            case(2, "busy", None, added_at=at(days=500, microseconds=999_999)),
            case(3, "chatty", "fraud", origin=" kept as it is "),
            case(4, "chatty", "false_positive"),
            case(5, "lives there", "FRAUD", added_at=DST_GAP_TIMESTAMP),
            case(6, "gone"),
            case(7, ""),
        ],
        "case_entries": [
            case(3, "already there"),
            case(
                10,
                "\u00a0+155\t",
                " false_positive\n",
                origin="\u3000tip ",
                remark=" a  b ",
            ),
            case(11, None),
            case(12, " \u2003"),
            case(13, "x", "FALSE_POSITIVE"),
            case(14, "x", None),
            case(15, "deleted at once"),
        ],
        "case_deletions": [
            {"request_id": request_id, "case_id": case_id, "requested_at": at()}
            for request_id, case_id in enumerate([6, 6, 15, 999])
        ],
    }

"""Input tables with edge cases and dirty data. All data is synthetic."""

from __future__ import annotations

import random

from tests.builders import T0, Event, event, message, raw_message, result, state_json

HOSTS = [
    None,
    "",
    " ",
    "10.0.0.1 ",
    "10.0.0.01",
    "10.0.0.256",
    "10.0.0.7\n",
    "2001:DB8::1",
    "é",
]
HOSTS += ["\uffff", "\U0001f600", "7", "true", *(f"10.0.0.{n}" for n in range(24))]
# Strings that would compare equal if truncated at the NUL byte, as C strings are.
NUL_BYTE_VARIANTS = ["a", "a\x00", "a\x00x"]
HOST_ALIASES = [
    "[2001:db8::1]:443",
    "192.0.2.1",
    "192.0.2.1:80",
    " 192.0.2.1, 10.0.0.2",
]
TYPES = ["click"] * 6 + ["view"] * 3 + [None, "", "Click ", " VIEW", "clicK", "\tview"]
URLS = [
    None,
    "",
    "?q",
    "a.example/x",
    "://",
    "HTTP://É.Example:80/",
    "x?u=ftp://b.example#f",
]
URLS += [
    'https://a.example/"\\\t\n\r\x01\x7f\u2028',
    *(f"https://a.example/{n}" for n in range(4)),
]

# Deliberately corrupted or unusual messages.
_VALID_JSON_FIELDS = (
    b'"type":"click","ip":"10.0.0.1","event_time":1704067200000,"url":"u"'
)
PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"{}"',
    b"{}",
    b"{} {}",
    b"[{%s}]" % _VALID_JSON_FIELDS,
    b"{%s" % _VALID_JSON_FIELDS,
    b"{%s,}" % _VALID_JSON_FIELDS,
    b"{%s} x" % _VALID_JSON_FIELDS,
    b"{%s}}" % _VALID_JSON_FIELDS,
    b'{%s},{"seal":"0"}]}' % _VALID_JSON_FIELDS,
    b"\xef\xbb\xbf{%s}" % _VALID_JSON_FIELDS,
    b" \r\n\t{%s}\n" % _VALID_JSON_FIELDS,
    b"{%s}" % _VALID_JSON_FIELDS.replace(b'"', b"'"),
    b"{%s}" % _VALID_JSON_FIELDS.upper(),
    b"{%s}" % _VALID_JSON_FIELDS.replace(b'"u"', b'"a\tb"'),
    b"{%s}" % _VALID_JSON_FIELDS.replace(b'"u"', b'"caf\xe9 \xf0\x9f \xed\xa0\x80"'),
    b"{%s}" % _VALID_JSON_FIELDS.replace(b"1704067200000", b"01704067200000"),
    b"\x1f\x8b\x08\xff",
    *(
        b"{%s,%s}" % (_VALID_JSON_FIELDS, extra_fields)
        for extra_fields in [
            b'"ip":7',
            b'"ip":"7"',
            b'"ip":1.5',
            b'"ip":null',
            b'"ip":7,"ip":"last"',
            b'"\\u0069p":"escaped"',
            b'"type":true',
            b'"type":"true"',
            b'"url":{"b": [1, "x"], "a": null}',
            b'"url":"{\\"a\\":1}"',
            b'"url":"\\/\\u00e9\\ud83d\\ude00"',
            b'"event_time":"007"',
            b'"event_time":-5',
            b'"event_time":"-5"',
            b'"event_time":"+5"',
            b'"event_time":" 5"',
            b'"event_time":"5\\n"',
            b'"event_time":""',
            b'"event_time":5.0',
            b'"event_time":5e3',
            b'"event_time":[5]',
            b'"event_time":1704067200000.9',
            b'"event_time":"1704067200000.5"',
            b'"event_time":"2024-01-01T01:00:00.0079+01:00"',
            b'"event_time":"2024-01-01T00:00:00Z","ip":7',
            b'"event_time":"2024-01-01T00:00:00"',
            b'"event_time":"2024-02-30T00:00:00Z"',
            b'"event_time":9223372036854775808',
            b'"event_time":253402300800000',
            b'"x":NaN',
            b'"x":{"ip":1,"ip":2}',
            b'"":[],"seal":{},"unparsed":1,"items":2',
        ]
    ),
]

# Deliberately corrupted or unusual state entries.
STATES = [
    "",
    "null",
    "not json",
    '{"recentClicks":[1]}',
    '{"botDetection":{"isBot":true}}',
    '{"recentClicks":[1],"botDetection":{}}',
    '{"recentClicks":[1],"botDetection":null}',
    ' { "x": 1, "botDetection": {"isBot": true, "y": []}, "recentClicks": [3, -1, 3] } ',
    f"[{state_json([1])}]",
    state_json([1]) + "x",
    state_json([1])[:-1],
    state_json([1]).lower(),
    state_json([]),
    state_json([], True),
    state_json([], True, 5),
    state_json([1], False, 1),
    state_json([1, None]),
    state_json([1.5]),
    state_json(["1"]),
    state_json([2**63]),
    state_json(1),
    state_json([1], "true"),
    state_json([1], 1),
    state_json([1], True, "1"),
    state_json([1], True, 1.5),
    state_json([1], True, 2**63),
    state_json([600_000], True, 0),
    state_json([599_999], True, 0),
]


def make_edge_case_events(
    seed: int, start_ms: int, num_steps: int, step_ms: int
) -> list[Event]:
    """Generate event bursts whose sizes and time gaps are at or near the default limits."""
    rng = random.Random(seed)
    events = []
    for _ in range(170):
        ip = rng.choice(HOSTS[:3] if rng.random() < 0.4 else HOSTS)
        url = rng.choice(URLS)
        base_ms = (
            start_ms
            + rng.randrange(num_steps) * step_ms
            + rng.choice([0, 0, 0, 5_000, -10_000])
        )
        for _ in range(rng.randint(1, 3)):
            time = base_ms + rng.choice([-1, 0, 0, 1, 9_999, 10_000, 10_001])
            delay_ms = rng.choice(
                [0] * 8 + [-600_001, -600_000, -1, 60_001, 600_000, 600_001]
            )
            arrived_ms = min(
                max(time + delay_ms, start_ms), start_ms + num_steps * step_ms - 1
            )
            for _ in range(rng.choice([1, 1, 1, 2, 9, 10, 10, 19, 20])):
                events.append(event(ip, time, arrived_ms, url, rng.choice(TYPES)))
    events += [event(ip, start_ms + 7_000, url=URLS[-1]) for ip in HOSTS]
    events += [event(ip, start_ms + 9_000) for ip in HOST_ALIASES * 7]
    events += [
        event(ip, start_ms + 8_000, url=url)
        for ip in NUL_BYTE_VARIANTS * 7
        for url in NUL_BYTE_VARIANTS
    ]
    events += [
        event("clockwork", start_ms + 5_000 * n + 100 * (n == 20)) for n in range(21)
    ]
    return [
        row._replace(arrived_us=row.arrived_us + rng.choice([0, 999])) for row in events
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    start_ms = T0 - 1_200_000
    history = make_edge_case_events(1, T0 - 4 * 86_400_000, 8, 43_200_000)
    history += make_edge_case_events(2, start_ms, 8, 300_000) + [
        event("ancient", -1, T0) for _ in range(20)
    ]
    time_outliers = [
        event("stray", time, T0) for time in [None, -10_001, -10_000, -1, 0, 1] * 10
    ]
    recorded_events = (
        make_edge_case_events(3, start_ms, 8, 300_000) + time_outliers + history[-40:]
    )
    recorded_events += rng.sample(recorded_events, 100)
    rng.shuffle(recorded_events)
    topic_events = make_edge_case_events(4, start_ms, 8, 300_000) + time_outliers

    host_states = [(f"10.0.0.{n + 8}", raw_state) for n, raw_state in enumerate(STATES)]
    for ip in HOSTS[1:21]:
        times = [
            start_ms - rng.choice([0, 1, 10_000, 600_000, 600_001]) for _ in range(3)
        ] * 10
        host_states.append(
            (ip, state_json(times, rng.random() < 0.6, rng.choice([None, *times[:3]])))
        )
    bucket_keys = {
        (
            rng.choice(HOSTS),
            start_ms - rng.choice([0, 59, 60, 61, 119, 120, 121]) * 10_000,
        )
        for _ in range(80)
    }
    return {
        "recorded_events": recorded_events,
        "topic_messages": [*map(message, topic_events), *map(raw_message, PAYLOADS)],
        "labelled_events": [result(row, rng.random() < 0.3) for row in history],
        "host_states": host_states,
        "bucket_states": [
            (
                ip,
                window_start,
                rng.choice([1, 19, 20]),
                window_start + rng.choice([0, 9_999]),
            )
            for ip, window_start in sorted(bucket_keys, key=repr)
        ],
        "events": [
            (
                n // 2,
                rng.choice([-1, 0, 1]) + rng.randrange(-9, 30) * 21_600_000_000,
                user_id,
            )
            for n, user_id in enumerate([None, 0, 1, 2] * 30)
        ]
        + [(0, None, 1)],
    }

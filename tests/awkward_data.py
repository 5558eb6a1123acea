"""Generate a small edge-case dataset. All data, including the malformed records, is synthetic.

Each feed is skewed, with a third of its records on one hot key. Timestamps fall on and around every
boundary, arrival order differs from ``seq`` order, and each log is shuffled across several files.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    LINES_SCHEMA,
    POSITIONS_SCHEMA,
    RECORDS_SCHEMA,
    SNAPSHOT_SCHEMA,
    format_ipv4,
    make_order,
    make_payment,
    make_recharge,
    make_ip_rule,
    table,
)

NUM_LOG_FILES = 8
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    '{"a":',
    "keepalive",
    "{'a': 1}",
    "a\nb",
]
AMOUNTS = [
    "10",
    "10",
    "20.5",
    30,
    0.25,
    "-7",
    "1e2",
    "0",
    "12.00005",
    "9999999999.9999",
    "x",
    None,
]
DELAYS = [-60, 0, 0, 120, 120.001, 1800, 3600, 3600.001, 7200, 10_800, 86_400, 700_000]
DICTIONARY = [
    "1 Old",
    "01 alpha",
    "2 Zeta",
    "3 Zeta",
    "1 Ünï",
    "4",
    " 5 Shifted",
    "",
    "6 \U0001d400",
]
DICTIONARY += [f"{code} Name{code}" for code in range(7, 18)] + ["18 Ａ"]


def _random_timestamp(rng: random.Random) -> datetime:
    common_days = [
        (2024, 2, 29),
        (2024, 3, 1),
        (2024, 3, 11),
        (2024, 3, 18),
        (2024, 3, 24),
        (2024, 3, 25),
    ]
    rare_days = [
        (1969, 12, 31),
        (2000, 1, 1),
        (2024, 1, 1),
        (2024, 3, 10),
        (2031, 11, 2),
    ]
    midnight = datetime(
        *rng.choice(common_days if rng.random() < 0.9 else rare_days), tzinfo=UTC
    )
    return midnight + timedelta(
        minutes=10 * rng.randint(-12, 12), seconds=rng.choice([0, 0, 1, -1])
    )


def _random_gateway_message(rng: random.Random, moment: datetime) -> str:
    if rng.random() < 1 / 3:
        service = rng.choice(["reChargeNotifyReq"] + ["topupSubmitReq"] * 30)
        return make_recharge(code="1", request="20240318000000", serviceName=service)
    notify_time = (
        f"{moment + timedelta(seconds=rng.choice([-5, 0, 3, 3, 40, 900])):%Y%m%d%H%M%S}"
    )
    return make_recharge(
        result=rng.choice(["0000"] * 6 + ["9999", "9999", "0000 ", "", 0, None]),
        fee=rng.choice(AMOUNTS),
        code=rng.choice(["1"] * 12 + ["2"] * 8 + ["01", "1 ", "", None, *range(1, 21)]),
        request=rng.choice(
            [f"{moment:%Y%m%d%H%M%S}"] * 20 + [f"{moment:%Y%m%d%H%M}", "202402300000"]
        ),
        serviceName=rng.choice(
            ["reChargeNotifyReq"] * 9 + ["topupSubmitReq"] * 3 + ["", None]
        ),
        receiveNotifyTime=rng.choice(
            [notify_time] * 5 + [None, "soon", notify_time + "0"]
        ),
        **rng.choice(
            [{}, {}, {"relay": {"serviceName": "x"}}, {"ok": True}, {"tags": ["}"]}]
        ),
    )


def _random_payment(rng: random.Random, moment: datetime) -> str:
    other_phones = [
        None,
        "",
        "null",
        "07 ",
        *(f"0{rng.randrange(300)}" for _ in range(12)),
    ]
    dates = [f"{moment:%Y-%m-%d %H:%M:%S}"] * 16 + [
        f"{moment:%Y/%m/%d}",
        "2024-02-30 00:00:00",
        "2024",
    ]
    phone = "reseller" if rng.random() < 1 / 3 else rng.choice(other_phones)
    return make_payment(rng.choice(AMOUNTS), phone, rng.choice(dates))


def _random_address(rng: random.Random) -> int:
    block_boundary = rng.choice([0, 1, 2, 3, 127, 128, 255, 256]) << 24
    address = block_boundary + rng.choice([0, 1 << 14, 5 << 14]) + rng.randint(-4, 4)
    return min(max(address, 0), 2**32 - 1)


def _random_order(rng: random.Random, moment: datetime) -> str:
    address = 2**31 if rng.random() < 1 / 3 else _random_address(rng)
    primary_buyer = f"b{address % 1009}"
    return make_order(
        fee=rng.choice([*AMOUNTS, "", "5 extra"]),
        ip=rng.choice(
            [format_ipv4(address)] * 20 + ["001.000.000.000", "1.2.3", "1.2.3.256"]
        ),
        kind=rng.choice(["books", "Books", "toys", "", "家电"]),
        buyer=rng.choice(
            [primary_buyer] * 15
            + [f"b{rng.randrange(1009)}"] * 2
            + [f"{primary_buyer}x"]
        ),
        product=f"p{rng.randrange(9)}",
    )


def _random_ip_rules(rng: random.Random) -> list[str]:
    starts = sorted({_random_address(rng) for _ in range(150)})
    rules = [
        make_ip_rule(
            start,
            next_start - rng.choice([1] * 8 + [0, 2]),
            rng.choice(["Zeta", "Zeta", "Ünï"]),
        )
        for start, next_start in zip(starts, starts[1:])
    ]
    rules += [
        rules[3],
        "",
        "a|b",
        make_ip_rule(9, 3, "Zeta"),
        make_ip_rule(0, 2**32, "Zeta"),
        make_ip_rule(1, 2**31, ""),
    ]
    return rng.sample(rules, len(rules))


def _random_snapshot(rng: random.Random) -> list[tuple]:
    phone_keys = [
        f"work:{phone}:2024-03"
        for phone in ("reseller", "null", "", *(f"0{n}" for n in range(60)))
    ]
    entries = [
        ("bs:facts", "orderCount"),
        ("work:DayPayment", "2024-03-01"),
        ("exam:prov", ""),
        ("exam:old", "x"),
    ]
    entries += [
        ("other", "x"),
        *((key, field) for key in phone_keys for field in ("money", "cnt")),
    ]
    values = [
        "1",
        "1",
        "2",
        " 3.0",
        "2e1",
        "0.00005",
        "-1",
        "0",
        "NaN",
        "12,5",
        "",
        None,
    ]
    return [
        (*entry, rng.choice(values))
        for entry in entries
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def write_dataset(
    data_dir: Path,
    logs: dict,
    lookups: dict,
    positions: list,
    snapshot: list,
    log_files: int,
) -> str:
    for feed, rows in logs.items():
        log_dir = data_dir / f"{feed}_log.parquet"
        log_dir.mkdir()
        for part in range(log_files):
            pq.write_table(
                table(RECORDS_SCHEMA, rows[part::log_files]),
                log_dir / f"{part}.parquet",
            )
    for name, lines in lookups.items():
        pq.write_table(
            table(LINES_SCHEMA, enumerate(lines, start=1)),
            data_dir / f"{name}_lines.parquet",
        )
    pq.write_table(
        table(POSITIONS_SCHEMA, positions), data_dir / "start_positions.parquet"
    )
    pq.write_table(
        table(SNAPSHOT_SCHEMA, snapshot), data_dir / "store_snapshot.parquet"
    )
    return str(data_dir)


def write_edge_case_dataset(
    data_dir: Path, seed: int = 1, num_records: int = 3000
) -> str:
    rng = random.Random(seed)

    def generate_log(make_payload) -> list[tuple]:
        rows = []
        for seq in rng.sample(range(-num_records, 9 * num_records), num_records):
            event_time = _random_timestamp(rng)
            payload = (
                make_payload(rng, event_time)
                if rng.random() < 0.97
                else rng.choice(MALFORMED_PAYLOADS)
            )
            arrived_at = event_time + timedelta(seconds=rng.choice(DELAYS))
            rows.append((seq, rng.randrange(4), arrived_at, payload))
        return rows

    logs = {
        "recharge": generate_log(_random_gateway_message),
        "payment": generate_log(_random_payment),
        "order": generate_log(_random_order),
    }
    lookups = {
        "province": DICTIONARY,
        "province_update": ["2 ZETA", "4 New", "1", "7 Name8", "99 Unused"],
        "ip_rule": _random_ip_rules(rng),
        "ip_rule_update": _random_ip_rules(rng),
    }
    positions = [
        ("recharge", 0, num_records),
        ("recharge", 1, 10**12),
        ("order", 9, 5),
        ("old-orders", 0, 7),
    ]
    return write_dataset(
        data_dir,
        logs,
        lookups,
        [*positions, ("payment", 2, 4 * num_records)],
        _random_snapshot(rng),
        NUM_LOG_FILES,
    )


def write_empty_dataset(data_dir: Path) -> str:
    logs = dict.fromkeys(["recharge", "payment", "order"], [])
    lookups = dict.fromkeys(
        ["province", "province_update", "ip_rule", "ip_rule_update"], []
    )
    return write_dataset(data_dir, logs, lookups, [], [], log_files=1)

"""Small, low-cardinality test tables with many nulls, duplicates, ties, skewed keys and boundary values.

All names, contact details and malformed texts are synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

POSTAL_CODES = ["01234000"] * 6 + [
    "22222111",
    "33333222",
    "1234000",
    "01234-000",
    "S/N",
    "",
    "22222111\n",
    None,
]
# The last two names sort differently in code point order and UTF-16 order.
PRODUCTS = ["Pá"] * 5 + [
    "Pá",
    "PÁ",
    " Pá",
    "",
    'Serra 12", kit',
    None,
    "～",
    "\U0001f9f9",
]
CITIES = ["São Brás", "SAO BRAS ", "São Brás", "Vila Nova", "", None]
STATES = ["QA"] * 4 + ["qa", "ZK", " ZK", "", "a/b=c", None]
AMOUNTS = ["10.00"] * 4 + ["10.01", "25.50", "0.00", "-4.20", None]

# Timestamps around the jobs' cutoff dates and inside a daylight saving time gap.
TIMESTAMPS = [
    datetime.fromisoformat(anchor) + timedelta(microseconds=offset)
    for anchor in [
        "2024-04-01",
        "2025-03-09T02:30",
        "2025-07-01",
        "2025-11-01",
        "2025-12-01",
        "2025-12-31",
    ]
    for offset in [-1, 0, 1, 1_800_000_000, 3_600_000_000, 3_600_000_001]
]
UPLOAD_TIMESTAMPS = [
    "2026-01-05",
    "2026-01-15T23:59:59.999999",
    "2026-01-16",
    "2026-01-21",
    "2026-01-30T02:00",
]

VALID_RESPONSE_BODIES = [
    '{"cep": "01234000", "address": "Rua \\"A\\"", "city": "S\\u00e3o Br\\u00e1s", "state": "QA"}',
    '{\r\n "cep": 22222111,\n "city": null, "geo": {"x": 1.0, "fetched_at": [true]}, "CEP": "x"\n}',
    '{"fetched_at": "2020-01-01T00:00:00.25", "address": "", "state": ["QA"], "open": false}',
    " {} ",
]
INVALID_RESPONSE_BODIES = [
    "",
    " ",
    "null",
    "[{}]",
    '{"cep": "0123',
    '{"cep": "1"} junk',
    "{}{}",
    "<html>",
    "{'cep': 1}",
]

CSV_LINES = [
    "1,1,Pá,10.00,2026-01-02,01234000",
    '2,,"Serra 12"", kit",-3.5,2025-12-31,1234000',
    '900,2," Pá ",7,,""',
    ",1,Pá,1.00,2026-01-02,S/N",
    "3,1,Pá,10,50,2026-01-02,01234000",
    '4,1,"Pá,1.00,2026-01-02,01234000',
    "5,1,Pá,R$ 1,2026-01-02,01234000",
    "6,1,Pá,1.00,2026-02-30,01234000",
    "id,cliente_id,produto,valor,data_venda,cep",
    "",
]


def _add_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_sales(rng: Random) -> list[tuple]:
    choice, rows = rng.choice, []
    for _ in range(300):
        uploaded_at = choice(TIMESTAMPS)
        sale_date = choice(
            [
                None,
                *(
                    uploaded_at.date() - timedelta(days)
                    for days in [-1, 0, 0, 1, 7, 8, 89, 90, 91]
                ),
            ]
        )
        customer_id = choice([1, 1, 1, 2, 3, 4, 5, 99, None])
        rows.append(
            (
                choice([None, 1, 1, *range(60)]),
                customer_id,
                choice(PRODUCTS),
                choice(AMOUNTS),
                sale_date,
                choice(POSTAL_CODES),
                uploaded_at,
            )
        )
    for i in range(45):
        timestamp = datetime(2025, 1, 1, 12) + timedelta(days=2 * i)
        outlier_amount = "9999999.99" if i in (20, 40) else None
        rows.append(
            (
                100 + i,
                6,
                "Balde",
                outlier_amount or "0.10",
                timestamp.date(),
                "44444333",
                timestamp,
            )
        )
        rows.append(
            (
                200 + i,
                6,
                "Corda",
                "900" if i == 35 else i % 4,
                timestamp.date(),
                None,
                timestamp,
            )
        )
        rows.append(
            (
                300 + i,
                6,
                "Prego",
                "900" if i == 35 else "0.10",
                timestamp.date(),
                None,
                timestamp,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_customers(rng: Random) -> list[tuple]:
    choice, rows = rng.choice, []
    for _ in range(90):
        email = choice(["a@x.test", " A@X.test ", "", None, "1234"])
        phone = choice(["1234", "(1) 234", "-", None])
        location = (
            (choice(POSTAL_CODES), choice(CITIES), choice(STATES))
            if rng.random() < 0.6
            else (None, None, None)
        )
        customer = (
            choice([1, 1, 1, 1, 2, 3, 4, 7, None]),
            choice(["Zé", "Ana", None]),
            email,
            phone,
        )
        rows.append(
            (*customer, *location, choice(["2023-05-06", None]), choice(TIMESTAMPS))
        )
    ids = rng.sample(range(100, 200), 70)
    chained_contacts = [
        (customer_id, f"link{i // 2}@x.test", f"55{(i + 1) // 2}")
        for i, customer_id in enumerate(ids[:29])
    ]
    shared_contacts = [
        (customer_id, "twenty@x.test", None) for customer_id in ids[29:49]
    ]
    placeholder_contacts = [(customer_id, None, "000") for customer_id in ids[49:]]
    for customer_id, email, phone in (
        chained_contacts + shared_contacts + placeholder_contacts
    ):
        rows.append(
            (
                customer_id,
                "Bia",
                email,
                phone,
                "55555444",
                "Vila Nova",
                "ZK",
                None,
                TIMESTAMPS[0],
            )
        )
    return _add_duplicates(rng, rows)


def _generate_snapshots(rng: Random) -> list[tuple]:
    choice = rng.choice
    streets = ["Rua A", "Rua B", None]
    rows = [
        (
            choice(POSTAL_CODES),
            choice(streets),
            choice(CITIES),
            choice(STATES),
            choice(TIMESTAMPS),
        )
        for _ in range(60)
    ]
    return _add_duplicates(rng, [row for row in rows if row[0] != "33333222"])


def _generate_file_rows(rng: Random, contents: list[str]) -> list[tuple]:
    contents = ["", "", *contents, *rng.choices(contents, k=4)]
    return [
        (file_id, f"name-{file_id % 5}", rng.choice(UPLOAD_TIMESTAMPS), content)
        for file_id, content in enumerate(contents)
    ]


def _generate_sales_files(rng: Random) -> list[tuple]:
    contents = [
        bom
        + newline.join([CSV_LINES[-2], *rng.sample(CSV_LINES, 7)])
        + rng.choice(["", newline])
        for bom in ["", "\ufeff"]
        for newline in ["\n", "\r\n"]
    ]
    contents += [
        "valor,canal,id,parcelas\n5.00,loja,1,\n6.00,,901,3\n7.00,site\n",
        "id,ID,cupom\n",
        "id\n7\n\n8",
    ]
    return _generate_file_rows(rng, contents)


def _generate_customer_files(rng: Random) -> list[tuple]:
    records = [
        {
            "id": 1,
            "nome": "Zé",
            "cep": 22222111,
            "estado": "QA",
            "data_cadastro": "2024-02-29",
        },
        {
            "id": "800",
            "nome": "",
            "email": None,
            "tags": ["a"],
            "data_cadastro": "29/02/2024",
        },
        {"id": "C-1", "Nome": "Ana", "telefone": 1234},
        {"id": 2**63, "estado": ""},
        {},
    ]
    lines = [json.dumps(record) for record in records]
    json_array = json.dumps(records, indent=2, ensure_ascii=False)
    malformed_jsonl = "\r\n".join(
        [lines[0], "", lines[1][:-4], "null", f"[{lines[2]}]", " ", lines[3]]
    )
    return _generate_file_rows(
        rng,
        [
            json_array,
            " \n" + json_array,
            json_array[:-9],
            "[]",
            "[{}, null]",
            "[1]",
            "\n".join(lines),
            malformed_jsonl,
        ],
    )


def _generate_api_calls(rng: Random) -> list[tuple]:
    choice = rng.choice
    rows = []
    called_at = datetime(2025, 3, 9, 1, 0)
    for request_id in rng.sample(range(1000), 220):
        called_at += timedelta(
            microseconds=choice(
                [0, 0, 0, 0, 1e6, 2e7, 2e7, 4e7, 6e7, 3e8 - 1, 3e8 + 1, 3e8]
            )
        )
        status = choice([200, 200, 200, 200, 204, 500, None])
        body = (
            choice(VALID_RESPONSE_BODIES)
            if rng.random() < 0.5
            else choice([*INVALID_RESPONSE_BODIES, None])
        )
        url = f"https://postal.test/{choice([0, 0, 0, *range(12)])}"
        rows.append(
            (request_id, choice(["main"] * 5 + ["Main"]), url, called_at, status, body)
        )
    return _add_duplicates(rng, rows)


def _generate_runs_and_metadata(rng: Random) -> tuple[list[tuple], list[tuple]]:
    choice, runs, metadata = rng.choice, [], {}
    for run_id in range(120):
        job = choice(["shop-1"] * 4 + ["Shop-1", "shop-2"])
        started_at = datetime(2025, 3, 8) + timedelta(
            minutes=50 * (run_id - run_id % 2) + 400 * (run_id // 50)
        )
        duration_seconds = (
            None
            if run_id in (110, 115)
            else choice([-5, 0, 0.25, 300, 300, 1800, 1800.000001, 9000])
        )
        ended_at = (
            None
            if duration_seconds is None
            else started_at + timedelta(seconds=duration_seconds)
        )
        previous_run_id = (
            run_id - 2
            if 60 < run_id < 110
            else choice([None] * 4 + [0, run_id - 1, run_id, run_id + 3, 999])
        )
        state = choice(
            ["SUCCEEDED"] * 4
            + ["FAILED", "FAILED", "ERROR", "STOPPED", "TIMEOUT", "RUNNING", "failed"]
        )
        message = choice([None, None, "", f"worker {run_id} lost\r\nat step 2"])
        runs.append(
            (
                run_id,
                job,
                previous_run_id,
                started_at,
                ended_at,
                state,
                choice([2, 10, None]),
                message,
            )
        )
        timestamp = choice(
            [
                started_at,
                ended_at or started_at,
                started_at + timedelta(seconds=60),
                started_at - timedelta(0, 0, 1),
            ]
        )
        raw_timestamp = choice(
            [timestamp.isoformat()] * 9 + [str(timestamp), "yesterday"]
        )
        metadata[job, raw_timestamp] = (
            job,
            raw_timestamp,
            *rng.choices([0, 4, 5, 10, 10, 10, 20, 21], k=3),
            "SUCCESS",
        )
    return runs, _add_duplicates(rng, list(metadata.values()))


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    runs, metadata = _generate_runs_and_metadata(rng)
    return {
        "vendas": _generate_sales(rng),
        "clientes": _generate_customers(rng),
        "cep_snapshots": _generate_snapshots(rng),
        "vendas_files": _generate_sales_files(rng),
        "clientes_files": _generate_customer_files(rng),
        "cep_files": _generate_file_rows(
            rng, VALID_RESPONSE_BODIES + INVALID_RESPONSE_BODIES
        ),
        "api_responses": _generate_api_calls(rng),
        "job_runs": runs,
        "run_metadata": metadata,
    }

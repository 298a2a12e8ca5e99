"""Small synthetic test tables with values at the limits of their data types."""

import json
from random import Random

IDS = [2**63 - 1, -(2**63), 0, -1]
AMOUNTS = ["9999999999999999.99", "-9999999999999999.99", "0.01"]
# The dates around 1582-10-10 do not exist in the hybrid Julian-Gregorian calendar used by legacy Java classes.
DATES = [
    "0001-01-02",
    "1582-10-10",
    "1969-12-31",
    "1970-01-01",
    "2025-06-01",
    "9999-12-31",
]
TIMESTAMPS = [
    f"{day}T{time}" for day in DATES for time in ("00:00:00", "22:59:59.999999")
]
TEXTS = [
    "01234000",
    "a\x00b",
    "null",
    "__HIVE_DEFAULT_PARTITION__",
    "../x%3A",
    "${x}'`\\",
    " ",
    "x" * 5000,
]


def _generate_file_rows(rng: Random, contents: list[str]) -> list[tuple]:
    return [
        (file_id, rng.choice(TEXTS), rng.choice(TIMESTAMPS), content)
        for file_id, content in zip(IDS, contents * 2)
    ]


def generate_extreme_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)

    def generate_rows(*column_values: list, count: int = 120) -> list[tuple]:
        return [tuple(map(rng.choice, column_values)) for _ in range(count)]

    csv_lines = [
        ",".join(map(str, sale))
        for sale in generate_rows(IDS, IDS, TEXTS, AMOUNTS, DATES, TEXTS)
    ]
    customers = [
        json.dumps(dict(zip(["id", "nome", "data_cadastro"], row)))
        for row in generate_rows(IDS, TEXTS, DATES)
    ]
    response_bodies = [
        json.dumps({"cep": text, text: 1, "fetched_at": timestamp})
        for text, timestamp in zip(TEXTS, TIMESTAMPS)
    ]
    api_calls = generate_rows(
        TEXTS[:2],
        TEXTS,
        TIMESTAMPS,
        [200, 200, 2**31 - 1, -1],
        response_bodies,
        count=200,
    )
    runs = generate_rows(
        TEXTS[:2],
        IDS,
        TIMESTAMPS,
        [*TIMESTAMPS, None],
        ["SUCCEEDED", "FAILED"],
        [2**31 - 1, -1],
        TEXTS,
    )
    counts = [2**63 - 1, 2**62, 0, -(2**63)]
    return {
        "vendas": generate_rows(IDS, IDS, TEXTS, AMOUNTS, DATES, TEXTS, TIMESTAMPS),
        "clientes": generate_rows(
            IDS, TEXTS, TEXTS, TEXTS, TEXTS, TEXTS, TEXTS, DATES, TIMESTAMPS, count=30
        ),
        "cep_snapshots": generate_rows(TEXTS, TEXTS, TEXTS, TEXTS, TIMESTAMPS),
        "vendas_files": _generate_file_rows(
            rng,
            [
                "\n".join(["id,cliente_id,produto,valor,data_venda,cep", *csv_lines]),
                "id",
            ],
        ),
        "clientes_files": _generate_file_rows(
            rng, ["\n".join(customers), f"[{','.join(customers)}]"]
        ),
        "cep_files": _generate_file_rows(rng, response_bodies[1::2]),
        "api_responses": [
            (request_id, *call)
            for request_id, call in zip([*IDS, *range(1, 999)], api_calls)
        ],
        "job_runs": [
            (run_id, *run) for run_id, run in zip([*IDS, *range(1, 999)], runs)
        ],
        "run_metadata": [
            (job, timestamp, *rng.choices(counts, k=3), "SUCCESS")
            for job in TEXTS[:2]
            for timestamp in TIMESTAMPS
        ],
    }

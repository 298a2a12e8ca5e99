"""Fuzz the readers against Python reference parsers with thousands of corrupted inputs. All test data is synthetic."""

import json
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from armazem.functions import csv_text, json_text
from armazem.functions.values import parse_as
from armazem.schemas import CUSTOMERS, MONEY, SALES
from armazem.sources.readers import read_cep_json, read_clientes_json, read_vendas_csv
from armazem.sources.records import bad_records, parse_records
from tests.support import (
    collect_row_counts,
    create_df,
    create_raw_entries_df,
    build_raw_file_rows,
    write_files,
    write_tables,
)

JSON_OBJECTS = [
    '{"a": "x\\"y", "b": 12, "c": [1, {"d": null}], "e": true}',
    '{"cep": "S\\u00e3o \\\\", "": "", "n": -1.5}',
    '{"a": 1, "a": "2"}',
    "{}",
]


def create_text_df(spark, texts):
    return create_df(spark, {"text": "string"}, [(text,) for text in texts])


def generate_corrupted_texts(seed_texts, tokens, count=3000):
    rng, texts = Random(1), set(seed_texts)
    while len(texts) < count:
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 3)):
            position = rng.choice(
                [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
            )
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def parse_strict_csv(line):
    fields, rest = [], line
    while True:
        if rest.startswith('"'):
            closing_quote = rest[1:].replace('""', "__").find('"') + 1
            if not closing_quote:
                return None
            field = rest[1:closing_quote].replace('""', '"')
            rest = rest[closing_quote + 1 :]
        else:
            field = re.split('[,"]', rest)[0]
            rest = rest[len(field) :]
        fields.append(field)
        if not rest:
            return fields
        if rest[0] != ",":
            return None
        rest = rest[1:]


JSON_CORRUPTION_TOKENS = [
    *"{}[],:\"\\ \n\t0'",
    "",
    "NaN",
    "null",
    ",{}",
    '],[{"seal":"1"}]]',
    "\ufeff",
]


def test_split_fields_matches_strict_csv_parser(spark):
    lines = generate_corrupted_texts(
        ['1,"a, ""b""",,x y', '"",é,"\r"', "", "$1,\\"], ['"', ",", '""', " ", "a", ""]
    )
    for line, fields in (
        create_text_df(spark, lines)
        .selectExpr("text", csv_text.split_fields("text"))
        .collect()
    ):
        assert fields == parse_strict_csv(line), line


def test_parse_object_accepts_only_valid_json_objects(spark):
    parsed_df = create_text_df(
        spark, generate_corrupted_texts(JSON_OBJECTS, JSON_CORRUPTION_TOKENS)
    ).selectExpr("text", json_text.parse_object("text"))
    for text, fields in parsed_df.collect():
        expected = parse_strict_json(text)
        assert (fields is not None) == isinstance(expected, dict), text
        for name, value in (fields or {}).items():
            is_null_or_string = expected[name] is None or isinstance(
                expected[name], str
            )
            assert (value if is_null_or_string else json.loads(value)) == expected[
                name
            ], text


def test_duplicate_json_keys_resolve_to_last_value(spark):
    parsed_df = create_text_df(spark, JSON_OBJECTS).selectExpr(
        "text", f"{json_text.parse_object('text')} AS object"
    )
    value_by_text = dict(
        parsed_df.selectExpr("text", json_text.get_field_text("object", "a")).collect()
    )
    assert [value_by_text[text] for text in JSON_OBJECTS] == ['x"y', None, "2", None]


def test_parse_objects_accepts_only_valid_arrays_of_objects(spark):
    texts = generate_corrupted_texts(
        [f"[{', '.join(JSON_OBJECTS)}]", "[]", "[{}]", '[{}, ""]', "[[{}]]"],
        JSON_CORRUPTION_TOKENS,
    )
    for text, objects in (
        create_text_df(spark, texts)
        .selectExpr("text", json_text.parse_objects("text"))
        .collect()
    ):
        expected = parse_strict_json(text)
        if isinstance(expected, list) and all(
            isinstance(element, dict) for element in expected
        ):
            assert [set(element) for element in objects] == [
                set(element) for element in expected
            ], text
        else:
            assert objects is None, text


def test_with_string_field_preserves_other_values_and_types(spark):
    seed_texts = [
        *JSON_OBJECTS,
        '{"at": {"at": 1.0}, "[k]": "[v]", "deep": ["\\ud83e\\uddf9", "\\u00e9"], "x": 150.0}',
    ]
    valid_texts = [
        text
        for text in generate_corrupted_texts(seed_texts, JSON_CORRUPTION_TOKENS)
        if isinstance(parse_strict_json(text), dict)
    ]
    unescaped = {
        text: json.dumps(json.loads(text), ensure_ascii=False) for text in valid_texts
    }
    encodable_texts = [
        text
        for text in valid_texts
        if not re.search("[\ud800-\udfff]", unescaped[text])
    ]
    set_field_expr = json_text.with_string_field("text", "object", "at", "'now'")
    parsed_df = create_text_df(spark, encodable_texts).selectExpr(
        "text", f"{json_text.parse_object('text')} AS object"
    )
    for text, document in parsed_df.selectExpr("text", set_field_expr).collect():
        expected = json.loads(text) | {"at": "now"}
        assert json.dumps(json.loads(document), sort_keys=True) == json.dumps(
            expected, sort_keys=True
        )
        assert all(
            char in document
            for char in json.dumps(expected, ensure_ascii=False)
            if ord(char) > 127
        )
        assert "\n" not in document
        assert json.loads(document, parse_float=str) == json.loads(
            text, parse_float=str
        ) | {"at": "now"}


def test_json_numeric_literals_are_preserved_verbatim(spark, tmp_path):
    numbers = [
        "13010111.0",
        "1.10",
        "1e3",
        "1e400",
        "-0",
        "-23.550520123456789012",
        "1" * 25,
    ]
    texts = [
        f'{{"city": "a\\": 1.50,", "cep": {number} , "state": [{number},{{"x":{number}}}]}}'
        for number in numbers
    ]
    customers = [
        text.replace("city", "cidade").replace("state", "estado") for text in texts
    ]
    files = build_raw_file_rows("\n".join(customers), f"[{','.join(customers)}]")
    data_dir = write_tables(
        tmp_path, cep_files=build_raw_file_rows(*texts), clientes_files=files
    )
    expected = [
        (number, 'a": 1.50,', f'[{number},{{"x":{number}}}]') for number in numbers
    ]
    assert collect_row_counts(
        read_cep_json(spark, data_dir), "cep", "city", "state"
    ) == Counter(expected)
    assert collect_row_counts(
        read_clientes_json(spark, data_dir), "cep", "cidade", "estado"
    ) == Counter(expected * 2)


@pytest.mark.parametrize(
    ("kind", "fitting", "misfits"),
    [
        (
            "bigint",
            {
                "007": 7,
                "-0": 0,
                str(2**63 - 1): 2**63 - 1,
                str(-(2**63)): -(2**63),
                "0" * 30 + "1": 1,
            },
            ["+1", " 1", "1\n", "1.0", "1e3", "-", str(2**63), "١"],
        ),
        (
            MONEY,
            {"-3.5": Decimal("-3.50"), "9" * 16 + ".99": Decimal("9" * 16 + ".99")},
            ["1.", ".5", "1.005", "1,50", "9" * 17, "1e2", "NaN"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2024-2-9", "2024-02-29 ", "0000-01-01", "2024"],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09T02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000)},
            [
                "2025-03-09 02:30:00",
                "2025-03-09T02:30:00Z",
                "2025-03-09T24:00:00",
                "2025-03-09T02:30:00.1234567",
            ],
        ),
    ],
)
def test_parse_as_casts_only_strictly_formatted_values(spark, kind, fitting, misfits):
    parsed_df = create_text_df(spark, [*fitting, *misfits]).select(
        "text", parse_as(F.col("text"), kind)
    )
    assert dict(parsed_df.collect()) == fitting | dict.fromkeys(misfits)


def test_csv_reader_uses_per_file_headers_and_counts_bad_records(spark, tmp_path):
    write_files(
        tmp_path / "vendas",
        {
            "a.csv": "\ufeffid,produto,cep\r\n1, Pá ,01234000\r\n\r\nid,produto,cep\r\n",
            "shop 2/b.txt": 'cep,canal,valor,id\n"",loja,2.5,2\n1,loja\n',
        },
    )
    observation = Observation()
    assert collect_row_counts(
        read_vendas_csv(spark, str(tmp_path), observation)
    ) == Counter(
        [
            (1, None, " Pá ", None, None, "01234000"),
            (2, None, None, Decimal("2.50"), None, None),
        ]
    )
    assert observation.get == {"good": 2, "bad": 2}


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    product_name = 'a"b,' * 100_000
    text = 'id,produto\n1,"' + product_name.replace('"', '""') + '"'
    assert (
        read_vendas_csv(
            spark, write_tables(tmp_path, vendas_files=build_raw_file_rows(text))
        )
        .first()
        .produto
        == product_name
    )


def test_customer_reader_supports_json_arrays_and_json_lines(spark, tmp_path):
    write_files(
        tmp_path / "clientes",
        {
            "array.json": '\n[\n {"id": 1, "cep": 1234000},\n {"id": "x", "data_cadastro": "2024-01-02"}\n]',
            "lines.json": '{"id": 3, "id": 4, "nome": ""}\n{"id": 5\n',
            "cut.json": '[{"id": 6}, {"id"',
        },
    )
    observation = Observation()
    customers_df = read_clientes_json(spark, str(tmp_path), observation)
    assert collect_row_counts(
        customers_df, "id", "nome", "cep", "data_cadastro"
    ) == Counter(
        [
            (1, None, "1234000", None),
            (None, None, None, date(2024, 1, 2)),
            (4, "", None, None),
        ]
    )
    assert observation.get == {"good": 3, "bad": 2}


def test_postal_reader_preserves_fields_not_in_schema(spark, tmp_path):
    text = '{\n"zone": {"city": "x"}, "city": "S\\u00e3o", "Área": 1, "City": 2, "fetched_at": "noon"}'
    write_files(
        tmp_path / "api_data",
        {"one.json": text, "two.json": '{"cep": "1"}\n{"cep": "2"}'},
    )
    assert collect_row_counts(read_cep_json(spark, str(tmp_path))) == {
        (None, None, "São", None, None, "City,zone,Área", text): 1
    }


def test_bad_records_report_file_and_line_number(spark):
    sales_df = create_raw_entries_df(
        spark, SALES, 'id,valor\r\n\r\n1,"2\r\n1,x\r\n1,2', '"id\n1'
    )
    assert collect_row_counts(
        bad_records(parse_records(SALES, sales_df)).drop("file_name")
    ) == Counter(
        [
            (1, 3, "bad_shape", '1,"2'),
            (1, 4, "bad_value", "1,x"),
            (2, 2, "bad_shape", "1"),
        ]
    )
    customers_df = create_raw_entries_df(spark, CUSTOMERS, "[{},\n3]", "{}\n \n{},{}")
    assert collect_row_counts(
        bad_records(parse_records(CUSTOMERS, customers_df)).drop("file_name")
    ) == Counter(
        [
            (1, 0, "bad_json", "[{},\n3]"),
            (2, 2, "bad_json", " "),
            (2, 3, "bad_json", "{},{}"),
        ]
    )

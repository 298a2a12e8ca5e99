import pyarrow.parquet as pq
import pytest

from armazem.governance.masking import (
    SECRET_SETTING,
    mask_customers,
    masked_customer_export,
)
from armazem.governance.sql import MASKED_FIELDS_SQL
from tests.support import assert_matches_sql, collect_row_counts, create_df, run_sql


@pytest.mark.parametrize("data", ["sample", "awkward", "no_rows"])
def test_export_is_partitioned_by_state_and_masks_pii(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    export_df = masked_customer_export(spark, data_dir, str(tmp_path))
    assert_matches_sql(export_df.drop("email_token"), MASKED_FIELDS_SQL, data_dir)

    customers = run_sql("FROM clientes", data_dir).to_pydict()
    pii_values = {*customers["nome"], *customers["email"], *customers["telefone"]} - {
        None,
        "",
    }
    partitions = [
        pq.read_table(partition_dir).to_pydict()
        for partition_dir in tmp_path.glob("masked_customers/region=*")
    ]
    assert len(partitions) == len(set(customers["estado"]))
    for partition in partitions:
        assert len(set(partition["estado"])) == 1
        assert all(pii_values.isdisjoint(values) for values in partition.values())


def test_tokens_match_iff_normalized_emails_match(spark):
    # These email addresses are synthetic.
    emails = ["zé@x.test", " ZÉ@X.test  ", "ze@x.test", "", None]
    customers_df = create_df(
        spark,
        "clientes",
        [
            {"id": customer_id, "email": email}
            for customer_id, email in enumerate(emails)
        ],
    )
    tokens = [
        row.email_token
        for row in mask_customers(customers_df, "made-up key").orderBy("id").collect()
    ]
    assert tokens[0] == tokens[1] and len(set(tokens)) == 4 and tokens[4] is None


def test_tokens_are_stable_across_exports_only_with_configured_secret(
    spark, awkward, configure
):
    def export_tokens():
        return set(
            collect_row_counts(masked_customer_export(spark, awkward), "email_token")
        ) - {(None,)}

    assert export_tokens().isdisjoint(export_tokens())
    configure({SECRET_SETTING: "made-up key"})
    assert export_tokens() == export_tokens()


def test_secret_does_not_leak_into_query_plans(spark, awkward):
    secret = b"made-up key"
    masked_df = mask_customers(
        spark.read.parquet(f"{awkward}/clientes.parquet"), secret.decode()
    )
    masked_df.collect()
    plans = masked_df._jdf.queryExecution().toString().lower()
    assert not any(
        bytes(byte ^ pad for byte in secret).hex() in plans for pad in (0, 0x36, 0x5C)
    )
    assert secret.decode() not in plans

"""Input tables: names, schemas and readers.

Every table is read with an explicit schema, so a scan over thousands of files
never infers types and every column keeps a stable type. Column pruning and
filter push-down reach the Parquet scan because callers select and filter on
the returned DataFrame lazily.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column layout of each input table, as stored.
SCHEMAS: dict[str, str] = {
    "transactions": (
        "transaction_id string, account_id string, transaction_timestamp string, mcc_code string, "
        "channel string, amount double, txn_type string, counterparty_id string"),
    "transactions_additional": (
        "transaction_id string, mnemonic_code string, latitude double, longitude double, "
        "ip_address string, balance_after_transaction double, part_transaction_type string, "
        "atm_deposit_channel_code string, transaction_sub_type string"),
    "accounts": (
        "account_id string, account_opening_date string, last_mobile_update_date string, "
        "last_kyc_date string, freeze_date string, unfreeze_date string, branch_code string, "
        "scheme_code string, product_family string, account_status string, rural_branch string, "
        "kyc_compliant string, nomination_flag string, cheque_allowed string, cheque_availed string, "
        "num_chequebooks int, avg_balance double, monthly_avg_balance double, "
        "quarterly_avg_balance double, daily_avg_balance double"),
    "customers": (
        "customer_id string, date_of_birth string, relationship_start_date string, customer_pin string, "
        "permanent_pin string, pan_available string, aadhaar_available string, passport_available string, "
        "mobile_banking_flag string, internet_banking_flag string, atm_card_flag string, demat_flag string, "
        "credit_card_flag string, fastag_flag string"),
    "demographics": (
        "customer_id string, address_last_update_date string, passbook_last_update_date string, "
        "gender string, joint_account_flag string, nri_flag string"),
    "customer_account_linkage": "account_id string, customer_id string",
    "product_details": (
        "customer_id string, loan_sum double, loan_count int, cc_sum double, cc_count int, od_sum double, "
        "od_count int, ka_sum double, ka_count int, sa_sum double, sa_count int"),
    "branches": (
        "branch_code string, branch_type string, branch_employee_count int, branch_turnover double, "
        "branch_asset_size double, branch_pin string"),
    "train_labels": (
        "account_id string, is_mule int, alert_reason string, flagged_by_branch string, mule_flag_date string"),
    "test_accounts": "account_id string",
    "prior_scores": "account_id string, score double, fold int",
}

TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of a table under a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).transactions``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

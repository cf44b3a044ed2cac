"""Column names and types of the tables the loads read and write.

The merchant key is ten text attributes of a card transaction. The merchant
target holds one row per key text (``party_id``) in a fixed 55-column shape:
key, network, the ten parts, five measures, the load date, 37 enrichment
columns filled by an outside matching process, and the first-seen date.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten merchant key parts, in key order.
KEY_PARTS = [
    "acquirer_member_id",
    "merchant_ica_nbr",
    "mvv_id",
    "merchant_nbr",
    "merchant_nm",
    "merchant_city_nm",
    "merchant_state_nm",
    "merchant_postal_cde",
    "merchant_country_cde",
    "merchant_sic_cde",
]

ACCOUNT = "business_card_account_nbr"
AMOUNT = "usd_amt"
POSTED = "transaction_posted_dt"
LOAD_DATE = "record_load_date"
KEY = "party_id"

# The 37 enrichment columns of the merchant target, in target order.
ENRICHMENT_COLUMNS = [
    "phone_number",
    "url",
    "merchant_address_clean",
    "merchant_city_nm_clean",
    "merchant_state_nm_clean",
    "merchant_country_cde_clean",
    "merchant_location_code",
    "merchant_party_name_clean",
    "merchant_party_abbriviation",
    "merchant_acquirer_abbriviation",
    "finstrp_raw_name",
    "fnstrip_party_name_clean",
    "party_name_array",
    "party_cleansing_process_date",
    "party_cleansing_source",
    "spgid",
    "spgid_match_validation_code",
    "spgid_match_validation_date",
    "spgid_match_validation_id",
    "spgid_match_resolution_source",
    "spgid_match_confidence_score",
    "duns_number",
    "duns_match_validation_code",
    "duns_match_validation_date",
    "duns_match_validation_id",
    "duns_match_resolution_source",
    "duns_match_confidence_score",
    "merchant_usb_ac360_arrangement_id",
    "merchant_usb_lpid_txt",
    "merchant_usb_source_type",
    "merchant_acquirer_duns_number",
    "merchant_acquirer_duns_match_validation_code",
    "merchant_acquirer_duns_match_validation_date",
    "merchant_acquirer_duns_match_validation_id",
    "merchant_acquirer_duns_match_resolution_source",
    "merchant_acquirer_duns_match_confidence_score",
    "merchant_nbr_clean",
]

# The four measures that a metric refresh recomputes.
METRICS = ["counter_party_cnt", "total_usd_amount", "total_tnx_count", "last_tnx_date"]

MONEY_SUM = T.DecimalType(28, 2)


def _enrichment_type(name: str) -> T.DataType:
    if name.endswith("_date"):
        return T.DateType()
    if name.endswith("_confidence_score"):
        return T.DoubleType()
    return T.StringType()


TARGET_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType()), T.StructField("card_network", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in KEY_PARTS]
    + [
        T.StructField("counter_party_cnt", T.LongType()),
        T.StructField("total_usd_amount", MONEY_SUM),
        T.StructField("total_tnx_count", T.LongType()),
        T.StructField("last_tnx_date", T.DateType()),
        T.StructField(LOAD_DATE, T.DateType()),
    ]
    + [T.StructField(c, _enrichment_type(c)) for c in ENRICHMENT_COLUMNS]
    + [T.StructField("first_occur_date", T.DateType())]
)
TARGET_COLUMNS = TARGET_SCHEMA.fieldNames()

CARD_TXN_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in KEY_PARTS]
    + [
        T.StructField(ACCOUNT, T.StringType()),
        T.StructField(AMOUNT, T.DecimalType(18, 2)),
        T.StructField(POSTED, T.DateType()),
        T.StructField(KEY, T.StringType()),
        T.StructField(LOAD_DATE, T.DateType()),
    ]
)
CARD_TXN_COLUMNS = CARD_TXN_SCHEMA.fieldNames()

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("run_status", T.StringType()),
        T.StructField("audit_text", T.StringType()),
        T.StructField("initial_ts", T.TimestampType()),
        T.StructField("final_ts", T.TimestampType()),
        T.StructField("initial_record_count", T.LongType()),
        T.StructField("final_record_count", T.LongType()),
        T.StructField("record_count_diff", T.LongType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
    ]
)

COPY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

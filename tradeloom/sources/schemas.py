"""Declared schemas of the input tables.

The data models a consumer goods manufacturer that bills distributors, who resell to retailers.
Timestamps are local times without a time zone, and flag columns contain 'Y' or 'N'.
"""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tradeloom.errors import SchemaMismatchError

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
RATIO = "decimal(12,3)"

TABLE_SCHEMAS = {
    "business_calendar": "cal_date date, biz_year int, biz_month int, biz_week int",
    "skus": f"""
        sku_id bigint, sku_name string, brand string, parent_id bigint, planning_sku_id bigint,
        planning_enabled string, active string, deleted string,
        planning_unit string, sale_unit string, base_unit string, multiplier int, promo_end date,
        unit_ratios array<struct<from_unit string, to_unit string, ratio {RATIO}>>,
        prices array<struct<state_code string, valid_from date, rate {MONEY}, pack_price {MONEY}>>,
        channels array<string>,
        uplifts array<struct<zone_code string, sku_class string, w4_pct int, w5_pct int, w6_pct int>>,
        schemes array<struct<
            zone_code string, from_date date, to_date date, base_qty int, free_qty int, active string>>,
        mappings array<struct<mapped_code string, modified_at timestamp_ntz>>""",
    "distributors": f"""
        distributor_id bigint, distributor_name string, region_code string, zone_code string,
        territory_code string, state_code string, plant_state string, channel string, active string,
        planning_enabled string, direct_account string, confirm_flag string, outstanding {MONEY},
        order_dates array<date>""",
    "staff": """
        staff_id bigint, first_name string, middle_name string, last_name string, gender string,
        department string, manager_id bigint, salary bigint, born_on date, hired_on date, deleted string,
        territory_code string, claims_territory string, roles array<string>,
        geo_mappings array<struct<hier_type int, hier_level int, hier_code string>>""",
    "retailers": """
        retailer_id bigint, distributor_id bigint, retailer_code string, retailer_name string,
        email string, mobile string, address string, category string, status int, key_account string,
        account_active string, transferred string, confirm_flag string, rep_id bigint, row_guid string,
        credit_limit string, opened_on string, created_at timestamp_ntz""",
    "retailer_feed": """
        change_id bigint, op string, retailer_id bigint, distributor_id bigint, retailer_code string,
        retailer_name string, email string, mobile string, status int,
        attributes array<struct<attr_name string, attr_value string>>,
        created_at timestamp_ntz, received_at timestamp_ntz""",
    "trade_lines": f"""
        line_id bigint, kind string, distributor_id bigint, retailer_code string, doc_no string,
        doc_date date, sku_id bigint, qty bigint, unsaleable_qty bigint, bill_status int,
        rate {MONEY}, net_rate {MONEY}, list_price {MONEY}, gross {MONEY}, tax {MONEY},
        scheme_disc {MONEY}, special_disc {MONEY}, db_disc {MONEY}, cash_disc {MONEY},
        invoice_amount {MONEY},
        payouts array<struct<
            scheme_code string, scheme_type string, amount {MONEY}, claimable string,
            run_started_at timestamp_ntz>>,
        created_at timestamp_ntz""",
    "billing_lines": f"""
        doc_no string, line_no int, bill_type string, distributor_id bigint, doc_date date, alt_date date,
        sku_id bigint, unit string, qty {RATIO}, tax {MONEY}, discount {MONEY}, subtotal {MONEY},
        receipt_no string, claim_id bigint, batch_id bigint, created_at timestamp_ntz""",
    "stock_reports": f"""
        report_id bigint, kind string, distributor_id bigint, sku_id bigint, reported_at timestamp_ntz,
        unit string, qty bigint, transit_qty bigint, processed string,
        net_rate {MONEY}, list_price {MONEY}, retailer_price {MONEY}""",
    "plan_inputs": """
        input_id bigint, kind string, distributor_id bigint, sku_id bigint, run_id bigint,
        biz_year int, biz_month int, avg_daily_qty bigint, target_pieces bigint, safety_days int,
        allocated_qty bigint, invoiced_qty bigint, returned_qty bigint, unit string""",
    "claim_lines": f"""
        activity_id bigint, claim_id bigint, distributor_id bigint, claim_year int, claim_month int,
        activity string, amount {MONEY}, tax_code string, state_tax_rate {RATIO},
        central_tax_rate {RATIO}, interstate_tax_rate {RATIO}, batch_id bigint,
        journal_generated string, note string, created_at timestamp_ntz""",
    "inbox_records": "record_id bigint, feed string, file_name string, received_at timestamp_ntz, payload string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

# A StructType or a DDL-formatted schema string.
Schema = StructType | str

_parse_schema = cache(StructType.fromDDL)


def to_struct_type(schema: Schema) -> StructType:
    return _parse_schema(schema) if isinstance(schema, str) else schema


def require_schema(
    df: DataFrame, schema: Schema, dataset_name: str, *, allow_extra: bool = False
) -> DataFrame:
    """Validate ``df`` against ``schema`` and return the declared columns in schema order.

    Raises ``SchemaMismatchError`` for missing columns, type mismatches and, unless ``allow_extra`` is set,
    undeclared columns.
    """
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in to_struct_type(schema)
    }
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if not allow_extra:
        errors += [
            f"{name} is not declared"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaMismatchError(f"{dataset_name}: {'; '.join(errors)}")
    return (
        df if list(actual_types) == list(expected_types) else df.select(*expected_types)
    )
